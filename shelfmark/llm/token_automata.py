"""Compile SPDX-style template markup to word-level automata.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose text that may be omitted as a whole, and can be nested.
``<<var;name="holder">>`` matches one or more arbitrary words; ``;words=N`` limits it to at most N, and other
attributes are ignored. All other words are mandatory. Matching ignores ASCII case and punctuation.

An unbounded variable ends where the template's literal text resumes. Otherwise it could consume a modified clause and
everything up to the next copy of the license, merging two non-matching texts into one false match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORD_BYTES = re.compile(WORD.encode())
_WORDS_PER_PUNCTUATION_MARK = 32
_DEFAULT_MAX_VARIABLE_WORDS = 6


def split_words(text: str) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters."""
    return _WORD_BYTES.findall(text.encode().lower())


class TokenAutomaton:
    """A bit-parallel nondeterministic finite automaton (NFA) that stores its active states in one integer.

    State ``i`` has completed ``i`` template transitions, each consuming one word. Epsilon transitions skip over
    optional regions and into variables without consuming input, and an unbounded variable is one repeating transition.
    Matching therefore takes a few operations per word and never backtracks.
    """

    def __init__(self, markup: str):
        self.mandatory_words: set[bytes] = set()
        self._steps_taking: dict[bytes, int] = defaultdict(int)
        self._steps_taking_any = self._repeating_steps = 0
        self._own_wording: set[tuple[bytes, ...]] = set()
        epsilon_transitions = []
        optional_stack = []
        state = 0
        for segment in re.split(r"(?s)(<<.*?>>)", markup):
            if segment.startswith("<<beginOptional"):
                optional_stack.append(state)
            elif segment == "<<endOptional>>" and optional_stack:
                epsilon_transitions.append((optional_stack.pop(), 1 << state))
            elif segment.startswith("<<var"):
                n_states = (
                    int(limit_match[1])
                    if (limit_match := re.search(r";words=(\d+)", segment))
                    else 1
                )
                mask = ((1 << n_states) - 1) << state
                epsilon_transitions.append((state, mask))
                self._steps_taking_any |= mask
                self._repeating_steps |= 0 if limit_match else mask
                state += n_states
            elif segment.startswith("<<"):
                raise ValueError(f"Unexpected {segment} in a template.")
            else:
                literal_words = split_words(segment)
                self._own_wording.update(
                    zip(
                        *(literal_words[i:] for i in range(_DEFAULT_MAX_VARIABLE_WORDS))
                    )
                )
                for word in literal_words:
                    self._steps_taking[word] |= 1 << state
                    self.mandatory_words.update([] if optional_stack else [word])
                    state += 1
        if optional_stack or not self.mandatory_words:
            raise ValueError(
                "A template must close its optional regions and have some mandatory wording."
            )
        self._skips = sorted(epsilon_transitions)
        self._accepting = 1 << state
        self._initial = self._with_skips(1)

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, length)`` of the longest match at each position, unless an earlier match contains it.

        An unbounded variable stops extending once the template has matched, so consecutive texts remain separate
        matches. A scan that reaches a checkpoint from an earlier scan would have the same outcome, so it stops early.
        This keeps the running time linear.
        """
        last_end, checkpoints = 0, set()
        for start in range(len(words)):
            states = self._initial
            looping = 0
            pos = start
            end = 0
            while pos < len(words) and (
                (matched := states & self._taking(words[pos])) or looping
            ):
                if (
                    tuple(words[pos : pos + _DEFAULT_MAX_VARIABLE_WORDS])
                    in self._own_wording
                ):
                    matched = matched & ~self._repeating_steps
                    looping = 0
                states = self._with_skips((matched | looping) << 1)
                pos = pos + 1
                if states & self._accepting:
                    states = self._with_skips(matched << 1)
                    looping = 0
                    end = pos
                else:
                    looping |= matched & self._repeating_steps
                if pos % _WORDS_PER_PUNCTUATION_MARK == 0:
                    if (pos, states, looping) in checkpoints:
                        break
                    checkpoints.add((pos, states, looping))
            if end > last_end:
                last_end = end
                yield start, end - start

    def _taking(self, word: bytes) -> int:
        return self._steps_taking.get(word, 0) | self._steps_taking_any

    def _with_skips(self, states: int) -> int:
        for state, targets in self._skips:
            if states >> state & 1:
                states |= targets
        return states
