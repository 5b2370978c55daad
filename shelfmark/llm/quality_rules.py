"""Text metrics and standard quality rules for filtering out short texts, spam, navigation menus and all-caps text.

The rules assume languages with space-delimited words. Several follow Rae et al. (2021), appendix A.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.expressions import WORD, let_bind, words_of
from shelfmark.llm.quality_cascade import Metric, Rule

WINDOW_WORDS = 8


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let_bind(items, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_matching_chars(pattern: str, text: Column) -> Column:
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), "")).cast(
        "long"
    )


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    ).cast("long")


def _count_consecutive_repeats(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return size(F.filter(words, lambda word, i: word == get(words, i - 1))).cast("long")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once in the text.

    Most texts take a fast path: if all n-gram hashes are distinct, nothing repeats. Otherwise the n-grams are
    compared exactly.
    """
    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("at"),
        ),
    )
    n_covered = let_bind(
        let_bind(sort_array(ngrams), _find_repeated_ngram_starts), _count_covered_words
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(n_covered)
        .cast("long")
    )


def _find_repeated_ngram_starts(ranked: Column) -> Column:
    """Return the start positions, ascending, of the duplicate n-grams in the sorted array ``ranked``."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (ngram["words"] == get(ranked, i - 1)["words"]) | (
            ngram["words"] == get(ranked, i + 1)["words"]
        )

    return sort_array(F.filter(ranked, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(lengths, lit(0), lambda acc, x: acc + x)


WORDS = Metric("words", words_of)
N_WORDS = Metric("n_words", lambda words: size(words).cast("long"), (WORDS,))
WORD_CHARS = Metric(
    "word_chars", lambda words: length(array_join(words, "")).cast("long"), (WORDS,)
)
N_SYMBOLS = Metric("n_symbols", lambda text: _count_matching_chars("[#*$%&|<>]+", text))
N_CAPITALS = Metric("n_capitals", lambda text: _count_matching_chars(r"\p{Lu}+", text))
N_DIGITS = Metric("n_digits", lambda text: _count_matching_chars("[0-9]+", text))
N_LINES = Metric("n_lines", lambda text: size(split(text, "\n")).cast("long"))
N_DUP_LINES = Metric("n_dup_lines", _count_duplicate_lines)
N_CONSECUTIVE_REPEATS = Metric("n_echoes", _count_consecutive_repeats, (WORDS,))
N_REPEAT_WORDS = Metric("n_repeat_words", _count_repeated_ngram_words, (WORDS,))

TOO_SHORT = Rule("too_short", lambda words: words < 20, (N_WORDS,))
REPETITIVE = Rule(
    "repetitive",
    lambda repeated, words: 100 * repeated > 30 * words,
    (N_REPEAT_WORDS, N_WORDS),
)

STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "duplicate_lines",
        lambda duplicates, lines: 2 * duplicates > lines,
        (N_DUP_LINES, N_LINES),
    ),
    Rule(
        "stuttering",
        lambda repeats, words: 2 * repeats > words,
        (N_CONSECUTIVE_REPEATS, N_WORDS),
    ),
    Rule("symbols", lambda symbols, words: 10 * symbols > words, (N_SYMBOLS, N_WORDS)),
    Rule(
        "shouting",
        lambda capitals, chars: 2 * capitals > chars,
        (N_CAPITALS, WORD_CHARS),
    ),
    Rule("numbers", lambda digits, chars: 2 * digits > chars, (N_DIGITS, WORD_CHARS)),
    Rule(
        "odd_word_length",
        lambda chars, words: ~chars.between(2 * words, 20 * words),
        (WORD_CHARS, N_WORDS),
    ),
)
