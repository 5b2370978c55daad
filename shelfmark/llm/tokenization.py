"""Token ids from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How a byte-level BPE tokenizer splits text before it merges bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Its vocabulary spells printable Latin-1 bytes as themselves, and the others as the code points from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256))

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Encoder:
    """Encodes whole texts as ``tokenizers`` does with ``add_special_tokens=False``. It can be sent along with tasks.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``, and ``markers`` are added as special tokens. A
    plain byte-level BPE vocabulary runs on tiktoken, which gives the same ids about eight times as fast.
    """

    def __init__(self, path: str | None = None, markers: Sequence[str] = ()):
        tokenizer = Tokenizer.from_file(
            str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(markers))
        self._definition = tokenizer.to_str()
        spec = json.loads(self._definition)
        self._fast = _to_tiktoken(spec)
        self.special_ids = {
            token["content"]: token["id"]
            for token in spec["added_tokens"]
            if token["special"]
        }
        self.size = tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode_document(self, text: str | None, end_id: int) -> np.ndarray:
        """A text's ids and then ``end_id``, in the narrowest ``id_type`` that holds them. Null counts as empty."""
        ids = self._fast_ids(text or "")
        if ids is None:
            ids = np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                np.uint32,
            )
        return np.concatenate(
            (ids, np.array([end_id], self.id_type)), dtype=self.id_type
        )

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids, and for each the start and end of the characters that its token has a part of."""
        ids = self._fast_ids(text)
        if ids is None:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            return np.array(encoding.ids, np.uint32), np.array(
                encoding.offsets
            ).reshape(-1, 2)
        begun, touched = self._characters[ids].T
        ends = np.cumsum(begun)
        return ids, np.stack([ends - touched, ends], axis=1)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids, special tokens included."""
        ids = np.asarray(ids).tolist()
        return (
            self._fast.decode(ids)
            if self._fast
            else self._tokenizer.decode(ids, skip_special_tokens=False)
        )

    def _fast_ids(self, text: str) -> np.ndarray | None:
        try:
            return (
                self._fast.encode_to_numpy(text, allowed_special="all")
                if self._fast
                else None
            )
        except ValueError:
            return None  # Its pattern engine gives up on a million spaces in a row.

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _characters(self) -> np.ndarray:
        """Per id, how many characters begin within its bytes, and how many it has any bytes of."""
        tokens = self._fast.decode_tokens_bytes(range(self.size))
        begun = np.array(
            [len(token.translate(None, _CONTINUATION_BYTES)) for token in tokens]
        )
        return np.stack(
            [begun, begun + [token[0] in _CONTINUATION_BYTES for token in tokens]],
            axis=1,
        )


def _to_tiktoken(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for tiktoken; None unless it is byte-level BPE whose ids follow the order of its merges."""
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_plain = (
        "merges" in model
        and not spec["normalizer"]
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain:
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None
    ranks = {
        token.translate(_UNPRINTABLE).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged_ids)
    }
    special = {token["content"]: token["id"] for token in added}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
