"""Format conversations as training text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once, with character offsets for each token. The loss mask is built
by intersecting turn spans with token spans using binary search. The ids therefore match those produced for the same
text at inference, which tokenizing turn by turn does not guarantee.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from shelfmark.llm.batches import map_rows
from shelfmark.llm.prefix_sums import with_exclusive_prefix_sum
from shelfmark.llm.tokenization import Encoder
from shelfmark.operators.joins import broadcast_if_small, skew_join

PART_BYTES = 1 << 20

_TURN_BYTES = "octet_length(role) + octet_length(text) + 32L"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Each marker is a single token. Roles and texts are escaped by doubling backslashes and inserting a backslash after
    the first character of every marker and ``reserved`` string. Escaping is reversible and prevents message content
    from opening or closing a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        lead_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or lead_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no first character inside them."
            )

    @property
    def markers(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end]

    @property
    def controls(self) -> list[str]:
        return [*self.markers, *self.reserved]

    def escape(self, text: Column) -> Column:
        lookahead = "|".join(map(re.escape, ["\\", *self.controls]))
        return regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.text_start, 1)
            text = substring_index(
                substring_index(segment, self.turn_end, 1), self.text_start, -1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(rendered, re.escape(self.turn_start)), ""), parse_turn
        )

    def encoder(self, tokenizer_path: str | None = None) -> Encoder:
        """Build an encoder for the tokenizer, adding any missing markers as special tokens."""
        encoder = Encoder(tokenizer_path, self.markers)
        if unescaped := encoder.special_ids.keys() - self.controls:
            raise ValueError(
                f"The template must reserve the tokenizer's special tokens {sorted(unescaped)}."
            )
        return encoder


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = True,
    part_bytes: int = PART_BYTES,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Render and tokenize (conv_id, turn, role, text) rows into training examples.

    Returns ``conv_id``, ``part``, ``text``, ``input_ids`` and ``loss_mask``. The mask covers the text of ``loss_roles``
    turns, plus their end markers if ``loss_on_turn_end`` is set. Each conversation produces one row with a null
    ``part``, unless it exceeds ``part_bytes``. In that case it is split at turn boundaries into parts of roughly that
    size, which concatenate in order to the full conversation. A single turn is never split.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    encoder = template.encoder(tokenizer_path)
    excluded_suffix_len = 0 if loss_on_turn_end else len(template.turn_end)

    def encode(conversations: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, headers, bodies, is_loss_turn in conversations:
            segments = [segment for turn in zip(headers, bodies) for segment in turn]
            spans = np.cumsum([len(segment) for segment in segments]).reshape(-1, 2)[
                is_loss_turn
            ] - [0, excluded_suffix_len]
            ids, offsets = encoder.encode_with_offsets(text := "".join(segments))
            yield conv_id, part, text, ids.astype(np.int32), build_loss_mask(
                offsets, spans
            )

    def render_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(template.turn_start),
                template.escape(turn.role),
                lit(template.text_start),
            ).alias("head"),
            concat(template.escape(turn.text), lit(template.turn_end)).alias("body"),
            turn.role.isin(*loss_roles).alias("trained"),
        )

    sorted_turns = sort_array(collect_list(struct(*_turn_sort_keys())))
    parts_df = (
        _assign_parts(turns_df, part_bytes)
        .groupBy("conv_id", "part")
        .agg(transform(sorted_turns, render_turn).alias("turns"))
    )
    return map_rows(
        parts_df.select("conv_id", "part", "turns.head", "turns.body", "turns.trained"),
        encode,
        f"{_conv_id_ddl(turns_df)}, part long, text string, input_ids array<int>, loss_mask array<boolean>",
    )


def build_loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted (start, end) character ranges."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    ends = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    mask = np.zeros(len(offsets), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


def decode_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Reconstruct each part's ``turns``, ``loss_text`` and ``formatted_chars`` from only its token ids and mask."""
    encoder = template.encoder(tokenizer_path)

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, ids, mask in rows:
            yield conv_id, part, encoder.decode(ids), encoder.decode(ids[mask])

    parts_df = formatted_df.select("conv_id", "part", "input_ids", "loss_mask")
    return map_rows(
        parts_df,
        decode,
        f"{_conv_id_ddl(formatted_df)}, part long, text string, trained string",
    ).select(
        "conv_id",
        "part",
        template.parse(col("text")).alias("turns"),
        template.unescape(col("trained")).alias("loss_text"),
        length("text").alias("formatted_chars"),
    )


def digest_conversations(decoded_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation for auditing formatted data against its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    selected by the loss mask. Single-row conversations are hashed before the shuffle; only the parts of split
    conversations are shuffled as text and hashed incrementally.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = np.zeros(3, np.int64)
            for _, part, turns_payload, loss_payload, *part_counts in conversation:
                turns_hash.update(turns_payload.encode())
                loss_hash.update(loss_payload.encode())
                counts += part_counts
            yield conv_id, *(
                (turns_payload, loss_payload)
                if part is None
                else (turns_hash.hexdigest(), loss_hash.hexdigest())
            ), *counts

    transcript = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    parts_df = decoded_df.selectExpr(
        "conv_id",
        "part",
        f"if(part IS NULL, sha2({transcript}, 256), {transcript}) AS said",
        "if(part IS NULL, sha2(loss_text, 256), loss_text) AS trained",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "formatted_chars",
    )
    schema = "turns_sha256 string, loss_sha256 string, n_turns long, loss_chars long, formatted_chars long"
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests_df = map_rows(
        sorted_df, compute_digests, f"{_conv_id_ddl(decoded_df)}, {schema}"
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Fill null roles and texts with empty strings and assign each turn to a ``part`` of its conversation."""
    turns_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    turn_sizes_df = turns_df.withColumn("size", expr(_TURN_BYTES))
    conv_sizes_df = turn_sizes_df.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids_df = broadcast_if_small(
        conv_sizes_df.where(col("size") > part_bytes).select("conv_id")
    )
    unsplit_df = skew_join(
        turns_df, oversized_ids_df, ["conv_id"], "left_anti", nulls_match=True
    )
    unsplit_df = unsplit_df.selectExpr("*", "bigint(NULL) AS part")
    if oversized_ids_df.isEmpty():
        return unsplit_df
    oversized_df = skew_join(
        turn_sizes_df, oversized_ids_df, ["conv_id"], "left_semi", nulls_match=True
    )
    offsets_df = with_exclusive_prefix_sum(
        oversized_df, ["conv_id"], _turn_sort_keys(), "size", "before"
    )
    return unsplit_df.union(
        offsets_df.selectExpr(*turns_df.columns, f"before div {part_bytes} AS part")
    )


def _turn_sort_keys() -> list[Column | str]:
    return [isnull("turn"), "turn", "role", "text"]


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}"
