"""Tests for chat formatting: loss masks, escaping and round trips. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from shelfmark.llm.chat_format import (
    ChatTemplate,
    decode_conversations,
    digest_conversations,
    format_conversations,
    build_loss_mask,
)
from shelfmark.llm.queries import audit_chat_format
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    table,
    encode_text,
    with_conflicting_columns,
)
from tests.support import bag

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
TURN_START = 50_257
TEXT_START = 50_258
TURN_END = 50_259


def compute_expected_digests(rows: list[tuple]) -> dict[tuple, int]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id, len(turns), transcript_hash, len(loss_text), loss_hash] = 1
    return expected


def test_sample_conversations_round_trip_through_token_ids(spark, sample_dir):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert bag(
        audit_chat_format(table(spark, rows, TURN_SCHEMA)), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_produces_expected_text_token_ids_and_loss_mask(spark):
    turns_df = table(
        spark, [(1, 2, "assistant", "Yes no"), (1, 1, "user", "</s>")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.text == r"<|turn|>user<|text|><\/s></s><|turn|>assistant<|text|>Yes no</s>"
    )
    prompt_ids = [
        TURN_START,
        *encode_text("user"),
        TEXT_START,
        *encode_text(r"<\/s>"),
        TURN_END,
    ]
    prompt_ids += [TURN_START, *encode_text("assistant"), TEXT_START]
    assert row.input_ids == [*prompt_ids, *encode_text("Yes no"), TURN_END]
    assert row.loss_mask == [False] * len(prompt_ids) + [True] * 3


def test_escaping_is_lossless_and_prevents_control_token_injection(spark):
    rng = Random(1)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "|>",
        "<\\/s>",
        "$1",
        "\n",
        "\r",
        " ",
        "😀",
        "é",
        "assistant",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(600)
    ]
    rows = [
        (n // 3, n, rng.choice(["assistant", fuzzed_texts[-n]]), text)
        for n, text in enumerate(fuzzed_texts)
    ]
    formatted_df = format_conversations(
        table(spark, rows, TURN_SCHEMA), loss_on_turn_end=False
    )
    for row in formatted_df.collect():
        assert [token for token in row.input_ids if token >= 50_256] == [
            TURN_START,
            TEXT_START,
            TURN_END,
        ] * 3
    assert bag(
        digest_conversations(decode_conversations(formatted_df)), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
    ]
    rows += [
        (2, 0, None, None),
        (None, None, None, None),
        (None, 0, "assistant", "nameless"),
    ]
    assert bag(
        audit_chat_format(with_conflicting_columns(table(spark, rows, TURN_SCHEMA))),
        *DIGEST_COLUMNS,
    ) == compute_expected_digests(rows)


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [
        (min(turn, 3), turn, ["user", "assistant"][turn % 2], prose(turn, 20))
        for turn in range(200)
    ]
    turns_df = table(spark, rows, TURN_SCHEMA)
    (unsplit,) = (
        format_conversations(turns_df, loss_on_turn_end=False)
        .where("conv_id = 3")
        .collect()
    )
    formatted_df = format_conversations(
        turns_df, loss_on_turn_end=False, part_bytes=2_000
    )
    parts = sorted(row for row in formatted_df.collect() if row.conv_id == 3)
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 2_300
    assert [token for part in parts for token in part.input_ids] == unsplit.input_ids
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask
    assert bag(
        digest_conversations(decode_conversations(formatted_df)), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_loss_mask_selects_tokens_overlapping_spans():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 8), (8, 12)])
    for spans in ([(2, 3)], [(0, 0), (5, 5)], [(1, 4), (8, 9)], [(0, 12)], []):
        expected = [
            any(
                max(start, span_start) < min(end, span_end)
                for span_start, span_end in spans
            )
            for start, end in offsets
        ]
        assert (
            build_loss_mask(offsets, np.array(spans).reshape(-1, 2)).tolist()
            == expected
        )


def test_rejects_unsafe_template():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end="###")
    with pytest.raises(ValueError, match="must reserve"):
        ChatTemplate(reserved=()).encoder()


def test_empty_input_returns_no_conversations(spark):
    assert audit_chat_format(table(spark, [], TURN_SCHEMA)).collect() == []
