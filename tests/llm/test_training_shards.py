"""Tests for the Feistel permutation and for round-tripping token IDs through training shards."""

import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from shelfmark.llm.feistel import permute
from shelfmark.llm.queries import store_training_order
from shelfmark.llm.training_shards import (
    read_layout,
    read_sequences,
    read_training_shards,
    write_training_shards,
)
from tests.llm.support import (
    make_edge_case_documents,
    read_rows,
    table,
    encode_text,
    with_conflicting_columns,
)
from tests.support import bag, get_executed_plan

EOS_TOKEN_ID = 50_256
SMALL_SHARD_OPTIONS = {
    "shuffle_key": "test",
    "sequence_length": 128,
    "shard_sequences": 100,
}


@pytest.mark.parametrize("bound", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permute_is_bijective(bound):
    assert sorted(permute(np.arange(bound), bound, "key")) == list(range(bound))


def test_permute_matches_reference_feistel_cycle_walk():
    def mix64(value: int) -> int:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    def compute_slot(index: int) -> int:
        left, right = divmod(index, 32)
        for round_key in struct.unpack("<8Q", hashlib.shake_128(b"key").digest(64)):
            left, right = right, left ^ mix64((right + round_key) % 2**64) % 32
        return (
            32 * left + right
            if 32 * left + right < 300
            else compute_slot(32 * left + right)
        )

    assert permute(np.arange(300), 300, "key").tolist() == [
        *map(compute_slot, range(300))
    ]


def test_permute_is_deterministic_per_key_and_uncorrelated():
    indices = np.arange(20_000)
    slots = permute(indices, 20_000, "one")
    assert (slots[777:790] == permute(indices[777:790], 20_000, "one")).all()
    for other in (indices, np.roll(slots, 1), permute(indices, 20_000, "two")):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.03
    assert 0 <= permute(np.array([2**61]), 2**61 + 5, "one")[0] < 2**61 + 5
    with pytest.raises(ValueError, match="between 0 and 4"):
        permute(np.array([5]), 5, "one")


@pytest.fixture(scope="module")
def odd_shards(spark, tmp_path_factory):
    rows = [*make_edge_case_documents(), (None, "no key"), (None, "no key")]
    shard_dir = str(tmp_path_factory.mktemp("shards") / "new")
    index = write_training_shards(
        with_conflicting_columns(table(spark, rows)),
        shard_dir,
        run_docs=None,
        **SMALL_SHARD_OPTIONS,
    )
    return rows, shard_dir, sorted(index.collect(), key=lambda entry: entry.sequence_no)


def test_inverting_permutation_recovers_all_documents(odd_shards):
    rows, shard_dir, index = odd_shards
    sequences = list(read_sequences(shard_dir))
    assert [entry.slot for entry in index] == permute(
        np.arange(len(sequences)), len(sequences), "test"
    ).tolist()
    stream = [
        (row[0], offset, token)
        for row in rows
        for offset, token in enumerate([*encode_text(row[1]), EOS_TOKEN_ID])
    ]
    for entry in index:
        chunk, stream = stream[: entry.n_tokens], stream[entry.n_tokens :]
        assert sequences[entry.slot].tolist() == [token for *_, token in chunk] + [
            EOS_TOKEN_ID
        ] * (128 - entry.n_tokens)
        assert entry.first_start == chunk[0][1]
        assert entry.doc_ids == [
            chunk[0][0],
            *(doc_id for doc_id, offset, _ in chunk[1:] if offset == 0),
        ]
    assert stream == []


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, odd_shards):
    _, shard_dir, index = odd_shards
    *full_sizes, last_size = [
        file.stat().st_size for file in sorted(Path(shard_dir).glob("shard-*.bin"))
    ]
    assert (
        set(full_sizes) == {100 * 256}
        and sum(full_sizes) + last_size == len(index) * read_layout(shard_dir).stride
    )
    sequences = [ids.tobytes() for ids in read_sequences(shard_dir)]
    for start_slot in (1, 99, 100, 250, len(index), len(index) + 1):
        assert [
            ids.tobytes() for ids in read_sequences(shard_dir, start_slot)
        ] == sequences[start_slot:]
    assert (
        sorted(bag(read_training_shards(spark, shard_dir, 250)).elements())
        == list(enumerate(sequences))[250:]
    )


@pytest.mark.parametrize("runs", [{}, {"run_docs": 10}])
def test_shards_are_independent_of_partitioning_and_wave_count(spark, tmp_path, runs):
    def write_and_read_shards(name: str, docs_df, waves: int) -> list[bytes]:
        index = write_training_shards(
            docs_df, str(tmp_path / name), waves=waves, **runs, **SMALL_SHARD_OPTIONS
        )
        assert sorted(entry.slot for entry in index.collect()) == [
            *range(read_layout(str(tmp_path / name)).sequences)
        ]
        return [ids.tobytes() for ids in read_sequences(str(tmp_path / name))]

    rows = make_edge_case_documents()
    baseline = write_and_read_shards("one", table(spark, rows).coalesce(1), waves=1)
    assert baseline == write_and_read_shards("three", table(spark, rows[::-1]), waves=4)
    stored_ids = np.frombuffer(b"".join(baseline), "<u2")
    input_ids = [token for row in rows for token in encode_text(row[1])]
    assert sorted(stored_ids[stored_ids != EOS_TOKEN_ID]) == sorted(
        token for token in input_ids if token != EOS_TOKEN_ID
    )


def test_sample_manifest_matches_stored_sequences(spark, sample_dir, out_dir):
    manifest_df = store_training_order(spark, sample_dir, out_dir)
    assert "Broadcast" not in get_executed_plan(manifest_df)
    manifest_rows = manifest_df.collect()
    checksums = [
        zlib.crc32(ids) for ids in read_sequences(f"{out_dir}/training_shards")
    ]
    assert sorted((row.slot, row.ids_crc32) for row in manifest_rows) == list(
        enumerate(checksums)
    )
    texts = read_rows(sample_dir, "documents", "text")
    assert sum(row.n_tokens for row in manifest_rows) == sum(
        len(encode_text(text)) + 1 for (text,) in texts
    )


def test_empty_input_writes_layout_and_existing_output_is_not_overwritten(
    spark, out_dir
):
    assert (
        write_training_shards(
            table(spark, []), out_dir, **SMALL_SHARD_OPTIONS
        ).collect()
        == []
    )
    assert read_training_shards(spark, out_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_training_shards(table(spark, []), out_dir, **SMALL_SHARD_OPTIONS)
