"""Tests for k-d tree sharding: balance, locality and edge cases."""

import zlib
from collections import defaultdict
from random import Random

import pytest

from shelfmark.llm.kd_sharding import assign_shards
from shelfmark.llm.queries import shard_documents
from tests.llm.support import read_rows, table, with_conflicting_columns
from tests.support import bag, get_executed_plan

POINT_SCHEMA = "doc_id long, x double, y double, bytes long"


def group_by_shard(result) -> dict[int, list]:
    shards = defaultdict(list)
    for row in result.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_all_documents_are_assigned_to_size_balanced_shards(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    result = shard_documents(spark, sample_dir)
    assert bag(result, "doc_id", "size", "text_crc32") == {
        (doc_id, len(text) + 16, zlib.crc32(text)): 1 for doc_id, text in texts.items()
    }
    sizes = {
        shard: sum(row.size for row in rows)
        for shard, rows in group_by_shard(result).items()
    }
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(map(len, texts.values())) + 16
        for size in sizes.values()
    )
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


def test_null_empty_and_very_long_texts_each_get_a_slot(spark, odd_dir):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(odd_dir, "documents", "doc_id", "text")
    ]
    rows = [
        row
        for shard in group_by_shard(shard_documents(spark, odd_dir, shards=3)).values()
        for row in shard
    ]
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    ]


@pytest.mark.parametrize("shards_at_once", [100, 3])
def test_shards_match_sort_based_reference_tree(spark, shards_at_once):
    rng = Random(1)
    points = [
        (i, rng.random(), rng.random() ** 3, rng.randint(1, 99)) for i in range(400)
    ]
    points += [(400, 0.0, 0.0, 1), (401, 1.0, 1.0, 1)]
    total_bytes = sum(point[3] for point in points)
    expected = {}

    def split_node(
        node: list, first_shard: int, num_shards: int, start_offset: int
    ) -> None:
        if num_shards == 1:
            expected.update({point[0]: first_shard for point in node})
            return
        axis = max(
            (1, 2),
            key=lambda axis: max(p[axis] for p in node) - min(p[axis] for p in node),
        )
        left = []
        right = sorted(node, key=lambda point: point[axis])
        offset = start_offset
        while (
            offset + right[0][3] / 2 < (first_shard + num_shards // 2) * total_bytes / 7
        ):
            offset += right[0][3]
            left.append(right.pop(0))
        split_node(left, first_shard, num_shards // 2, start_offset)
        split_node(
            right, first_shard + num_shards // 2, num_shards - num_shards // 2, offset
        )

    split_node(points, 0, 7, 0)
    options = {"target_bytes": total_bytes // 7 + 1, "shards_at_once": shards_at_once}
    result = assign_shards(
        table(spark, points, POINT_SCHEMA), ["x", "y"], "bytes", **options
    )
    assert dict(bag(result, "doc_id", "shard").elements()) == expected


def test_categories_are_colocated_and_ties_are_split_across_shards(spark):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "if(id < 3000, 'en', NULL) AS lang", "5 AS bytes"
    )
    shards = group_by_shard(assign_shards(docs, ["lang"], "bytes", shards=4))
    assert [
        (len(shards[shard]), {row.lang for row in shards[shard]}) for shard in range(4)
    ] == [
        (1_000, {None}),
        *[(1_000, {"en"})] * 3,
    ]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_does_not_skew_shards(spark, hot_key):
    docs = spark.range(4_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS doc_id", "'en' AS lang", "5 AS bytes"
    )
    shards = group_by_shard(assign_shards(docs, ["lang"], "bytes", shards=4))
    assert [len(shards[shard]) for shard in range(4)] == [1_000] * 4


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nan, huge = float("nan"), 1.7e308
    points = [
        (None, None, None, None),
        (1, nan, None, -5),
        (2, huge, None, 10**9),
        (3, -huge, None, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, points + [(4, float("inf"), None, 1)] * 2, POINT_SCHEMA)
    )
    result = assign_shards(docs, ["x", "y"], "bytes", shards=3)
    assert sum(map(len, group_by_shard(result).values())) == 6
    assert set(bag(result, "row", "size", "key")) == {("mine",) * 3}
    assert len(bag(result.where("doc_id = 4"), "shard")) == 1


def test_empty_table_has_no_shards(spark):
    assert (
        assign_shards(
            table(spark, [], POINT_SCHEMA), ["x"], "bytes", shards=3
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign_shards(table(spark, [], POINT_SCHEMA), ["x"], "bytes")
