"""Tests for bucketed tables and insert constraints, checked against SQLite and simulated row-by-row inserts."""

import re
import sqlite3
from contextlib import closing
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from shelfmark.operators import inserts
from shelfmark.operators.constraints import Constraints
from shelfmark.operators.inserts import validate_inserts
from shelfmark.sources.keyed_tables import (
    MAX_LOOKUP_KEYS,
    BucketedTable,
    ConstrainedTable,
)
from shelfmark.sources.named_tables import NamedTable, list_table_names
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.run_log import FAN_IN
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    dying_at_seal,
    get_executed_plan,
    to_sorted_rows,
    settings,
)

SCHEMA = "turn int, id int, shelf string, book string, price int"
CONSTRAINTS = Constraints(
    primary_key=["id"], unique=[["shelf", "book"]], not_null=["price"]
)


def make_rows_df(spark, rows: list[tuple]):
    values = ", ".join(
        f"({', '.join('NULL' if value is None else repr(value) for value in row)})"
        for row in rows
    )
    return spark.sql(f"SELECT inline(CAST(array({values}) AS array<struct<{SCHEMA}>>))")


def corrupt_all_but_one_bucket(spark, directory: Path, condition: str) -> None:
    """Corrupt every bucket file in ``directory`` except the one containing the row that matches ``condition``."""
    files = list(directory.rglob("part-*.parquet"))
    (matching_file,) = (
        spark.read.parquet(str(directory))
        .where(condition)
        .select("_metadata.file_name")
        .first()
    )
    assert len(files) == 8
    for file in files:
        if file.name != matching_file:
            file.write_bytes(b"x" * file.stat().st_size)


def simulate_sequential_inserts(rows: list[tuple]) -> list[tuple]:
    seq_by_id = {}
    seq_by_unique_key = {}
    outcomes = []
    for seq, row_id, *unique_key, price in rows:
        if None in (row_id, price):
            outcomes.append((seq, "not_null", None))
        elif row_id in seq_by_id:
            outcomes.append((seq, "primary_key", seq_by_id[row_id]))
        elif None not in unique_key and tuple(unique_key) in seq_by_unique_key:
            outcomes.append((seq, "unique", seq_by_unique_key[tuple(unique_key)]))
        else:
            seq_by_id[row_id] = seq_by_unique_key[tuple(unique_key)] = seq
            outcomes.append((seq, "inserted", None))
    return outcomes


def test_join_shuffles_only_unbucketed_side_and_handles_skewed_key(spark, out_dir):
    stored_df = spark.range(3 * MAX_LOOKUP_KEYS).selectExpr(
        "'AA' AS store", "id", "id * 2 AS price"
    )
    table = BucketedTable.create(
        Outputs(spark, out_dir),
        "prices",
        stored_df.schema,
        [["store", "id"]],
        buckets=5,
    )
    table.append(stored_df)
    keys_df = spark.range(-5, 2 * MAX_LOOKUP_KEYS).selectExpr(
        "'AA' AS store", "int(nullif(id, 7)) AS id"
    )
    with settings(spark, LARGE_DATA_CONF):
        for result_df, how in (
            (table.attach(keys_df, ["id", "store"]), "left"),
            (table.look_up(keys_df), "inner"),
        ):
            assert_same_rows(result_df, keys_df.join(stored_df, ["store", "id"], how))
            plan = get_executed_plan(result_df)
            assert (
                "Bucketed: true" in plan
                and len(re.findall(r"Exchange hashpartitioning\(_key#\d+, 5\)", plan))
                == 1
            )

        skewed_df = spark.range(200_000).selectExpr(
            "'AA' AS store", "if(id % 100 = 0, id, 3) AS id"
        )
        counts_df = table.attach(skewed_df, ["store", "id"]).groupBy("price").count()
        assert_same_rows(
            counts_df,
            skewed_df.join(stored_df, ["store", "id"], "left").groupBy("price").count(),
        )
        assert "Union" in get_executed_plan(counts_df)
    with pytest.raises(ValueError, match="none of the keys"):
        table.get(price=2)


def test_appends_are_merged_and_readable_after_reopening(spark, out_dir):
    outputs = Outputs(spark, out_dir)
    existing_tables = set(list_table_names(spark))
    table = BucketedTable.create(outputs, "numbers", "id bigint", [["id"]], buckets=1)
    for row_id in range(FAN_IN + 1):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    for name in set(list_table_names(spark)) - existing_tables:
        NamedTable(spark, name).drop()
    reopened_df = (
        BucketedTable(outputs, "numbers")
        .read()
        .selectExpr("id", "input_file_name() AS file")
    )
    assert to_sorted_rows(reopened_df, "id") == [
        (row_id,) for row_id in range(FAN_IN + 1)
    ]
    assert len(set(to_sorted_rows(reopened_df, "file"))) == 2


def test_single_key_lookup_or_insert_reads_one_bucket(spark, out_dir):
    table = ConstrainedTable.create(
        Outputs(spark, out_dir), "stock", SCHEMA, CONSTRAINTS, buckets=8
    )
    table.insert(
        make_rows_df(spark, [(i, i, "s", f"b{i}", 5) for i in range(80)]), ["turn"]
    )
    for index_dir in ("by-id", "by-shelf-book"):
        corrupt_all_but_one_bucket(spark, Path(out_dir, "stock", index_dir), "id = 7")

    lookup_dfs = (
        table.get(id=7),
        table.get(book="b7", shelf="s"),
        table.look_up(spark.sql("SELECT 7L AS id")),
    )
    assert [to_sorted_rows(df) for df in lookup_dfs] == [[(7, 7, "s", "b7", 5)]] * 3
    rejected_df = table.insert(make_rows_df(spark, [(99, 7, "s", "b7", 6)]), ["turn"])
    assert to_sorted_rows(rejected_df, "outcome", "broken_columns", "held.price") == [
        ("primary_key", ("id",), 5)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_batch_inserts_match_sequential_sqlite_inserts_after_failure(spark, out_dir):
    rng, outputs = Random(0), Outputs(spark, out_dir)
    choices = (
        [None, *range(40)],
        [None, "a", "a", "a", "ab", "A"],
        [None, "", "b", *"cdefghij"],
        [None, *range(9)],
    )
    rows = [(seq, *map(rng.choice, choices)) for seq in range(240)]
    first_df = make_rows_df(spark, rows[:30])
    second_df = make_rows_df(spark, rows[30:])

    with dying_at_seal("stock", 2):
        ConstrainedTable.create(
            outputs, "stock", SCHEMA, CONSTRAINTS, buckets=2
        ).insert(first_df, ["turn"], "first")
    table = ConstrainedTable(outputs, "stock")
    assert table.read().isEmpty() and table.refused().isEmpty()
    table.insert(first_df, ["turn"], "first")
    outcomes_df = table.insert(second_df, ["turn"]).union(
        table.insert(first_df, ["turn"], "first")
    )
    assert to_sorted_rows(outcomes_df, "turn", "outcome") == [
        row[:2] for row in simulate_sequential_inserts(rows)
    ]
    rejected_df = table.refused().selectExpr("turn", "outcome", "held.turn AS holder")
    assert to_sorted_rows(rejected_df) == [
        row for row in simulate_sequential_inserts(rows) if row[1] != "inserted"
    ]

    with closing(sqlite3.connect(":memory:")) as conn:
        columns = "turn, id NOT NULL PRIMARY KEY, shelf, book, price NOT NULL"
        conn.execute(f"CREATE TABLE t ({columns}, UNIQUE (shelf, book))")
        conn.executemany("INSERT OR IGNORE INTO t VALUES (?, ?, ?, ?, ?)", rows)
        assert to_sorted_rows(table.read()) == sorted(conn.execute("SELECT * FROM t"))
    with pytest.raises(ValueError, match="defined otherwise"):
        ConstrainedTable.create(
            outputs, "stock", SCHEMA, Constraints(primary_key=["id"])
        )


def test_resolves_long_conflict_chain_and_many_duplicates(spark):
    # Each row in the chain conflicts with one neighbour on the primary key and with the other on the unique key.
    rows = [(seq, seq // 2, "s", f"b{(seq + 1) // 2}", 1) for seq in range(120)] + [
        (500, 500, "s", "x", 1)
    ] * 60
    batch_df = make_rows_df(spark, rows)
    with settings(spark, LARGE_DATA_CONF):
        outcomes_df = validate_inserts(
            batch_df,
            CONSTRAINTS,
            ["turn"],
            lambda keys: batch_df.limit(0),
            walk_rows=70,
        )
        assert to_sorted_rows(
            outcomes_df.selectExpr("turn", "outcome", "held.turn AS holder")
        ) == simulate_sequential_inserts(rows)


def test_deduplicates_candidate_keys_and_skips_next_key_check_for_resolved_rows(
    spark, monkeypatch
):
    # Ten ids repeatedly map to eight unique keys. The first row for each id has a null price.
    rows = [
        (seq, seq % 10, "s", f"b{seq % 10 % 8}", 1 if seq >= 10 else None)
        for seq in range(100)
    ]
    batch_df = make_rows_df(spark, rows)
    monkeypatch.setattr(
        inserts, "_winners", winners_spy := Mock(wraps=inserts._winners)
    )
    monkeypatch.setattr(inserts, "skew_join", join_spy := Mock(wraps=inserts.skew_join))
    outcomes_df = validate_inserts(
        batch_df, CONSTRAINTS, ["turn"], lambda keys: batch_df.limit(0)
    )
    assert to_sorted_rows(
        outcomes_df.selectExpr("turn", "outcome", "held.turn AS holder")
    ) == simulate_sequential_inserts(rows)
    assert winners_spy.call_args.args[0].count() == 10
    assert (
        join_spy.call_args.args[0].count()
        == outcomes_df.where("outcome = 'unique'").count()
        == 18
    )


def test_duplicate_rows_with_null_in_unique_key_are_all_inserted(spark):
    batch_df = make_rows_df(
        spark, [(seq, 1, "s", None if seq < 3 else "b", 1) for seq in range(5)]
    )
    outcomes_df = validate_inserts(
        batch_df,
        Constraints(unique=[["shelf", "book"]]),
        ["turn"],
        lambda keys: batch_df.limit(0),
    )
    assert to_sorted_rows(outcomes_df, "turn", "outcome") == [
        *((seq, "inserted") for seq in range(4)),
        (4, "unique"),
    ]
