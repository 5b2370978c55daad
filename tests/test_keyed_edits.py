"""Tests for updates and deletes on keyed tables, checked against in-memory lists and hand-computed results."""

import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from shelfmark.plans.price_tables import maintain_stock_table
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
    DAY,
    assert_same_rows,
    dying_at_seal,
    edit,
    get_executed_plan,
    to_sorted_rows,
    settings,
    stock,
    write_tables,
)
from tests.test_keyed_tables import CONSTRAINTS, SCHEMA, make_rows_df


def list_parquet_files(directory: Path) -> set[str]:
    return {str(file) for file in directory.rglob("part-*.parquet")}


def test_appends_and_deletes_survive_merges_and_compaction(spark, out_dir):
    rng = Random(0)
    outputs = Outputs(spark, out_dir)
    existing_tables = set(list_table_names(spark))
    row_pool = [
        (0, row_id, "s", book, None)
        for row_id in (None, 1, 2)
        for book in (None, "", "b")
    ]
    table, expected = (
        BucketedTable.create(outputs, "stock", SCHEMA, [["id"], ["book"]], buckets=2),
        row_pool * 2,
    )
    table.append(make_rows_df(spark, expected))
    # The next merge excludes the compacted segment, so that merge must retain its tombstones.
    table.compact()
    for batch in range(FAN_IN + 1):
        added, removed = rng.choices(row_pool[2:], k=3), [
            row_pool[0] if batch == 0 else rng.choice(row_pool[2:])
        ]
        table.append(make_rows_df(spark, added), removed=make_rows_df(spark, removed))
        expected = [row for row in expected if row not in removed] + added
        if batch >= FAN_IN - 2:
            assert_same_rows(table.read(), make_rows_df(spark, expected))

    for name in set(list_table_names(spark)) - existing_tables:
        NamedTable(spark, name).drop()
    table = BucketedTable(outputs, "stock")
    assert_same_rows(
        table.get(book="b"), make_rows_df(spark, expected).where("book = 'b'")
    )
    table.compact()
    assert_same_rows(table.read(), make_rows_df(spark, expected))
    assert "Window" not in get_executed_plan(table.read())


def test_edit_writes_only_changed_rows_and_join_does_not_shuffle_bucketed_side(
    spark, out_dir
):
    stored_df = spark.range(3 * MAX_LOOKUP_KEYS).selectExpr("id", "id * 2 AS price")
    table = BucketedTable.create(
        Outputs(spark, out_dir), "prices", stored_df.schema, [["id"]], buckets=5
    )
    table.append(stored_df)
    files_before = list_parquet_files(Path(out_dir))
    expected_df = stored_df.where("id != 8").replace(14, 15, "price")
    table.append(expected_df.where("id = 7"), removed=stored_df.where("id IN (7, 8)"))
    files_after = list_parquet_files(Path(out_dir))
    assert files_before < files_after
    assert to_sorted_rows(
        spark.read.parquet(*files_after - files_before), "id", "price"
    ) == [(7, 14), (7, 15), (8, 16)]

    assert to_sorted_rows(table.get(id=7)) == [(7, 15)] and table.get(id=8).isEmpty()
    keys_df = spark.range(2 * MAX_LOOKUP_KEYS)
    with settings(spark, LARGE_DATA_CONF):
        for result_df, how in (
            (table.attach(keys_df, ["id"]), "left"),
            (table.look_up(keys_df), "inner"),
        ):
            assert_same_rows(result_df, keys_df.join(expected_df, "id", how))
            plan = get_executed_plan(result_df)
            assert (
                "Bucketed: true" in plan
                and len(re.findall(r"Exchange hashpartitioning\(_key#\d+, 5\)", plan))
                == 1
            )
            assert not re.search(r"Exchange hashpartitioning\([^)]*price", plan)


def test_updates_and_deletes_preserve_constraints_and_apply_exactly_once(
    spark, out_dir
):
    outputs = Outputs(spark, out_dir)
    rows = [(0, row_id, "s", book, 5) for row_id, book in enumerate("abcdefg")]
    table = ConstrainedTable.create(
        outputs, "stock", SCHEMA, CONSTRAINTS, buckets=2, indexes=[["shelf"]]
    )
    table.insert(
        make_rows_df(spark, [*rows, (0, 7, "t", "x", 5), (0, 8, "t", None, 5)]), ["id"]
    )
    assert to_sorted_rows(
        table.delete(spark.sql("VALUES ('t'), ('t'), (NULL) AS t(shelf)")), "id"
    ) == [(7,), (8,)]

    changes = [
        (
            1,
            0,
            None,
            "b",
            9,
        ),  # Conflicts with row 1, which only releases this key in the same batch.
        (3, 1, None, "new", None),
        (4, 2, None, "new", 9),  # Conflicts with the earlier update to row 1.
        (5, 3, "t", "x", None),  # The delete above freed this key.
        *[(6, 4, None, None, 6), (7, 4, None, None, 7), (8, 4, None, "e", None)],
        (9, 5, "s", "f", 5),
        *[(9, 99, None, None, 1), (9, None, None, None, 1)],
    ]
    with dying_at_seal("stock", 1):
        table.update(
            make_rows_df(spark, changes).select("turn", "id", "price"),
            ["id"],
            ["turn"],
            "monday",
        )
    table = ConstrainedTable(outputs, "stock")
    assert to_sorted_rows(table.read()) == rows

    for batch in (changes, changes[:1]):
        outcomes_df = table.update(
            make_rows_df(spark, batch), ["id"], ["turn"], "monday"
        )
        assert to_sorted_rows(
            outcomes_df.selectExpr("id", "outcome", "held.id AS holder")
        ) == [
            *[(0, "unique", 1), (1, "updated", None), (2, "unique", 1)],
            *[(3, "updated", None), (4, "updated", None), (5, "unchanged", None)],
        ]
    rows[1], rows[3], rows[4] = (
        (0, 1, "s", "new", 5),
        (0, 3, "t", "x", 5),
        (0, 4, "s", "e", 7),
    )
    assert to_sorted_rows(table.read()) == rows
    assert (
        to_sorted_rows(table.get(shelf="t")) == [rows[3]]
        and table.get(shelf="s", book="b").isEmpty()
    )
    assert to_sorted_rows(
        table.refused().selectExpr("id", "book", "previous.book AS kept")
    ) == [(0, "b", "a"), (2, "new", "c")]
    with pytest.raises(ValueError, match="but the table has"):
        table.update(spark.sql("SELECT 1 AS id, 0.5D AS price"), ["id"], ["id"])


def test_stock_table_applies_daily_loads_and_rerun_writes_nothing(
    spark, tmp_path, out_dir
):
    def make_row(day_offset: int, variant_id: int, book_id: int, price: int) -> dict:
        overrides = {"productid": variant_id, "asin_condition": f"{book_id:010}_new"}
        return stock(variant_id, price, 1, day=DAY + timedelta(day_offset), **overrides)

    def run_job(subdir: str, rows: list[dict]) -> list[tuple]:
        requests = [edit(1, "delete_product", product_id=3)]
        data_dir = write_tables(
            tmp_path / subdir, inventory_rows=rows, edit_requests=requests
        )
        return to_sorted_rows(
            maintain_stock_table(spark, data_dir, out_dir),
            "variant_id",
            "old_price",
            "outcome",
        )

    # Variant 2 conflicts with variant 1's unique key, and new variant 5 reuses the deleted product's key.
    rows = [
        *(make_row(0, i, i, 10) for i in range(1, 5)),
        make_row(1, 1, 1, 12),
        make_row(1, 2, 1, 12),
    ]
    rows += [make_row(1, 3, 3, 12), make_row(1, 5, 3, 12)]
    expected = [
        (1, 12, "updated"),
        (2, 10, "unique"),
        (4, 10, "unlisted"),
        (5, 12, "inserted"),
    ]
    assert run_job("first", rows) == expected
    files_before = list_parquet_files(Path(out_dir))
    assert (
        run_job("again", rows) == expected
        and list_parquet_files(Path(out_dir)) == files_before
    )
    expected = [
        (1, 12, "unchanged"),
        (2, 10, "unlisted"),
        (4, 10, "unlisted"),
        (5, 14, "updated"),
    ]
    assert run_job("next", [make_row(2, 1, 1, 12), make_row(2, 5, 3, 14)]) == expected
