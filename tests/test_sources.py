"""Tests for hand-off file readers, output storage and scratch directories."""

import csv
import json
import sqlite3
from collections import defaultdict
from contextlib import closing
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark import workspace
from shelfmark.operators.catalog import list_variants
from shelfmark.operators.run_logs import (
    find_page_restart_points,
    find_repricing_restart_points,
)
from shelfmark.plans import pricing
from shelfmark.sources import filesystem, hand_offs, tsv
from shelfmark.sources.outputs import Outputs
from tests.awkward_data import NOTES
from tests.support import (
    DAY,
    assert_same_rows,
    bag,
    frame,
    to_money,
    make_page_log_row,
    run_sql,
    settings,
    stock,
    write_lines,
    write_tables,
)


def test_landing_files_are_selected_by_name_and_parsed_by_header(
    spark, tmp_path, out_dir
):
    landing_dir = tmp_path / "landing"
    crawl = [
        ["sku", "seller", "price", "asin"],
        ["A-01", 'the "best"', "7.5", "0012"],
        ["A-01", "x", "$1", "0013"],
    ]
    inventory = [
        ["asin_condition", "productid", "variantid", "quantity", "price"],
        ["0012_new", 2**53 + 1, 1, 3, 9],
    ]
    inventory += [["0013_new", 2, 2, "", ""], ["a_new", "?", 3, 1, 1]]
    write_lines(
        landing_dir / "aa_price_20240301_1newused.csv", *crawl, lineterminator="\r\n"
    )
    write_lines(landing_dir / "aa_reference_20240301_1.txt", *inventory)
    for ignored_file in (
        "aa_price_20240301_2newused.csv.tmp",
        "aa_price_20240229_1newused.csv",
        "notes.txt",
    ):
        write_lines(landing_dir / ignored_file, ["never opened"])

    prices = pricing.prepare_prices(
        spark,
        write_tables(tmp_path / "data"),
        out_dir,
        day=DAY,
        landing_dir=str(landing_dir),
    )
    assert set(bag(prices)) == {
        ("AA", DAY, 2**53 + 1, 1, to_money(7.5), 9, 3),
        ("AA", DAY, 2, 2, None, None, None),
    }
    assert list(bag(spark.read.parquet(f"{out_dir}/rejected_quotes"), "price")) == [
        ("$1",)
    ]
    assert list(
        bag(spark.read.parquet(f"{out_dir}/rejected_inventory"), "reject_reason")
    ) == [("id",)]


def test_malformed_landing_values_are_rejected_not_silently_coerced(
    spark, tmp_path, out_dir
):
    # Deliberately corrupted cells: markup with a line break, a currency sign, a fraction and a letter in numbers.
    crawl = [
        ["asin", "price", "sku"],
        ["a", "12\n<b>x</b>", "A-01"],
        ['b "2"\t', "7", "A-01"],
        ["c", "8"],
    ]
    inventory = [
        ["productid", "variantid", "price", "quantity", "asin_condition"],
        [1, 1, 9, 3, "a_new"],
    ]
    inventory += [
        [2, 2, "$20", 3, "a_new"],
        [3, 3, 9, "3.0", "a_new"],
        ["x4", 4, 9, 3, "a_new"],
    ]
    inventory += [[5, 5, 9, 3, 'b "2"\t_new']]
    write_lines(tmp_path / "landing/aa_price_20240301_1newused.csv", *crawl)
    write_lines(tmp_path / "landing/aa_reference_20240301_1.txt", *inventory)

    prices = pricing.prepare_prices(
        spark,
        write_tables(tmp_path / "data"),
        out_dir,
        landing_dir=f"{tmp_path}/landing",
    )
    assert bag(prices, "variant_id", "basic_price") == {(1, None): 1, (5, 7): 1}
    assert set(
        bag(spark.read.parquet(f"{out_dir}/rejected_quotes"), "reject_reason", "line")
    ) == {
        ("quote", 'a\t"12'),
        ("cells", '<b>x</b>"\tA-01'),
        ("cells", "c\t8"),
    }
    rejected = spark.read.parquet(f"{out_dir}/rejected_inventory")
    assert set(bag(rejected, "reject_reason", "productid", "price", "quantity")) == {
        ("price", "2", "$20", "3"),
        ("quantity", "3", "9", "3.0"),
        ("id", "x4", "9", "3"),
    }


def test_sample_tables_and_landing_files_produce_same_prices(
    spark, sample_dir, tmp_path
):
    for table, fields in (
        ("crawl_quotes", hand_offs.CRAWL_FIELDS),
        ("inventory_rows", hand_offs.INVENTORY_FIELDS),
    ):
        columns, rows_by_file = [field.name for field in fields], defaultdict(list)
        for row in run_sql(f"FROM {table}", sample_dir).to_pylist():
            # A landing file's run date comes only from its name, so skip rows whose file name has a different date.
            if f"{row['run_date']:%Y%m%d}" in row["file_name"]:
                rows_by_file[row["file_name"]].append(
                    [row[column] for column in columns]
                )
        for file_name, rows in rows_by_file.items():
            write_lines(tmp_path / file_name, columns, *rows)
    prices_from_files = pricing.prepare_prices(
        spark, sample_dir, landing_dir=str(tmp_path)
    )
    assert_same_rows(prices_from_files, pricing.prepare_prices(spark, sample_dir))


def test_costs_are_null_for_day_without_crawl_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    header = ["productid", "variantid", "price", "quantity", "asin_condition"]
    write_lines(
        landing_dir / "aa_reference_20240301_1.txt",
        header,
        [1, 1, 9, 3, "a_new"],
        quoting=csv.QUOTE_ALL,
    )
    write_lines(landing_dir / "aa_reference_20240301_2.txt", header)
    write_lines(landing_dir / "aa_reference_20240301_3.txt")
    prices = pricing.prepare_prices(
        spark, write_tables(tmp_path / "data"), landing_dir=str(landing_dir)
    )
    assert list(bag(prices).elements()) == [("AA", DAY, 1, 1, None, 9, 3)]


def test_update_files_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    rows = [[i, "AA", i, "9.99", "1.5", -2] for i in range(3, 500)]
    write_lines(
        tmp_path / "a.tsv",
        ["variant_id", "store", "product_id", "price", "basic_price", "sort_value"],
        *rows,
    )
    write_lines(
        tmp_path / "bb_update_price_list_20240301.csv",
        ["price", "variantid", "productid"],
        ["", 2, 1],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        updates = bag(
            hand_offs.filter_valid_records(
                hand_offs.read_update_files(spark, str(tmp_path))
            )
        )
    expected = [("AA", i, i, to_money(1.5), -2, None) for i in range(3, 500)]
    assert sorted(updates.elements()) == [*expected, ("BB", 1, 2, None, None, None)]


def test_missing_required_column_raises_error_with_file_name(spark, tmp_path):
    write_lines(tmp_path / "good.tsv", ["productid", "variantid", "price"], [1, 2, 3])
    write_lines(tmp_path / "bad.tsv", ["productid", "variant", "price"], [1, 2, 3])
    with pytest.raises(
        ValueError, match="bad.tsv has no column variant_id or variantid"
    ):
        hand_offs.read_update_files(spark, str(tmp_path))


def test_log_notes_round_trip_through_tsv(spark, tmp_path):
    notes = [note for note in NOTES if note != ""] + [
        "\\",
        "null",
        "\\N",
        "\r",
        "a\x00b",
        "x" * 100_000,
    ]
    rows = [
        make_page_log_row(seq, 1, note, run_date=DAY + timedelta(days=seq % 2))
        for seq, note in enumerate(notes)
    ]
    rows[0]["logged_at"] += timedelta(microseconds=1)
    log = frame(spark, "page_log", rows)
    log.coalesce(1).write.options(**tsv.WRITE_OPTIONS).partitionBy("run_date").csv(
        str(tmp_path / "logs")
    )
    assert_same_rows(hand_offs.read_log_files(spark, str(tmp_path / "logs")), log)


def test_restart_points_are_derived_from_per_store_log_files(spark, tmp_path):
    logged_at = "2024-03-01 12:00:00"
    pages = [
        [900, 2, 4, 4, "Done", logged_at],
        [900, 3, 4, 4, 'said "no"\tand\nleft', logged_at],
    ]
    write_lines(
        tmp_path / "pages/20240301/aa_log_20240301.txt",
        "num page end size note time".split(),
        *pages,
    )
    restart_points = find_page_restart_points(
        hand_offs.read_store_logs(spark, str(tmp_path / "pages"))
    )
    assert list(bag(restart_points, "store", "run_id", "next_page")) == [
        ("AA", 20240301, 3)
    ]

    tiers = [
        [1, 77, 9, 9, "Done", logged_at],
        [2, 78, 50, 80, "Processing", logged_at],
        [2, 79, 61, 80, "lost", logged_at],
    ]
    write_lines(
        tmp_path / "prices/aa_log_20240301.txt",
        "group id index size note time".split(),
        *tiers,
    )
    restart_points = find_repricing_restart_points(
        hand_offs.read_store_logs(spark, str(tmp_path / "prices"), "price_log")
    )
    assert list(bag(restart_points, "next_tier", "next_index")) == [(2, 50)]


def test_read_catalog_export_preserves_values_and_fails_on_malformed_page(
    spark, tmp_path
):
    variants = [{"id": 2**53 + 1, "price": "19.90", "barcode": "0012", "sku": ""}]
    products = [
        {"id": 1, "images": [], "variants": variants},
        {"id": 2, "images": [{}], "variants": []},
    ]
    (tmp_path / "page1.json").write_text(json.dumps({"products": products}))
    variants_df = list_variants(hand_offs.read_catalog_export(spark, str(tmp_path)))
    assert set(
        bag(
            variants_df,
            "variant_no",
            "image_count",
            "variant_id",
            "price",
            "barcode",
            "sku",
        )
    ) == {
        (1, 0, 2**53 + 1, to_money(19.9), "0012", ""),
        (0, 1, None, None, None, None),
    }
    (tmp_path / "page2.json").write_text(
        json.dumps({"products": [{"id": 3}]}, indent=2)
    )
    assert (
        len(
            bag(hand_offs.read_catalog_export(spark, str(tmp_path), page_per_file=True))
        )
        == 3
    )
    (tmp_path / "page2.json").write_text('{"products": [{"id": 3}')
    with pytest.raises(Exception, match="page2.json"):
        hand_offs.read_catalog_export(spark, str(tmp_path)).collect()


def test_single_table_price_files_are_read_and_others_reported_as_skipped(
    spark, tmp_path, out_dir
):
    def write_sqlite_file(name, **tables):
        with closing(sqlite3.connect(price_dir / name)) as connection, connection:
            for table, rows in tables.items():
                connection.execute(f"CREATE TABLE {table} (a, b, c)")
                connection.executemany(f"INSERT INTO {table} VALUES (?, ?, NULL)", rows)

    price_dir = tmp_path / "files"
    price_dir.mkdir()
    write_sqlite_file(
        "AA_20240301_1.db",
        book_new=[("book1", "5.50"), ("book1", 6.25), ("book2", "None")],
    )
    write_sqlite_file("AA_20240301_2.db", book_used=[("book3", "1")])
    write_sqlite_file("AA_20240301_3.db", book_new=[("book3", "1")], book_used=[])
    (price_dir / "AA_20240301_4.db").write_bytes(
        b"made-up bytes that are no database" * 9
    )
    data_dir = write_tables(
        tmp_path / "data", inventory_rows=[stock(n, 20, 1) for n in (1, 2, 3)]
    )

    costs = pricing.merge_price_files(spark, data_dir, str(price_dir), out_dir)
    assert sorted(bag(costs, "variant_id", "basic_price")) == [
        (1, to_money(5.5)),
        (1, to_money(6.25)),
        (2, 0),
        (3, 0),
    ]
    assert set(
        bag(spark.read.parquet(f"{out_dir}/skipped_files"), "file_name", "skip_reason")
    ) == {
        ("AA_20240301_3.db", "holds 2 tables"),
        ("AA_20240301_4.db", "file is not a database"),
    }


def test_uncommitted_version_is_neither_read_nor_overwritten(spark, out_dir):
    outputs = Outputs(spark, out_dir)
    assert outputs.latest("numbers", "id bigint").isEmpty()
    outputs.write("numbers", spark.range(1))
    uncommitted_dir = Path(out_dir, "numbers", "version=2")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert list(bag(outputs.latest("numbers", "id bigint"))) == [(0,)]
    outputs.write("numbers", spark.range(5, 6))
    assert set(bag(outputs.history("numbers", "id bigint, version int"))) == {
        (0, 1),
        (5, 3),
    }
    assert (uncommitted_dir / "part-0.parquet").exists()


def test_store_codes_round_trip_as_partition_values(spark, out_dir):
    stores = spark.sql("SELECT 1 AS n, explode(array('007', '', 'a/b c')) AS store")
    assert_same_rows(Outputs(spark, out_dir).write("stores", stores, ["store"]), stores)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = workspace.materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    outer_dir = workspace.create_scratch_dir(spark)
    with workspace.scratch_scope():
        scoped_dirs = [
            workspace.create_scratch_dir(spark),
            *workspace.run_concurrently(spark, lambda: Outputs(spark).root),
        ]
    assert [filesystem.exists(spark, path) for path in (outer_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_create_scratch_dir_raises_on_cluster_without_shared_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/own"}
            )
        )


def test_checkpoint_dir_falls_back_to_shared_warehouse():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert workspace.get_checkpoint_dir(session) == "hdfs:///warehouse/_scratch"
