"""Tests for streaming price list updates from tab-separated files in a landing directory."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from shelfmark import plain_sql
from shelfmark.streaming import landed_files
from shelfmark.streaming.landed_files import stream_landed_files
from tests.support import (
    DAY,
    assert_same_rows,
    bag,
    dying_at_seal,
    fail,
    to_sorted_rows,
    run_sql,
    settings,
    write_lines,
    write_tables,
)

CRAWL_HEADER = ["asin", "price", "sku"]
INVENTORY_HEADER = ["productid", "variantid", "price", "quantity", "asin_condition"]


def test_incremental_ingestion_matches_batch_prices(
    spark, awkward_dir, tmp_path, out_dir
):
    rows_by_path = defaultdict(list)
    for table, store_col in (("crawl_quotes", "store"), ("inventory_rows", "site")):
        for row in run_sql(f"FROM {table}", awkward_dir).to_pylist():
            rows_by_path[
                f"{store_col}={row.pop(store_col)}/run_date={row.pop('run_date')}/{row.pop('file_name')}"
            ].append(row)
    for batch in range(3):
        for file_index, (path, rows) in enumerate(
            sorted(rows_by_path.items())[batch::3]
        ):
            header = sorted(rows[0], reverse=file_index % 2)
            write_lines(
                tmp_path / "landing" / path,
                header,
                *([row[name] for name in header] for row in rows),
            )
        prices_df = stream_landed_files(
            spark, awkward_dir, f"{tmp_path}/landing", out_dir
        )
    expected = run_sql(plain_sql.statement("prepare_prices"), awkward_dir)
    assert_same_rows(prices_df.drop("inventory_file", "crawl_file"), expected)
    assert set(
        bag(spark.read.parquet(f"{out_dir}/landed_files/files"), "file_path").values()
    ) == {1}


def test_joins_files_in_either_arrival_order_and_recovers_from_failures(
    spark, tmp_path, out_dir, monkeypatch
):
    def run_stream(**options):
        prices_df = stream_landed_files(
            spark, data_dir, str(landing_dir), out_dir, **options
        )
        return to_sorted_rows(prices_df, "variant_id", "basic_price", "crawl_file")

    data_dir = write_tables(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    early_file = "aa_price_20240301 early-newused.csv"
    late_file = "aa_price_20240301_late-newused.csv"
    write_lines(
        landing_dir / early_file,
        ["seller", *CRAWL_HEADER],
        ["x", "a", 1, "A-01"],
        ["x", "a", "$1", "A-01"],
    )
    write_lines(
        landing_dir / "aa_reference_20240229_1.txt",
        INVENTORY_HEADER,
        [9, 9, 9, 3, "a_new"],
    )
    write_lines(landing_dir / f"{late_file}.tmp", ["never opened"])
    assert run_stream() == [(9, None, None)]
    untouched_files = list(
        (
            tmp_path / "out/landed_files/price_list/store=AA/run_date=2024-02-29"
        ).iterdir()
    )

    write_lines(
        landing_dir / "aa_reference_20240301_1.txt",
        INVENTORY_HEADER,
        [1, 1, 9, 3, "a_new"],
        [2, 2, 9, 3, 'b\n"\t_new'],
    )
    write_lines(
        landing_dir / "aa_reference_20240301_2.txt",
        INVENTORY_HEADER[1:],
        [3, 9, 3, "a_new"],
    )
    with dying_at_seal("covered_batches", 1):
        run_stream()
    assert run_stream() == [(1, 1, early_file), (2, None, None), (9, None, None)]

    write_lines(
        landing_dir / f"store=AA/run_date={DAY}/{late_file}",
        CRAWL_HEADER[::-1],
        *[["A\n\n-01", 2, 'b\n"\t']] * 2,
    )
    write_lines(
        landing_dir / f"store=AA/run_date={DAY}/aa_price_20240229_1newused.csv",
        CRAWL_HEADER,
        ["a", 5, "A-01"],
    )
    original_append = landed_files.append_batch
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patch.setattr(
            landed_files, "append_batch", lambda *args: fail(original_append(*args))
        )
        run_stream()
    assert run_stream() == [
        (1, 1, early_file),
        (2, 2, late_file),
        (2, 2, late_file),
        (9, None, None),
    ]

    assert all(file.exists() for file in untouched_files)
    rejected_df = spark.read.parquet(f"{out_dir}/landed_files/rejected_quotes")
    assert to_sorted_rows(rejected_df, "reject_reason", "line") == [
        ("file", "a\t5\tA-01"),
        ("price", "x\ta\t$1\tA-01"),
    ]
    (rejected_file,) = (
        spark.read.parquet(f"{out_dir}/landed_files/files")
        .where("size(missing_columns) > 0")
        .collect()
    )
    assert rejected_file.file_path.endswith(
        "aa_reference_20240301_2.txt"
    ) and rejected_file.missing_columns == ["productid"]


def test_header_applies_to_all_splits_of_large_file(spark, tmp_path):
    lines = ([i, i, 9, 3, "a_new"] for i in range(300))
    write_lines(
        tmp_path / "landing/aa_reference_20240301_1.txt", INVENTORY_HEADER, *lines
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        prices_df = stream_landed_files(
            spark, write_tables(tmp_path / "data"), f"{tmp_path}/landing"
        )
    assert to_sorted_rows(prices_df, "variant_id") == [(i,) for i in range(300)]
