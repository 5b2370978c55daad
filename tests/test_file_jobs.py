"""Test the jobs that ingest update lists and run logs from files."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfmark.operators import repricing
from shelfmark.operators.catalog import flatten_variants
from shelfmark.plans.consumed_lists import ChangedListError
from shelfmark.plans.file_jobs import apply_update_files, resume_from_log_files
from shelfmark.plans.planning import plan_repricing
from shelfmark.plans.snapshots import read_stored_catalog
from shelfmark.sources import hand_offs
from tests.support import (
    DAY,
    assert_same_rows,
    dying_at_write,
    fail,
    to_sorted_rows,
    product,
    profile,
    quote,
    stock,
    update,
    variant,
    write_lines,
    write_tables,
)

SHORT_HEADER = ["productid", "variantid", "price", "sort_value"]
LONG_HEADER = ["variant_id", "product_id", "basic_price", "sort_value", "quantity"]


def test_merges_both_file_schemas_and_accounts_for_every_line(
    spark, tmp_path, out_dir, monkeypatch
):
    lists_dir = tmp_path / "lists"
    short_rows = [
        [1, 1, 10, 4],
        [1, 1, 10, 4],
        ["", 2, 10, 4],
        [1, 2, "$10", 4],
        [1, 9, 10, 1],
    ]
    write_lines(
        lists_dir / "aa_update_price_list_20240301.csv", SHORT_HEADER, *short_rows
    )
    write_lines(
        lists_dir / f"store=AA/run_date={DAY}/more.csv",
        LONG_HEADER,
        [1, 1, 0, 20, 3],
        [2, 1, 10, 0, 1],
    )
    for other_day_file in (
        "aa_update_price_list_20240229.csv",
        "store=AA/run_date=2024-02-29/old.csv",
    ):
        write_lines(lists_dir / other_day_file, ["never opened"])
    data_dir = write_tables(
        tmp_path / "data", catalog_products=[product(1, variant(1, 20, 7), variant(2))]
    )

    with dying_at_write("catalog", 2):
        apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir)
    monkeypatch.setattr(repricing, "apply_updates", fail)
    lines = apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir)
    assert to_sorted_rows(
        lines,
        "outcome",
        "variant_id",
        "line_count",
        "work_no",
        "tier",
        "new_price",
        "new_quantity",
    ) == [
        ("no_id", 2, 1, None, None, None, None),
        ("no_tier", 2, 1, None, None, None, None),
        ("repriced", 1, 2, 2, 2, 24, 3),
        ("sold_out", 1, 1, 1, 1, 20, 0),
        ("unknown", 9, 1, 3, 2, None, None),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/update_files/unreadable_lines/version=1"),
        "fault",
        "line",
    ) == [("basic_price", "1\t2\t$10\t4")]
    assert to_sorted_rows(
        flatten_variants(read_stored_catalog(spark, out_dir), "price"), "price"
    ) == [(20,), (24,)]
    with pytest.raises(FileNotFoundError, match="no update list"):
        apply_update_files(spark, data_dir, str(lists_dir), DAY + timedelta(days=1))


def test_reprocessing_late_and_corrected_files_matches_single_run(
    spark, tmp_path, out_dir, monkeypatch
):
    lists_dir = tmp_path / "lists"
    single_run_dir = str(tmp_path / "at_once")
    first_file = lists_dir / "aa_update_price_list_20240301.csv"
    late_file = lists_dir / f"store=AA/run_date={DAY}/late.csv"
    variants = [
        variant(1, 20, 7),
        variant(2, None, None),
        variant(3, 20, 7),
        variant(4, 20, 7),
    ]
    data_dir = write_tables(tmp_path / "data", catalog_products=[product(1, *variants)])
    write_lines(first_file, SHORT_HEADER, [1, 1, 10, 4], [1, 2, 10, 4], [1, 4, 10, 4])
    apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir)

    # Variant 1 gets a new cost, the update for 2 is removed, 3 is added, and 4 now sells out before it is repriced.
    corrected_rows = [[1, 1, 20, 4], [1, 4, 10, 4]]
    added_rows = [[1, 3, 10, 4], [1, 4, 0, 9]]
    write_lines(first_file, SHORT_HEADER, *corrected_rows)
    write_lines(late_file, SHORT_HEADER, *added_rows)
    with pytest.raises(
        ChangedListError, match=r"AA for 2024-03-01 .*20240301\.csv, .*late\.csv"
    ):
        apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir, revise=False)
    revised = apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir)
    assert_same_rows(
        revised,
        apply_update_files(spark, data_dir, str(lists_dir), DAY, single_run_dir),
    )
    assert_same_rows(
        read_stored_catalog(spark, out_dir), read_stored_catalog(spark, single_run_dir)
    )
    states = flatten_variants(
        read_stored_catalog(spark, out_dir), "price", stock="inventory_quantity"
    )
    assert to_sorted_rows(states, "variant_id", "price", "stock") == [
        (1, 34, 7),
        (2, None, None),
        (3, 24, 7),
        (4, 24, 3),
    ]

    write_lines(first_file, SHORT_HEADER, *added_rows)
    write_lines(late_file, SHORT_HEADER, *corrected_rows)
    monkeypatch.setattr(repricing, "apply_updates", fail)
    assert_same_rows(
        apply_update_files(spark, data_dir, str(lists_dir), DAY, out_dir, revise=False),
        revised,
    )
    manifest = spark.read.parquet(f"{out_dir}/update_files/consumed_files")
    assert to_sorted_rows(manifest, "revision", "line_count") == [
        (0, 3),
        (1, 2),
        (1, 2),
    ]


def test_emptied_list_rolls_back_updates_unless_superseded(spark, tmp_path, out_dir):
    def write_and_apply(run_date, *lines):
        write_lines(
            tmp_path / f"lists/aa_update_price_list_{run_date:%Y%m%d}.csv",
            SHORT_HEADER,
            *lines,
        )
        return apply_update_files(
            spark, data_dir, f"{tmp_path}/lists", run_date, out_dir, stores=["AA"]
        )

    data_dir = write_tables(
        tmp_path / "data", catalog_products=[product(1, variant(1), variant(2))]
    )
    write_lines(
        tmp_path / "lists/bb_update_price_list_20240301.csv",
        ["a broken header"],
        ["never opened"],
    )
    write_and_apply(DAY, [1, 1, 10, 4], [1, 2, 10, 4])
    assert to_sorted_rows(
        write_and_apply(DAY + timedelta(days=1), [1, 2, 20, 4]),
        "old_price",
        "new_price",
    ) == [(24, 34)]
    assert write_and_apply(DAY).isEmpty()
    assert to_sorted_rows(
        flatten_variants(read_stored_catalog(spark, out_dir), "price"),
        "variant_id",
        "price",
    ) == [(1, 20), (2, 34)]
    superseded = spark.read.parquet(f"{out_dir}/update_files/superseded_variants")
    assert to_sorted_rows(superseded, "run_date", "variant_id", "price") == [
        (DAY, 2, 20)
    ]


def test_stored_plan_loads_as_update_list_with_special_characters_in_store_name(
    spark, tmp_path, out_dir
):
    store = "A+B: 5%"
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile(store)],
        crawl_quotes=[quote("book1", "10", store)],
        inventory_rows=[stock(1, 20, 3, store)],
        catalog_products=[product(1, variant(1), store=store)],
    )
    plan_repricing(spark, data_dir, out_dir)
    assert to_sorted_rows(
        apply_update_files(spark, data_dir, f"{out_dir}/plan", DAY),
        "store",
        "new_price",
    ) == [(store, 24)]


def test_resume_uses_latest_log_files_and_is_idempotent(spark, tmp_path, out_dir):
    timestamp = "2024-03-01 12:00:00"
    previous_day = DAY - timedelta(days=1)
    page_header = "num page end size note time".split()
    price_header = "group id index size note time".split()
    attempts = [
        [3, 2, 4, 4, "Done", timestamp],
        [3, 1, 4, 4, "Done", timestamp],
        [3, 2, 4, 4, 'said "no"\nand left', timestamp],
    ]
    write_lines(
        tmp_path / "pages/20240229/aa_log_20240229.txt",
        page_header,
        [3, 4, 4, 4, "Done", timestamp],
    )
    write_lines(tmp_path / "pages/20240301/aa_log_20240301.txt", page_header, *attempts)
    write_lines(tmp_path / "pages/20240301/bb_log_20240301.txt", page_header)
    write_lines(
        tmp_path / "prices/20240301/aa_log_20240301.txt",
        price_header,
        [2, 1, 1, 3, "Processing", timestamp],
    )
    write_lines(tmp_path / "prices/20240301/bb_log_20240301.txt", price_header)
    stores = {1: "AA", 2: "AA", 3: "AA", 4: "BB", 5: "CC"}
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[
            profile(store, sku_check=False) for store in ("AA", "BB", "CC")
        ],
        catalog_products=[
            product(n, variant(n), variant(10 + n), store=store)
            for n, store in stores.items()
        ],
        pending_updates=[update(n, n, 10, store=store) for n, store in stores.items()],
    )

    first_run = resume_from_log_files(
        spark, data_dir, f"{tmp_path}/pages", f"{tmp_path}/prices", out_dir, page_size=1
    )
    assert to_sorted_rows(first_run) == [
        ("page", "AA", previous_day, 1, 5, None, None, None),
        ("page", "AA", DAY, 3, 2, None, None, 2),
        ("page", "BB", DAY, 0, 1, None, None, 1),
        ("price", "AA", DAY, 1, None, 2, 1, 2),
        ("price", "BB", DAY, 0, None, 0, 0, 1),
    ]
    copied_log_dirs = [
        f"{out_dir}/log_files/{kind}_log_files/version=1" for kind in ("page", "price")
    ]
    copied_log = Path(copied_log_dirs[0], "20240301/aa_log_20240301.txt").read_text()
    assert (
        copied_log.startswith("\t".join(page_header))
        and '"said ""no""\nand left"' in copied_log
    )
    second_run = resume_from_log_files(
        spark, data_dir, *copied_log_dirs, out_dir, page_size=1
    )
    assert [
        row[2:]
        for row in to_sorted_rows(
            second_run, "log_kind", "store", "record_count", "resumed_rows"
        )
    ] == [
        *[(6, 0), (2, 0)],
        *[(2, 0), (1, 0)],
    ]


def test_malformed_log_records_are_quarantined_without_restarting_store(
    spark, tmp_path, out_dir
):
    # Deliberately malformed records: a non-integer page, an empty page, an extra field, and a truncated quoted note.
    timestamp = "2024-03-01 12:00:00"
    truncated_record = '3\t3\t4\t4\t"the write\nstopped he'
    page_header = "num page end size note time".split()
    price_header = "group id index size note time".split()
    records = [
        [3, 1, 4, 4, "Done", timestamp],
        [3, "2.0", 4, 4, "Done", timestamp],
        [3, "", 4, 4, "a\tb", timestamp],
        [*"1234567"],
    ]
    write_lines(tmp_path / "pages/aa_log_20240301.txt", page_header, *records)
    with (tmp_path / "pages/aa_log_20240301.txt").open("a") as file:
        file.write(truncated_record)
    write_lines(
        tmp_path / "pages/bb_log_20240301.txt",
        page_header,
        [3, "x", 4, 4, "Done", timestamp],
    )
    checkpoints = [[2, 1, 1, 3, "lost", timestamp], [2, 2, "?", 3, "Done", timestamp]]
    write_lines(tmp_path / "prices/aa_log_20240301.txt", price_header, *checkpoints)
    stores = {1: "AA", 2: "AA", 3: "AA", 4: "BB"}
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile(store, sku_check=False) for store in ("AA", "BB")],
        catalog_products=[
            product(n, variant(n), variant(10 + n), store=store)
            for n, store in stores.items()
        ],
        pending_updates=[update(1, 1, 10)],
    )

    result = resume_from_log_files(
        spark, data_dir, f"{tmp_path}/pages", f"{tmp_path}/prices", out_dir, page_size=1
    )
    assert to_sorted_rows(result) == [
        ("page", "AA", DAY, 5, 2, None, None, 2),
        ("page", "BB", DAY, 1, None, None, None, None),
        ("price", "AA", DAY, 2, None, None, None, None),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/log_files/insert_requests"), "store", "page"
    ) == [("AA", 2), ("AA", 3)]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/log_files/unreadable_page_records"),
        "store",
        "fault",
        "line",
    ) == [
        ("AA", "cells", "\t".join("1234567")),
        ("AA", "cells", truncated_record),
        ("AA", "page", f'3\t\t4\t4\t"a\tb"\t{timestamp}'),
        ("AA", "page", f"3\t2.0\t4\t4\tDone\t{timestamp}"),
        ("BB", "page", f"3\tx\t4\t4\tDone\t{timestamp}"),
    ]
    copied_records = (
        hand_offs.read_store_logs(
            spark, f"{out_dir}/log_files/page_log_files/version=1"
        )
        .orderBy("seq")
        .collect()
    )
    assert [record.page for record in copied_records if not record.fault] == [
        1,
        2,
        3,
        4,
    ]
    assert (copied_records[1].raw.page, copied_records[4].raw.note) == (
        "2.0",
        truncated_record,
    )
