"""Tests for copy-on-write snapshots and jobs that share one catalog."""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, lit

from shelfmark.functions.identities import fingerprint
from shelfmark.operators import repricing, work_order
from shelfmark.operators.catalog import flatten_variants
from shelfmark.plans import catalog_cycle, day_work, maintenance
from shelfmark.plans.daily_run import daily_repricing_run, reprice_day_by_day
from shelfmark.plans.publishing import publish_catalog
from shelfmark.plans.repricing import apply_repricing
from shelfmark.plans.snapshots import import_catalog, read_stored_catalog
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import (
    ConcurrentModificationError,
    RangePartitionedTable,
)
from tests.support import (
    DAY,
    ISBN13,
    dying_at_seal,
    edit,
    fail,
    to_sorted_rows,
    product,
    profile,
    quote,
    stock,
    update,
    variant,
    write_tables,
)

DAYS = [DAY + timedelta(days=offset) for offset in range(4)]


def make_legacy_product(product_id: int, store: str = "AA") -> dict:
    variants = (
        variant(product_id + offset, 20 + offset, 7, sku=f"{store}-B-U1")
        for offset in (0, 100)
    )
    return product(
        product_id, *variants, store=store, handle=f"{ISBN13}-tides-{product_id}"
    )


def read_written_ids(spark, table_dir: str, version: int) -> list[int]:
    """Return the sorted IDs written by the given version's commit."""
    return [
        row_id
        for (row_id,) in to_sorted_rows(
            spark.read.parquet(f"{table_dir}/version={version}"), "id"
        )
    ]


def shelf(spark, out_dir: str, **options) -> dict:
    variants = flatten_variants(
        read_stored_catalog(spark, out_dir, **options), "price", "inventory_quantity"
    )
    return {
        row.variant_id: (row.price, row.inventory_quantity)
        for row in variants.collect()
    }


@pytest.fixture
def open_table(spark, out_dir):
    initial_df = spark.range(20).selectExpr(
        "if(id < 14, 'AA', 'é/') AS store", "id * 10 AS id", "0 AS value"
    )
    return lambda: RangePartitionedTable(
        Outputs(spark, out_dir), "table", initial_df, range_rows=4
    )


def test_rewrite_touches_only_affected_ranges_and_preserves_earlier_snapshots(
    spark, out_dir, open_table
):
    def apply_changes(deletes: list[tuple], upserts: list[tuple]) -> None:
        keys = spark.createDataFrame(deletes + upserts, "store string, id bigint")
        upserts_df = keys.where(
            col("id").isin([row_id for _, row_id in upserts])
        ).withColumn("value", lit(len(snapshots)))
        open_table().rewrite(
            keys,
            lambda df: df.join(keys, keys.columns, "left_anti").unionByName(upserts_df),
        )
        remaining = {
            key: value for key, value in snapshots[-1].items() if key not in deletes
        }
        snapshots.append(remaining | dict.fromkeys(upserts, len(snapshots)))

    snapshots = [
        {
            (store, row_id): value
            for store, row_id, value in to_sorted_rows(open_table().read())
        }
    ]
    open_table().store_origin()
    apply_changes([], [("AA", 50), ("", 7)])
    apply_changes([("AA", row_id) for row_id in (0, 10, 20, 30)], [("é/", 150)])
    apply_changes([], [("AA", -i) for i in range(1, 9)])
    apply_changes([("unknown", 1)], [("AA", -2)])

    assert read_written_ids(spark, f"{out_dir}/table", 2) == [7, 40, 50, 60, 70]
    assert read_written_ids(spark, f"{out_dir}/table", 5) == [-4, -3, -2, -1]
    table = open_table()
    for version, expected in enumerate(snapshots, 1):
        assert to_sorted_rows(table.at(version).read()) == sorted(
            (*key, value) for key, value in expected.items()
        )
    assert [
        key_range.rows for key_range in table.ranges if key_range.store == "AA"
    ] == [4, 4, 4, 4, 2]
    assert to_sorted_rows(table.around(spark.sql("SELECT 'AA', 125L")), "id") == [
        (120,),
        (130,),
    ]
    assert len({Path(file).parent for file in table.read(["é/"]).inputFiles()}) == 1


def test_failed_out_of_range_or_conflicting_rewrite_leaves_table_unchanged(
    spark, open_table
):
    table = open_table()
    key = spark.sql("SELECT 'AA', 0L")
    table.store_origin()
    initial_rows = to_sorted_rows(table.read())
    with dying_at_seal("table", 1):
        table.rewrite(key, lambda df: df.where("id != 0"), marks={"job": {"AA": 1}})
    with pytest.raises(OSError, match="disk lost"):
        table.rewrite(key, lambda df: df.where("id != 0"), fail)
    with pytest.raises(ValueError, match="do not announce"):
        table.rewrite(key, lambda df: df.withColumn("id", col("id") + 55))
    assert (
        to_sorted_rows(open_table().read()) == initial_rows and not open_table().marks
    )

    open_table().rewrite(key, lambda df: df.where("id != 0"), marks={"job": {"AA": 1}})
    with pytest.raises(ConcurrentModificationError):
        table.rewrite(key, lambda df: df)
    assert to_sorted_rows(open_table().read()) == initial_rows[
        1:
    ] and open_table().marks == {"job": {"AA": 1}}


def test_concurrent_commits_to_different_stores_are_both_preserved(
    spark, open_table, monkeypatch
):
    def delete_row(table: RangePartitionedTable, store: str, row_id: int) -> None:
        key = spark.sql(f"SELECT '{store}', {row_id}L")
        table.rewrite(
            key,
            lambda df: df.where(col("id") != row_id),
            marks={"job": {store: row_id}},
        )

    def commit_after_concurrent_write(outputs, *args):
        monkeypatch.undo()
        delete_row(fast_writer, "é/", 150)
        return outputs.seal(*args)

    open_table().store_origin()
    slow_writer = open_table()
    fast_writer = open_table()
    monkeypatch.setattr(Outputs, "seal", commit_after_concurrent_write)
    delete_row(slow_writer, "AA", 0)
    table = open_table()
    assert (table.version, table.marks) == (3, {"job": {"AA": 0, "é/": 150}})
    assert to_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(10, 200, 10) if row_id != 150
    ]
    with pytest.raises(ConcurrentModificationError, match="é/"):
        delete_row(slow_writer, "é/", 160)

    before_df, after_df = table.differences({"AA": 1, "é/": 2})
    assert (
        to_sorted_rows(before_df, "id")
        == [(0,), *to_sorted_rows(after_df, "id")]
        == [(0,), (10,), (20,), (30,)]
    )


def test_one_page_or_one_product_rewrites_one_range(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile("AA", placeholder_image="blank"), profile("BB")],
        catalog_products=[
            make_legacy_product(i, "AA" if i < 10 else "BB") for i in range(20)
        ],
        edit_requests=[
            edit(1, "set_variant", product_id=4, variant_id=4, price=9),
            edit(2, "placeholder", product_id=6),
            edit(3, "delete_product", product_id=8),
            edit(4, "delete_product", product_id=-1),
        ],
    )
    import_catalog(spark, data_dir, out_dir, range_rows=2)
    publish_catalog(
        spark, data_dir, out_dir, stores=["AA"], start_page=2, end_page=2, page_size=2
    )
    for job in (
        maintenance.update_variants,
        maintenance.placeholder_images,
        maintenance.delete_products,
    ):
        job(spark, data_dir, out_dir)
    assert [
        read_written_ids(spark, f"{out_dir}/catalog", version)
        for version in range(2, 6)
    ] == [[2, 3], [4, 5], [6, 7], [9]]

    reimport_dir = write_tables(
        tmp_path / "fresh", catalog_products=[product(30, store="BB"), product(31)]
    )
    import_catalog(spark, reimport_dir, out_dir, stores=["BB"])
    products = {row.id: row for row in read_stored_catalog(spark, out_dir).collect()}
    assert sorted(products) == [*range(8), 9, 30]
    assert (
        products[2].handle,
        products[4].variants[0].price,
        products[6].images[0].src,
    ) == ("tides-2", 9, "blank")


def test_publishing_and_daily_runs_preserve_each_others_prices_and_migrations(
    spark, tmp_path, out_dir
):
    daily_inputs = {
        "crawl_quotes": [
            quote("book1", "10", day=DAYS[0]),
            quote("book2", "20", day=DAYS[1]),
        ],
        "inventory_rows": [stock(1, 20, 7, day=DAYS[0]), stock(2, 20, 7, day=DAYS[1])],
    }
    publish_catalog(
        spark,
        write_tables(
            tmp_path / "data",
            catalog_products=[make_legacy_product(1), make_legacy_product(2)],
        ),
        out_dir,
    )
    no_export_dir = write_tables(tmp_path / "later", **daily_inputs)
    for day in DAYS[:2]:
        daily_repricing_run(spark, no_export_dir, out_dir, day=day)
    assert to_sorted_rows(
        publish_catalog(spark, no_export_dir, out_dir, publication="again"),
        "link",
        "price",
    ) == [
        ("https://books.example/tides-1?variant=1", 24),
        ("https://books.example/tides-2?variant=2", 34),
    ]
    assert to_sorted_rows(
        reprice_day_by_day(spark, no_export_dir, out_dir), "new_price"
    ) == [(24,), (34,)]
    assert Outputs(spark, out_dir).state("catalog")["version"] == 3


def test_update_lists_are_applied_incrementally_and_exactly_once(
    spark, tmp_path, out_dir
):
    def write_inputs(name: str, *updates) -> str:
        products = [product(1, variant(1, 20, 7)), product(2, variant(2), store="BB")]
        stores = [profile("AA"), profile("BB")]
        return write_tables(
            tmp_path / name,
            store_profiles=stores,
            catalog_products=products,
            pending_updates=updates,
        )

    # Applying the first two updates twice would leave the variant sold out.
    data_dir = write_inputs(
        "first", update(1, 1, 0), update(1, 1, 10), update(2, 2, 10, store="BB")
    )
    apply_repricing(spark, data_dir, out_dir, stores=["AA"])
    assert to_sorted_rows(apply_repricing(spark, data_dir, out_dir), "outcome") == [
        ("repriced",),
        ("repriced",),
        ("sold_out",),
    ]
    assert shelf(spark, out_dir) == {1: (24, 3), 2: (24, 3)}
    next_changes = apply_repricing(
        spark, write_inputs("second", update(1, 1, 20)), out_dir
    )
    assert to_sorted_rows(next_changes, "old_price", "new_price") == [(24, 34)]


def test_days_are_applied_incrementally_and_exactly_once(spark, tmp_path, out_dir):
    def write_inputs(name: str, costs: dict) -> str:
        return write_tables(
            tmp_path / name,
            crawl_quotes=[quote("book1", cost, day=day) for day, cost in costs.items()],
            inventory_rows=[stock(1, 5, 7, day=day) for day in costs],
            catalog_products=[product(1, variant(1, None, 7), variant(2, 90))],
        )

    costs = {DAYS[0]: "10", DAYS[2]: "0", DAYS[3]: "20"}
    expected = [
        (DAYS[0], None, 7, 24, 7),
        (DAYS[2], 24, 7, 24, 0),
        (DAYS[3], 24, 0, 34, 3),
    ]
    data_dir = write_inputs("data", costs)
    columns = ("run_date", "old_price", "old_quantity", "new_price", "new_quantity")
    assert (
        to_sorted_rows(
            reprice_day_by_day(spark, data_dir, out_dir, last_day=DAYS[1]), *columns
        )
        == expected[:1]
    )
    # Fail the second day after the catalog commit but before its final log rows are committed.
    with dying_at_seal("price_log", 2):
        reprice_day_by_day(spark, data_dir, out_dir)

    amended_dir = write_inputs("amended", costs | {DAYS[0]: "11", DAYS[1]: "50"})
    assert (
        to_sorted_rows(reprice_day_by_day(spark, amended_dir, out_dir), *columns)
        == expected
    )
    snapshots = [shelf(spark, out_dir, version=version) for version in range(1, 5)]
    assert [variants.get(1) for variants in snapshots] == [
        (24, 7),
        (24, 0),
        (34, 3),
        None,
    ]
    outputs = Outputs(spark, out_dir, "daily_run")
    missed_input = outputs.latest("missed_input", outputs.schema("missed_input"))
    assert to_sorted_rows(missed_input) == [
        ("AA", DAYS[0], "changed"),
        ("AA", DAYS[1], "late"),
    ]
    requests = spark.read.parquet(outputs.path("feed_requests"))
    assert to_sorted_rows(requests, "run_date", "action") == list(
        zip(costs, ["update", "delete", "update"])
    )
    log = spark.read.parquet(outputs.path("price_log"))
    assert set(to_sorted_rows(log.where("note = 'Done'"), "run_date")) == {
        (day,) for day in costs
    }


def test_multi_day_run_sorts_once_and_does_not_copy_products(
    spark, tmp_path, out_dir, monkeypatch
):
    costs = [
        (DAYS[0], 1, "10"),
        (DAYS[0], 2, "20"),
        (DAYS[1], 1, "20"),
        (DAYS[1], 2, "10"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        crawl_quotes=[
            quote(f"book{product_id}", cost, day=day) for day, product_id, cost in costs
        ],
        inventory_rows=[
            stock(product_id, 5, 7, day=day) for day, product_id, _ in costs
        ],
        catalog_products=[
            product(product_id, variant(product_id, 5, 7)) for product_id in (1, 2)
        ],
    )
    monkeypatch.setattr(
        work_order, "number_rows", sort_spy := Mock(wraps=work_order.number_rows)
    )
    monkeypatch.setattr(day_work, "listed_products", fail)
    reprice_day_by_day(spark, data_dir, out_dir)
    assert sort_spy.call_count == 1
    changes = day_work.read_stored_changes(Outputs(spark, out_dir, "daily_run"))
    assert to_sorted_rows(
        changes, "run_date", "work_no", "variant_id", "old_price", "new_price"
    ) == [
        (DAYS[0], 1, 2, 5, 34),
        (DAYS[0], 2, 1, 5, 24),
        (DAYS[1], 1, 1, 24, 34),
        (DAYS[1], 2, 2, 34, 24),
    ]


@pytest.mark.parametrize("rows", [0, 1, 5_000])
def test_fingerprint_matches_exact_hash_sum_used_by_stored_runs(spark, rows):
    exact_sum = expr("sum(CAST(xxhash64(id, id IS NULL) AS decimal(28)))")
    sums = spark.range(rows).agg(fingerprint("id"), exact_sum)
    assert len({*sums.first()}) == 1 and {dtype for _, dtype in sums.dtypes} == {
        "decimal(38,0)"
    }


def test_restarted_cycle_skips_completed_jobs_and_publishes_stored_catalog(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        catalog_products=[make_legacy_product(1), make_legacy_product(2)],
        pending_updates=[update(1, 1, 0), update(1, 1, 10)],
        edit_requests=[
            edit(1, "set_variant", product_id=1, variant_id=101, price=9),
            edit(2, "delete_product", product_id=2),
        ],
    )
    with dying_at_seal("finished_jobs", 2):
        catalog_cycle.maintain_shared_catalog(spark, data_dir, out_dir)
    monkeypatch.setattr(repricing, "apply_updates", fail)
    variants = catalog_cycle.maintain_shared_catalog(spark, data_dir, out_dir)
    assert to_sorted_rows(
        variants,
        "variant_id",
        "migrated",
        "handle",
        "price",
        "quantity",
        "first_price",
        "last_price",
    ) == [
        (1, True, "tides-1", 24, 3, 20, None),
        (101, True, "tides-1", 9, 7, None, 9),
    ]
    assert (
        spark.read.parquet(f"{out_dir}/cycle/first_publication/page_log").count() == 1
    )
    (stored_product,) = read_stored_catalog(spark, out_dir).collect()
    requests = spark.read.parquet(f"{out_dir}/cycle/last_publication/insert_requests")
    (entry,) = json.loads(requests.first().body)["entries"]
    assert (
        entry["product"]["link"]
        == f"https://books.example/{stored_product.handle}?variant=101"
    )
    assert (
        entry["product"]["mpn"]
        == f"M{stored_product.variants[1].sku.removeprefix('AA-B-')}"
    )
