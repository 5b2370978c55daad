"""End-to-end tests for the daily run, both uninterrupted and resumed."""

import json
from datetime import timedelta

import pytest

from shelfmark.operators import repricing
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.planning import PlanRules
from shelfmark.plans import daily_run
from shelfmark.plans.daily_run import daily_repricing_run
from shelfmark.plans.snapshots import read_stored_catalog
from shelfmark.sources.inputs import Inputs
from tests.support import (
    DAY,
    ISBN13,
    assert_same_rows,
    bag,
    fail,
    product,
    profile,
    quote,
    stock,
    variant,
    write_tables,
)


def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "broken")
    expected_df = daily_repricing_run(spark, awkward_dir, baseline_dir)

    partial_df = daily_repricing_run(spark, awkward_dir, resumed_dir, last_tier=1)
    assert max(bag(partial_df, "last_tier")) == (1,)
    pending_stores_df = expected_df.where("last_tier > 1").select("store")
    catalogs = read_stored_catalog(spark, resumed_dir), Inputs(
        spark, awkward_dir
    ).table("catalog_products")
    assert_same_rows(
        *(catalog.join(pending_stores_df, "store", "left_semi") for catalog in catalogs)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(daily_run, "rebuild_offers", fail)
        daily_repricing_run(spark, awkward_dir, resumed_dir)

    # Different rules have no effect because the persisted plan and changes are reused.
    with monkeypatch.context() as patch:
        patch.setattr(repricing, "apply_updates", fail)
        assert_same_rows(
            daily_repricing_run(
                spark, awkward_dir, resumed_dir, rules=PlanRules(gap_threshold=500)
            ),
            expected_df,
        )
    for table in ("changes", "feed_requests", "insert_requests"):
        stored_df = spark.read.parquet(f"{resumed_dir}/daily_run/{table}")
        assert not stored_df.isEmpty()
        assert_same_rows(
            stored_df, spark.read.parquet(f"{baseline_dir}/daily_run/{table}")
        )
    assert_same_rows(
        read_stored_catalog(spark, resumed_dir),
        read_stored_catalog(spark, baseline_dir),
    )

    assert_same_rows(daily_repricing_run(spark, awkward_dir, resumed_dir), expected_df)
    logs = [
        spark.read.parquet(f"{run_dir}/daily_run/price_log")
        for run_dir in (resumed_dir, baseline_dir)
    ]
    assert_same_rows(*(log.drop("seq", "logged_at", "version") for log in logs))


def test_run_for_selected_day_writes_updates_inserts_and_empty_plan_report(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile("AA"), profile("BB"), profile("CC")],
        crawl_quotes=[
            quote("book1", "10"),
            quote("book2", "10"),
            quote("book3", "10", store="CC"),
        ],
        inventory_rows=[
            stock(1, 20, 3),
            stock(2, 20, 3),
            stock(1, 24, 3, day=DAY + timedelta(days=1)),
            stock(3, 20, 3, site="CC"),
            stock(4, 20, 0, site="BB"),
        ],
        catalog_products=[
            product(1, variant(1), variant(5, 30)),
            product(2, variant(2), variant(6, 30)),
            product(3, variant(3), store="CC"),
        ],
        feed_offers=[{"store": "AA", "feed_id": "online:en:US:1"}],
    )
    result_df = daily_repricing_run(
        spark, data_dir, out_dir, stores=["AA", "BB"], day=DAY
    )

    assert set(bag(result_df, "variant_id", "old_price", "new_price")) == {
        (1, 20, 24),
        (2, 20, 24),
    }
    updates_df = spark.read.parquet(f"{out_dir}/daily_run/feed_requests")
    assert list(bag(updates_df, "action", "feed_ids")) == [
        ("update", ("online:en:US:1", "online:en:US:2"))
    ]
    (entry,) = json.loads(
        spark.read.parquet(f"{out_dir}/daily_run/insert_requests").first().body
    )["entries"]
    assert (entry["product"]["offerId"], entry["product"]["price"]["value"]) == (
        "2",
        24,
    )
    assert list(
        bag(spark.read.parquet(f"{out_dir}/daily_run/empty_plans"), "store", "run_date")
    ) == [("BB", DAY)]


def test_per_store_runs_produce_snapshot_consistent_with_insert_links(spark, tmp_path):
    legacy_variants = [
        variant(variant_id, price, sku="AA-B-U1")
        for variant_id, price in ((1, 20), (5, 30))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile("AA"), profile("BB")],
        crawl_quotes=[
            quote("book1", "10"),
            quote("book5", "20"),
            quote("book2", "20", store="BB"),
        ],
        inventory_rows=[
            stock(1, 20, 3),
            stock(5, 30, 3, productid=1),
            stock(2, 20, 3, site="BB"),
        ],
        catalog_products=[
            product(1, *legacy_variants, handle=f"{ISBN13}-tides"),
            product(2, variant(2), store="BB"),
        ],
    )
    all_stores_dir = str(tmp_path / "together")
    per_store_dir = str(tmp_path / "apart")
    daily_repricing_run(spark, data_dir, all_stores_dir)
    for stores in (["AA"], ["BB"], None):
        daily_repricing_run(spark, data_dir, per_store_dir, stores=stores)

    catalog_df = read_stored_catalog(spark, per_store_dir)
    assert_same_rows(catalog_df, read_stored_catalog(spark, all_stores_dir))
    assert set(bag(flatten_variants(catalog_df, "price"), "variant_id", "price")) == {
        (1, 24),
        (5, 34),
        (2, 34),
    }
    (entry,) = json.loads(
        spark.read.parquet(f"{per_store_dir}/daily_run/insert_requests").first().body
    )["entries"]
    assert entry["product"]["link"] == "https://books.example/tides?variant=1"
    assert catalog_df.where("id = 1").first().handle == "tides"


def test_empty_plan_writes_snapshot_and_validates_older_days_only_when_needed(
    spark, tmp_path, out_dir
):
    days = [DAY + timedelta(days=offset) for offset in range(3)]
    malformed_rows = [stock(9, 20, 3, day=day, asin_condition="x") for day in days]
    data_dir = write_tables(
        tmp_path / "data",
        inventory_rows=[
            stock(1, 20, 3, day=days[0]),
            stock(1, 20, 0, day=days[1]),
            *malformed_rows,
        ],
        catalog_products=[product(1, variant(1))],
    )
    assert daily_repricing_run(spark, data_dir, out_dir).isEmpty()
    assert bag(read_stored_catalog(spark, out_dir), "id") == {(1,): 1}
    assert list(
        bag(spark.read.parquet(f"{out_dir}/daily_run/empty_plans"), "run_date")
    ) == [(days[1],)]
    rejected_df = spark.read.parquet(f"{out_dir}/daily_run/rejected_inventory")
    assert set(bag(rejected_df, "run_date")) == {(days[1],), (days[2],)}
