"""Test that price updates propagate to the feed state."""

import json

from shelfmark.functions.feed import REQUEST_BATCH_SIZE
from shelfmark.operators import repricing
from shelfmark.plans.delivery import requests_to_calls
from shelfmark.plans.feed_repair import reprice_and_repair_feed
from shelfmark.plans.snapshots import read_stored_catalog
from tests.support import (
    ISBN13,
    assert_same_rows,
    fail,
    to_sorted_rows,
    offer,
    product,
    profile,
    update,
    variant,
    write_tables,
)

FEED_ID_PREFIX = "online:en:US:"


def test_repair_reports_and_persists_each_outcome(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_book(product_id: int, **fields) -> dict:
        return product(
            product_id,
            variant(product_id, **fields),
            variant(10 + product_id, 90),
            handle=f"{ISBN13}-tides",
        )

    # Offer 1 is updated, 2 deleted, 3 deleted then reinserted, 4 needs migration before insert, and 5 fails migration.
    data_dir = write_tables(
        tmp_path / "data",
        catalog_products=[
            *map(make_book, (1, 2, 3)),
            make_book(4, sku="AA-B-U1"),
            make_book(5, sku="AA-B-U1", barcode="junk"),
        ],
        pending_updates=[
            update(2, 2, 0),
            update(3, 3, 0),
            update(4, 14, 60),
            update(5, 15, 60),
        ]
        + [update(product_id, product_id, 10) for product_id in (1, 3, 4, 5)],
        feed_offers=[
            offer(f"{FEED_ID_PREFIX}{product_id}", 19, title="Old")
            for product_id in (1, 1, 2, 3, 6)
        ],
        tax_rates=[{"seq": 1, "country": "XB", "rate": 5, "tax_ship": True}],
    )
    offers = reprice_and_repair_feed(spark, data_dir, out_dir)
    assert [
        row[1:] for row in to_sorted_rows(offers.drop("store", "availability"))
    ] == [
        ("updated", 2, False, 19, 24),
        ("deleted", 1, False, 19, None),
        ("inserted", 2, True, 19, 24),
        ("inserted", 2, True, None, 24),
        ("not_rebuilt", 2, False, None, None),
        ("untouched", None, False, 19, 19),
    ]

    def read_table(name: str):
        return spark.read.parquet(f"{out_dir}/feed_repair/{name}")

    calls = requests_to_calls(read_table("requests")).orderBy("position").collect()
    assert [call.endpoint for call in calls] == ["delete", "inventory", "insert"]
    _, migrated = (
        entry["product"] for entry in json.loads(calls[-1].request_body)["entries"]
    )
    assert (migrated["link"], migrated["price"]["value"]) == (
        "https://books.example/tides?variant=4",
        24,
    )
    assert migrated["taxes"] == [{"country": "XB", "taxShip": True, "rate": 5}]
    assert to_sorted_rows(
        read_stored_catalog(spark, out_dir).where("handle = 'tides'"),
        "id",
        "variants.price",
    ) == [(4, (24, 96))]
    stored_offers = [
        row[1:]
        for row in to_sorted_rows(
            read_table("feed_offers"), "feed_id", "title", "price.amount"
        )
    ]
    assert stored_offers == [("Old", 24), ("Tides", 24), ("Tides", 24), ("Old", 19)]
    assert to_sorted_rows(
        read_table("lost_offers"), "product_id", "migration_error"
    ) == [(5, "barcode")]

    monkeypatch.setattr(repricing, "apply_updates", fail)
    assert_same_rows(reprice_and_repair_feed(spark, data_dir, out_dir), offers)


def test_insert_uses_price_as_of_its_tier_and_is_visible_to_next_run(
    spark, tmp_path, out_dir
):
    def run_repair(name: str, updates: list[dict]):
        tables = {
            "store_profiles": [profile(variant_grain=True)],
            "catalog_products": [product(1, *map(variant, ids))],
        }
        return reprice_and_repair_feed(
            spark,
            write_tables(tmp_path / name, pending_updates=updates, **tables),
            out_dir,
        )

    ids = range(REQUEST_BATCH_SIZE + 1)
    first_run = run_repair(
        "first",
        [
            update(1, 0, 1, sort_value=-9),
            *(update(1, variant_id, 10) for variant_id in ids),
        ],
    )
    assert to_sorted_rows(
        first_run.where("last_tier = 5"), "outcome", "reinserted", "price"
    ) == [("updated", True, 15)]
    requests = spark.read.parquet(f"{out_dir}/feed_repair/requests")
    assert to_sorted_rows(requests, "tier", "request_no", "action", "entry_count") == [
        *[(2, 0, "update", 250), (2, 1, "update", 1)],
        *[(2, 2, "insert", 250), (2, 3, "insert", 1)],
        (5, 0, "update", 1),
    ]
    inserted = json.loads(requests.where("request_no = 2").first().body)["entries"][0][
        "product"
    ]
    assert (inserted["offerId"], inserted["title"], inserted["price"]["value"]) == (
        "1_0",
        "Tides (New)",
        24,
    )

    second_run = run_repair("second", [update(1, 0, 20)]).where(
        "outcome != 'untouched'"
    )
    assert to_sorted_rows(
        second_run, "outcome", "reinserted", "old_price", "price"
    ) == [("updated", False, 15, 34)]
