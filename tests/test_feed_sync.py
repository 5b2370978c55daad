"""Test incremental sync from the shared catalog to the feed."""

import json

from shelfmark.plans.delivery import requests_to_calls
from shelfmark.plans.feed_sync import (
    edit_and_sync_feed,
    sync_feed,
    read_synced_requests,
)
from shelfmark.plans.offers import offer_documents
from shelfmark.plans.snapshots import import_catalog, read_stored_catalog
from tests.support import (
    ISBN13,
    dying_at_seal,
    edit,
    to_sorted_rows,
    product,
    profile,
    variant,
    write_tables,
)

PROFILES = [profile("AA"), profile("VV", variant_grain=True)]


def book(number: int, price=20, quantity=3, **columns) -> dict:
    return product(
        number, variant(number, price, quantity), variant(number + 100, 30), **columns
    )


def replay_requests(requests) -> dict:
    """Apply the requests to an empty feed and return the resulting documents, keyed by offer ID."""
    feed = {}
    for request in sorted(requests.collect(), key=lambda request: request.batch):
        entries = json.loads(request.body)["entries"]
        assert [entry["batchId"] for entry in entries] == list(
            range(request.entry_count)
        )
        for entry in entries:
            if request.action == "insert":
                feed[entry["product"]["offerId"]] = entry["product"]
            elif request.action == "update":
                feed[entry["productId"].split(":")[-1]].update(entry["inventory"])
            else:
                del feed[entry["productId"].split(":")[-1]]
    return feed


def test_incremental_syncs_match_full_refresh(spark, tmp_path, out_dir):
    def sync_and_verify(name: str, *products: dict) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / name, store_profiles=PROFILES, catalog_products=products
        )
        import_catalog(spark, data_dir, out_dir)
        entries = to_sorted_rows(
            sync_feed(spark, data_dir, out_dir), "variant_id", "action"
        )
        expected = to_sorted_rows(
            offer_documents(spark, data_dir), "offer_id", "document"
        )
        assert replay_requests(read_synced_requests(spark, out_dir)) == {
            key: json.loads(document) for key, document in expected
        }
        return entries

    initial_entries = sync_and_verify(
        "first", *map(book, range(1, 7)), *(book(n, store="VV") for n in (7, 8))
    )
    assert initial_entries == [
        (variant_id, "insert") for variant_id in (*range(1, 9), 107, 108)
    ]

    legacy_product = product(
        9, *(variant(n, sku="AA-B-U1") for n in (9, 109)), handle=f"{ISBN13}-tides"
    )
    edited = [
        book(1, quantity=0),
        book(2, 21),
        book(3, 31),
        book(4, None),
        book(5, title="Ebb"),
        legacy_product,
    ]
    other_store_products = [
        book(7, quantity=0, store="VV"),
        book(8, None, store="VV"),
        book(10, store="no profile"),
    ]
    actions = {"update": [2, 7], "delete": [4, 6], "insert": [5, 8, 9, 103]}
    assert sync_and_verify("second", *edited, *other_store_products) == sorted(
        (key, action) for action in actions for key in actions[action]
    )
    assert to_sorted_rows(
        read_stored_catalog(spark, out_dir).where("id = 9"), "handle"
    ) == [("tides",)]
    assert sync_feed(spark, str(tmp_path / "second"), out_dir).collect() == []


def test_interrupted_or_partial_sync_preserves_edits_and_resends_repeated_price(
    spark, tmp_path, out_dir
):
    def write_edits(name: str, price: int) -> str:
        requests = [
            edit(1, "set_variant", product_id=1, variant_id=1, price=price),
            edit(2, "delete_product", product_id=2, store="VV"),
        ]
        catalog = [book(1), book(2, store="VV")]
        return write_tables(
            tmp_path / name,
            store_profiles=PROFILES,
            catalog_products=catalog,
            edit_requests=requests,
        )

    low_price_dir = write_edits("cheap", 9)
    high_price_dir = write_edits("dear", 20)
    with dying_at_seal("requests", 2):
        edit_and_sync_feed(spark, low_price_dir, out_dir)
    assert read_synced_requests(spark, out_dir).collect() == []
    assert to_sorted_rows(
        sync_feed(spark, low_price_dir, out_dir, stores=["AA"]), "old_price", "price"
    ) == [(20, 9)]
    next_entries = to_sorted_rows(
        edit_and_sync_feed(spark, high_price_dir, out_dir), "variant_id", "action"
    )
    assert next_entries == [(1, "update"), (2, "delete"), (102, "delete")]
    edit_and_sync_feed(spark, low_price_dir, out_dir)
    calls = requests_to_calls(read_synced_requests(spark, out_dir)).where(
        "endpoint = 'inventory'"
    )
    assert [
        len(set(to_sorted_rows(calls, column)))
        for column in ("call_id", "request_body")
    ] == [3, 2]
