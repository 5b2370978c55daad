"""Test the jobs that read, audit and maintain the feed against hand-computed results."""

import json
from datetime import timedelta

from shelfmark.operators.feed_calls import MISSING_OFFER_MESSAGE, PRODUCTS_RESPONSE_KIND
from shelfmark.plans import feed, offers
from shelfmark.plans.delivery import send_outbox
from tests.support import (
    ISBN13,
    NOON,
    bag,
    make_batch_call,
    make_api_call,
    edit,
    to_sorted_rows,
    offer,
    product,
    profile,
    variant,
    write_tables,
)

ACCEPTED_ENTRIES = [{"batchId": 0}, {"batchId": 1}]


def test_batch_entry_outcome_comes_from_first_matching_response(spark, tmp_path):
    missing = {"errors": {"message": MISSING_OFFER_MESSAGE}}
    responses = [
        {"batchId": 3, "errors": {}},
        {"batchId": 1} | missing,
        {"batchId": 1},
        {"batchId": 0, "errors": None},
    ]
    mixed_call = make_batch_call(
        1, "inventory", list("abcd"), [*responses, {"batchId": 9}]
    )
    valid_json = json.dumps(
        {"kind": PRODUCTS_RESPONSE_KIND, "entries": ACCEPTED_ENTRIES}
    )
    calls = [
        *[mixed_call] * 2,
        make_batch_call(2, "insert", ["e"], [{"batchId": 0} | missing]),
        make_batch_call(3, "inventory", ["f"], None) | {"response_body": valid_json},
        make_batch_call(4, "delete", ["g"], None) | {"response_body": valid_json[:-1]},
        make_batch_call(5, "delete", ["h"], None)
        | {"response_body": f"{valid_json} and more"},
        make_batch_call(6, "delete", ["i"], None),
        make_batch_call(7, "delete", ["j"], ACCEPTED_ENTRIES)
        | {"endpoint": "offer_list"},
    ]
    matched = feed.match_batch_responses(
        spark, write_tables(tmp_path, feed_calls=calls)
    )
    assert to_sorted_rows(
        matched, "call_id", "batch_id", "feed_id", "outcome", "message"
    ) == [
        (1, 0, "a", "ok", None),
        (1, 1, "b", "missing", MISSING_OFFER_MESSAGE),
        (1, 2, "c", "unanswered", None),
        (1, 3, "d", "error", None),
        (2, 0, "online:en:US:e", "error", MISSING_OFFER_MESSAGE),
        *(
            (call_id, 0, feed_id, "failed_batch", None)
            for call_id, feed_id in enumerate("fghi", 3)
        ),
    ]


def test_latest_status_is_selected_by_timestamp_then_call_id_then_position(
    spark, tmp_path
):
    def make_page(call_id: int, minute: int, *resources: dict) -> dict:
        return make_api_call(
            call_id,
            "offer_status",
            {"resources": resources},
            called_at=NOON + timedelta(minutes=minute),
        )

    def make_status(feed_id, approval_status, **fields) -> dict:
        return {"productId": feed_id, "approvalStatus": approval_status} | fields

    calls = [
        make_page(
            9,
            0,
            make_status("a", "pending", title="Old"),
            make_status(None, "approved"),
            {"productId": "b"},
        ),
        *[make_page(1, 5, make_status("a", "pending"))] * 2,
        make_page(
            2,
            5,
            make_status("a", "approved"),
            make_status("a", "disapproved", dataQualityIssues=[{}, {}]),
        ),
        make_page(3, 9) | {"response_body": '{"resources": [{"productId": "a"}]'},
    ]
    statuses = feed.read_offer_statuses(spark, write_tables(tmp_path, feed_calls=calls))
    assert to_sorted_rows(
        statuses,
        "feed_id",
        "sightings",
        "seen_at",
        "title",
        "approval_status",
        "issue_count",
    ) == [
        ("a", 4, NOON + timedelta(minutes=5), None, "disapproved", 2),
        ("b", 1, NOON, None, None, 0),
    ]


def test_flattening_keeps_accounts_without_issues_and_issues_without_examples(
    spark, tmp_path
):
    issues = [
        {"id": "bare", "numItems": 7},
        {"id": "shown", "exampleItems": [{"itemId": "x"}, {"title": "T"}]},
    ]
    report = make_api_call(
        1,
        "account_status",
        {"resources": [{"accountId": "1"}, {"dataQualityIssues": issues}]},
    )
    data_dir = write_tables(
        tmp_path, feed_calls=[report, report, make_api_call(2, "account_status", {})]
    )
    flattened = feed.account_issues(spark, data_dir)
    assert to_sorted_rows(flattened.drop("store", "call_id", "severity")) == [
        (1, 0, 0, "1", 0, None, None, 0, None, None),
        (2, 1, 0, None, 2, "bare", 7, 0, None, None),
        (2, 2, 1, None, 2, "shown", None, 2, "x", None),
        (2, 2, 2, None, 2, "shown", None, 2, None, "T"),
    ]


def test_audit_treats_whitespace_as_non_empty(spark, tmp_path):
    published = [
        offer("a:1", brand=" ", gtin=""),
        *[offer("a:b:2", brand="B", gtin=" ")] * 2,
        offer("3", brand=""),
    ]
    flagged = feed.audit_feed(spark, write_tables(tmp_path, feed_offers=published))
    assert to_sorted_rows(flagged, "offer_id", "has_gtin", "lacks_brand") == [
        ("2", True, False),
        ("3", False, True),
    ]


def test_link_drift_compares_latest_requested_variant_as_string(spark, tmp_path):
    links = {
        "a": "p?variant=7",
        "b": "p?variant=7&x=1",
        "c": "p",
        "d": "p?variant=7?variant=8",
        "e": None,
    }
    requests = [
        edit(n, "relink", feed_id=feed_id, variant_id=7)
        for n, feed_id in enumerate("abcdez", 1)
    ]
    requests += [
        edit(0, "relink", feed_id="a", variant_id=9),
        edit(9, "relink", feed_id="a"),
    ]
    published = [offer(feed_id, link=link) for feed_id, link in links.items()]
    drifted = feed.detect_link_drift(
        spark, write_tables(tmp_path, feed_offers=published, edit_requests=requests)
    )
    assert to_sorted_rows(drifted, "feed_id", "linked_variant", "new_link") == [
        ("b", "7&x=1", "p?variant=7"),
        ("c", "p", "p?variant=7"),
        ("d", "8", "p?variant=7"),
    ]


def test_reconciliation_inserts_updates_and_deletes_only_changed_offers(
    spark, tmp_path
):
    def make_offer(variant_id: int, price, availability="in stock") -> dict:
        link = f"https://books.example/tides-1?variant={variant_id}"
        return offer(
            f"online:en:US:1_{variant_id}", price, availability=availability, link=link
        )

    data_dir = write_tables(
        tmp_path,
        store_profiles=[profile(variant_grain=True)],
        catalog_products=[
            product(1, variant(1, None), variant(2), variant(3), variant(4))
        ],
        feed_offers=[
            make_offer(1, None),
            make_offer(2, None),
            make_offer(3, 20, "In stock"),
            *[make_offer(5, 9)] * 2,
        ],
    )
    columns = [
        "feed_id",
        "action",
        "price",
        "old_price",
        "price_differs",
        "stock_differs",
        "link_differs",
    ]
    assert [
        row[1:]
        for row in to_sorted_rows(feed.reconcile_feed(spark, data_dir), *columns)
    ] == [
        ("update", 20, None, True, False, False),
        ("update", 20, 20, False, True, False),
        ("insert", 20, None, None, None, None),
        ("delete", None, 9, None, None, None),
    ]


def test_replayed_update_does_not_restore_deleted_offer(spark, tmp_path):
    deleted, reinserted, updated, unchanged = (
        f"online:en:US:{name}" for name in ("gone", "back", "kept", "idle")
    )
    calls = [
        make_batch_call(1, "delete", [deleted, reinserted], ACCEPTED_ENTRIES),
        make_batch_call(2, "inventory", [deleted, updated], ACCEPTED_ENTRIES, price=2),
        make_batch_call(3, "insert", ["back", "new"], ACCEPTED_ENTRIES, price=3),
        make_batch_call(
            4, "inventory", [reinserted, unchanged], ACCEPTED_ENTRIES[:1], price=4
        ),
        make_batch_call(5, "inventory", [updated], ACCEPTED_ENTRIES, price=5)
        | {"called_at": NOON - timedelta(days=1)},
    ]
    published = [
        offer(feed_id, 1) for feed_id in (deleted, reinserted, updated, unchanged)
    ]
    state = feed.replay_feed_calls(
        spark, write_tables(tmp_path, feed_calls=calls, feed_offers=published)
    )
    assert to_sorted_rows(state, "feed_id", "price", "last_call_id") == [
        (reinserted, 4, 4),
        (unchanged, 1, None),
        (updated, 2, 2),
        ("online:en:US:new", 3, 3),
    ]


def test_price_lookup_uses_pinned_or_cheaper_variant(spark, tmp_path):
    catalog = [
        product(1, variant(1, 30, -1), variant(2, 25, None)),
        product(2, variant(3, 0, 0), variant(4, None)),
    ]
    targets = [
        (1, None),
        (1, None),
        (1, 1),
        (1, 3),
        (2, None),
        (2, 3),
        (2, 4),
        (9, None),
    ]
    requests = [
        edit(n, "sync_price", product_id=pid, variant_id=vid)
        for n, (pid, vid) in enumerate(targets)
    ]
    data_dir = write_tables(tmp_path, catalog_products=catalog, edit_requests=requests)
    prices = offers.lookup_prices_by_ids(spark, data_dir)
    assert to_sorted_rows(
        prices, "variant_id", "pinned", "feed_id", "price", "availability"
    ) == [
        (1, True, "online:en:US:1", 30, "in stock"),
        (2, False, "online:en:US:1", 25, "out of stock"),
        (3, True, "online:en:US:2", 0, "out of stock"),
    ]


def test_variant_feed_builds_one_offer_per_variant_with_cleaned_title(spark, tmp_path):
    variants = variant(1, title="Gebündelt / USED\t"), variant(
        2, None, None, title=None, grams=None, weight=1.5
    )
    data_dir = write_tables(
        tmp_path,
        store_profiles=[profile(variant_grain=True, offer_prefix="s_"), profile("BB")],
        catalog_products=[
            product(
                7,
                *variants,
                title="Café",
                body_html="",
                images=[{"src": ""}, {"src": None}, {"src": "i"}],
            ),
            product(8, variant(3), store="BB"),
        ],
    )
    result = offers.variant_feed(spark, data_dir)
    assert to_sorted_rows(
        result,
        "offer_id",
        "title",
        "item_condition",
        "quantity",
        "availability",
        "weight_lb",
    ) == [
        ("s_7_1", "Caf (Gebündelt / USED\t)", "used", 3, "in stock", 1.0),
        ("s_7_2", "Caf ()", "new", 0, "out of stock", 1.5),
    ]
    assert set(bag(result, "description", "images", "isbn13", "brand")) == {
        ("Caf", ("i",), ISBN13, "AA Books")
    }


def test_offer_with_expiry_and_image_edits_is_queued_once_and_sent(
    spark, tmp_path, out_dir
):
    requests = [
        edit(1, "extend", feed_id="x:1"),
        edit(2, "set_image", feed_id="x:1", images=["new", "more"]),
    ]
    requests += [
        edit(3, "relink", feed_id="x:2", variant_id=1),
        edit(4, "extend", feed_id="x:9"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_offers=[
            offer("x:1", 5, brand="", image_link="old"),
            offer("x:2"),
            offer("x:3", store="ZZ"),
        ],
        edit_requests=[*requests, edit(5, "extend", feed_id="x:3", store="ZZ")],
    )
    for _ in range(2):
        entries = feed.resubmit_edited_offers(spark, data_dir, out_dir, now=NOON)
    assert to_sorted_rows(
        entries, "feed_id", "batch_id", "was_extended", "patched"
    ) == [("x:1", 0, True, True)]
    rejected = spark.read.parquet(f"{out_dir}/rejected_requests/version=1")
    assert to_sorted_rows(rejected, "feed_id", "reject_reason") == [
        ("x:3", "store"),
        ("x:9", "offer"),
    ]

    (echoed_call,) = send_outbox(
        spark, out_dir, lambda request: request["request_body"]
    ).collect()
    document = {
        "offerId": "1",
        "brand": "",
        "imageLink": "new",
        "expirationDate": "2024-04-30T12:00:00Z",
        "taxes": [],
    }
    document |= {"price": {"value": 5, "currency": "USD"}}
    document |= {"contentLanguage": "en", "targetCountry": "US", "channel": "online"}
    assert json.loads(echoed_call.response_body) == {
        "entries": [
            {"batchId": 0, "merchantId": 7, "method": "insert", "product": document}
        ]
    }
