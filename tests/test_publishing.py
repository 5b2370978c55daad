"""Tests for product migration, offer generation and paginated publishing."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfmark.operators import run_logs
from shelfmark.operators.feed_calls import MISSING_OFFER_MESSAGE
from shelfmark.operators.identifiers import verify_part_numbers
from shelfmark.operators.migration import OUTCOME_COLUMNS, migrate_products
from shelfmark.plans import cleanup, offers, publishing
from shelfmark.plans.reinsertion import reinsert_missing_offers
from shelfmark.plans.republishing import SOURCES, republish_with_write_back
from shelfmark.plans.snapshots import read_stored_catalog
from shelfmark.sources.inputs import Inputs
from tests.support import (
    ISBN13,
    assert_same_rows,
    bag,
    make_batch_call,
    dying_at_write,
    edit,
    fail,
    make_page_log_row,
    product,
    profile,
    variant,
    write_tables,
)


@pytest.fixture(scope="module")
def old_style_dir(spark, tmp_path_factory):
    legacy_fields = {"sku": "AA-B-U1"}
    return write_tables(
        tmp_path_factory.mktemp("old_style"),
        catalog_products=[
            product(
                1,
                variant(11, 30, **legacy_fields),
                variant(12, 25, 0, title="Used", **legacy_fields),
                title='"Café ""Tides"""',
                handle=f"{ISBN13}-tides",
                images=[{"src": ""}, *({"src": f"i{n}"} for n in range(12))],
            ),
            product(2, variant(21, **legacy_fields)),
            product(3, variant(31, **legacy_fields), variant(32, barcode="junk")),
            product(4, variant(41, **legacy_fields), variant(42, title="")),
            product(5, variant(51, **legacy_fields), variant(52, sku=None)),
            product(6, variant(61, 0), variant(62, 0)),
        ],
        product_metafields=[
            {"seq": 1, "product_id": 1, "meta_key": "binding", "meta_value": "CD"},
            {
                "seq": 2,
                "product_id": 1,
                "meta_key": "binding",
                "meta_value": "Paperback",
            },
            {"seq": 3, "product_id": 1, "meta_key": "author", "meta_value": "A,B,C"},
        ],
        tax_rates=[{"seq": 1, "country": "XB", "rate": 5, "tax_ship": True}],
    )


def test_migration_is_atomic_per_product(spark, old_style_dir, out_dir):
    cleanup.migrate_catalog(spark, old_style_dir, out_dir)
    failures = bag(
        spark.read.parquet(f"{out_dir}/migration/failed_migrations"),
        "product_id",
        "migration_error",
    )
    assert set(failures) == {
        (2, "variant_count"),
        (3, "barcode"),
        (4, "title"),
        (5, "sku"),
    }

    inputs = Inputs(spark, old_style_dir)
    snapshot = read_stored_catalog(spark, out_dir)
    assert_same_rows(
        snapshot.where("id != 1"), inputs.table("catalog_products").where("id != 1")
    )
    assert bag(verify_part_numbers(snapshot.where("id = 1")), "verdict") == {
        ("match",): 2
    }
    rerun_df = migrate_products(
        snapshot, inputs.table("product_metafields"), inputs.profiles
    )
    assert_same_rows(rerun_df.drop(*OUTCOME_COLUMNS), snapshot)


def test_builds_offer_document_for_migrated_product(spark, old_style_dir):
    (offer,) = offers.offer_documents(spark, old_style_dir).collect()
    document = json.loads(offer.document)
    part_number = document.pop("mpn")
    assert (part_number[0], len(part_number), part_number[2]) == ("M", 14, "0")
    assert document == {
        "offerId": "1",
        "title": 'Caf "Tides" (Paperback By A,B, etc.)',
        "description": 'Caf "Tides" (Paperback By A,B, etc.)',
        "brand": "AA Books",
        "link": "https://books.example/tides?variant=12",
        "availability": "in stock",
        "condition": "new",
        "contentLanguage": "en",
        "targetCountry": "US",
        "channel": "online",
        "price": {"value": 25, "currency": "USD"},
        "shippingWeight": {"value": 454, "unit": "grams"},
        "shippingLabel": "standard shipping",
        "imageLink": "i0",
        "additionalImageLinks": [f"i{n}" for n in range(1, 10)],
        "taxes": [{"country": "XB", "taxShip": True, "rate": 5}],
    }


def test_rejects_products_without_an_offer(spark, old_style_dir, out_dir):
    offers.product_feed(spark, old_style_dir, out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_products")
    assert bag(rejected_df, "reject_reason") == {("migration",): 4, ("no_price",): 1}


def test_every_lookup_request_returns_an_offer_or_is_rejected(
    spark, awkward_dir, out_dir
):
    offers_df = offers.lookup_offers_by_ids(spark, awkward_dir, out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/rejected_requests")
    requests = (
        Inputs(spark, awkward_dir)
        .table("edit_requests")
        .where("edit_kind = 'republish'")
    )
    assert offers_df.count() + rejected_df.count() == len(
        bag(requests, "store", "product_id", "variant_id")
    )


def test_every_missing_offer_is_reinserted_or_reported_as_lost(
    spark, awkward_dir, out_dir
):
    missing_offers = reinsert_missing_offers(spark, awkward_dir, out_dir)
    inserted_keys = [
        (request.store, f"online:en:US:{entry['product']['offerId']}")
        for request in spark.read.parquet(
            f"{out_dir}/reinsertion/insert_requests"
        ).collect()
        for entry in json.loads(request.body)["entries"]
    ]
    assert inserted_keys and sorted(inserted_keys) == sorted(
        bag(missing_offers.where("rebuilt"), "store", "feed_id")
    )
    lost_offers = spark.read.parquet(f"{out_dir}/reinsertion/lost_offers")
    assert bag(lost_offers, "store", "feed_id") == bag(
        missing_offers.where("NOT rebuilt"), "store", "feed_id"
    )


def test_full_page_splits_into_requests_and_is_followed_by_empty_page(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_profiles=[profile(variant_grain=True), profile("BB")],
        catalog_products=[
            product(n, variant(1000 - n), variant(2000 + n), variant(n))
            for n in range(250)
        ],
    )
    pages = publishing.catalog_pages(spark, data_dir)
    assert set(bag(pages, "store", "page", "page_size")) == {
        ("AA", 1, 250),
        ("AA", 2, 0),
        ("BB", 1, 0),
    }
    requests = publishing.insert_batches(spark, data_dir)
    assert sorted(bag(requests, "request_no", "entry_count", "first_feed_id")) == [
        (0, 250, "online:en:US:0_1000"),
        (1, 250, "online:en:US:83_2083"),
        (2, 250, "online:en:US:166_166"),
    ]


def test_writes_each_offer_once_after_partial_and_failed_runs(
    spark, awkward_dir, out_dir, monkeypatch
):
    def publish(**options):
        return publishing.publish_catalog(
            spark, awkward_dir, out_dir, page_size=10, **options
        )

    expected_df = publishing.publish_catalog(spark, awkward_dir, page_size=10)
    partial_df = publish(stores=["AA"], start_page=3, end_page=4)
    assert_same_rows(partial_df, expected_df.where("store = 'AA' AND page IN (3, 4)"))

    for target, attr_name in [
        (publishing.Publication, "requests"),
        (run_logs, "as_log_rows"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
            patch.setattr(target, attr_name, fail)
            publish(start_page=2)

    assert_same_rows(publish(pages_per_step=6), expected_df)
    log = spark.read.parquet(f"{out_dir}/publication/page_log")
    all_pages = publishing.catalog_pages(spark, awkward_dir, page_size=10)
    assert bag(log.where("note = 'Done'"), "store", "page") == bag(
        all_pages, "store", "page"
    )
    assert set(bag(log.where("note != 'Done'"), "page", "note")) == {
        (2, "Write failed: disk lost")
    }
    assert max(bag(log, "seq").values()) == 1


def old_product(number: int, store: str = "AA") -> dict:
    variants = (
        variant(10 * number + index, 20 + index, sku=f"{store}-B-U1")
        for index in (0, 1)
    )
    return product(number, *variants, store=store, handle=f"{ISBN13}-tides-{number}")


def test_migrates_only_products_in_selected_store_and_page_range(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile("AA"), profile("BB")],
        catalog_products=[
            old_product(number, "BB" if number % 2 else "AA") for number in range(12)
        ],
    )
    publishing.publish_catalog(
        spark, data_dir, out_dir, stores=["AA"], start_page=2, end_page=2, page_size=2
    )
    catalog = read_stored_catalog(spark, out_dir)
    assert catalog.count() == 12 and set(
        bag(catalog.where("handle LIKE 'tides%'"), "id")
    ) == {(4,), (6,)}


def test_crash_preserves_completed_steps_with_default_settings(
    spark, tmp_path, out_dir
):
    catalog = [
        product(number, variant(number), variant(100 + number)) for number in range(40)
    ]
    data_dir = write_tables(tmp_path / "data", catalog_products=catalog)
    with dying_at_write("page_log", 2):
        publishing.publish_catalog(spark, data_dir, out_dir, page_size=1)
    assert (
        spark.read.parquet(f"{out_dir}/publication/page_log").count()
        == publishing.MIN_STEP_PAGES
    )
    committed_files = set(
        Path(
            out_dir, "publication", "insert_requests", "store=AA", "pages_before=0"
        ).iterdir()
    )
    offers_df = publishing.publish_catalog(spark, data_dir, out_dir, page_size=1)
    assert bag(offers_df, "page") == {(page,): 1 for page in range(1, 41)}
    assert all(file.exists() for file in committed_files)


def test_offers_are_built_once_for_all_steps(spark, tmp_path, out_dir, monkeypatch):
    catalog = [
        product(number, variant(100 + number), variant(number)) for number in range(3)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile(variant_grain=True)],
        catalog_products=catalog,
    )
    monkeypatch.setattr(
        publishing.offers,
        "build_offers",
        build_spy := Mock(wraps=publishing.offers.build_offers),
    )
    offers_df = publishing.publish_catalog(
        spark, data_dir, out_dir, page_size=2, pages_per_step=1
    )
    expected_rows = [
        (1, 0, 100),
        (1, 1, 0),
        (1, 2, 101),
        (1, 3, 1),
        (2, 0, 102),
        (2, 1, 2),
    ]
    assert bag(offers_df, "page", "batch_id", "variant_id") == dict.fromkeys(
        expected_rows, 1
    )
    assert (
        len(list(Path(out_dir, "publication", "insert_requests", "store=AA").iterdir()))
        == 2
    )
    assert build_spy.call_count == 1


@pytest.fixture(scope="module")
def owing_dir(spark, tmp_path_factory):
    """Product 1 is published, 2 and 3 have republish requests, 4 and 5 have missing-offer errors, and 6 is on the
    remaining unpublished page."""
    unpriced_product = old_product(5) | {
        "variants": [variant(number, 0, sku="AA-B-U1") for number in (50, 51)]
    }
    targets = [
        {"product_id": 2},
        {"product_id": 3, "variant_id": 31},
        {"product_id": 3, "variant_id": 99},
    ]
    error_entries = [
        {"batchId": batch_id, "errors": {"message": MISSING_OFFER_MESSAGE}}
        for batch_id in (0, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("owing"),
        catalog_products=[*map(old_product, (1, 2, 3, 4, 6)), unpriced_product],
        page_log=[make_page_log_row(1, 1, "Done")],
        edit_requests=[
            edit(number, "republish", **target) for number, target in enumerate(targets)
        ],
        feed_calls=[
            make_batch_call(
                1, "inventory", ["online:en:US:4", "online:en:US:5"], error_entries
            )
        ],
    )


@pytest.mark.parametrize(
    ("sources", "offered"),
    [
        (["pages"], {60}),
        (["requests"], {20, 31}),
        (["refusals"], {40}),
        (SOURCES, {20, 31, 40, 60}),
    ],
)
def test_republishing_writes_back_migrations_for_each_source(
    spark, owing_dir, out_dir, sources, offered
):
    result_df = republish_with_write_back(
        spark, owing_dir, out_dir, sources=sources, page_size=5
    )
    links = {
        f"https://books.example/tides-{variant_id // 10}?variant={variant_id}"
        for variant_id in offered
    }
    assert set(bag(result_df.where("migrated"), "product_id")) == {
        (variant_id // 10,) for variant_id in offered
    }
    assert result_df.count() == 12 and {
        row.link for row in result_df.collect()
    } == links | {None}
    requests = spark.read.parquet(f"{out_dir}/republishing/insert_requests").collect()
    assert {
        entry["product"]["link"]
        for row in requests
        for entry in json.loads(row.body)["entries"]
    } == links
    if sources == SOURCES:
        rerun_df = republish_with_write_back(spark, owing_dir, out_dir, page_size=5)
        assert_same_rows(rerun_df.drop("migrated"), result_df.drop("migrated"))
        assert rerun_df.where("migrated").isEmpty()


@pytest.mark.parametrize(
    ("log", "pages"),
    [
        ([], {1, 2, 3, 4, 5}),
        ([make_page_log_row(1, 1, "Done", end_page=3)], {2, 3}),
        (
            [
                make_page_log_row(1, 1, "Done"),
                make_page_log_row(2, 3, "lost", run_id=2),
                make_page_log_row(3, 3, "lost", run_id=2),
            ],
            {4, 5},
        ),
    ],
)
def test_resume_publishes_remaining_pages_and_rerun_is_noop(
    spark, tmp_path, out_dir, log, pages
):
    catalog = [product(n, variant(n), variant(100 + n)) for n in range(10)]
    data_dir = write_tables(tmp_path / "data", catalog_products=catalog, page_log=log)
    assert bag(
        publishing.resume_publishing(spark, data_dir, out_dir, page_size=2), "page"
    ) == {(n,): 2 for n in pages}
    assert publishing.resume_publishing(spark, data_dir, out_dir, page_size=2).isEmpty()
    requests = spark.read.parquet(f"{out_dir}/resumed_publication/insert_requests")
    assert bag(requests, "page") == {(n,): 1 for n in pages}


def test_repeated_write_failures_do_not_skip_pages(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", catalog_products=[product(1, variant(1), variant(2))]
    )
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
            patch.setattr(publishing.Publication, "requests", fail)
            publishing.resume_publishing(spark, data_dir, out_dir)
    assert bag(publishing.resume_publishing(spark, data_dir, out_dir), "page") == {
        (1,): 1
    }


def test_unlogged_requests_are_overwritten_even_after_an_empty_step(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        catalog_products=[product(1, variant(1), variant(2)), product(2)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(run_logs, "as_log_rows", fail)
        publishing.publish_catalog(spark, data_dir, out_dir, page_size=1)
    publishing.publish_catalog(spark, data_dir, out_dir, page_size=1, start_page=2)
    assert bag(
        publishing.publish_catalog(spark, data_dir, out_dir, page_size=1), "page"
    ) == {(1,): 1}


def test_resume_writes_each_page_once_after_crash_before_logging(
    spark, tmp_path, out_dir, monkeypatch
):
    log = [
        make_page_log_row(1, 1, "Done"),
        make_page_log_row(2, 2, "Done"),
        make_page_log_row(3, 1, "Done", run_id=2),
    ]
    catalog = [product(n, variant(n), variant(100 + n)) for n in range(3)]
    data_dir = write_tables(tmp_path / "data", catalog_products=catalog, page_log=log)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(run_logs, "as_log_rows", fail)
        publishing.resume_publishing(spark, data_dir, out_dir, page_size=1)
    publishing.resume_publishing(spark, data_dir, out_dir, page_size=1)
    assert bag(
        spark.read.parquet(f"{out_dir}/resumed_publication/insert_requests"), "page"
    ) == {(2,): 1, (3,): 1}
