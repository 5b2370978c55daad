"""Tests for bulk catalog and feed edits, stored price tables, and run logs."""

from datetime import datetime, timedelta, timezone

import pytest

from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.constraints import Constraints, find_violations
from shelfmark.operators.run_logs import find_page_restart_points
from shelfmark.operators.table_edits import update_rows
from shelfmark.plans import feed, maintenance, price_tables
from shelfmark.plans.snapshots import read_stored_catalog
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.named_tables import NamedTable, list_table_names
from shelfmark.sources.outputs import Outputs
from tests.support import (
    DAY,
    NOON,
    assert_same_rows,
    bag,
    frame,
    make_page_log_row,
    product,
    variant,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "snapshot", "column"),
    [
        (maintenance.placeholder_images, "catalog_products", "catalog", "images"),
        (maintenance.update_variants, "catalog_products", "catalog", "variants"),
        (feed.extend_expiration, "feed_offers", "feed_offers", "expiration_date"),
        (feed.patch_feed_images, "feed_offers", "feed_offers", "image_link"),
    ],
)
def test_edit_changes_only_target_column_of_snapshot(
    spark, awkward_dir, out_dir, job, table, snapshot, column
):
    job(spark, awkward_dir, out_dir)
    before_df = Inputs(spark, awkward_dir).table(table).distinct()
    if snapshot == "catalog":
        after_df = read_stored_catalog(spark, out_dir)
        job_dir = f"{out_dir}/{job.__name__}"
    else:
        after_df = spark.read.parquet(f"{out_dir}/{snapshot}/version=1")
        job_dir = out_dir
    assert after_df.dtypes == before_df.dtypes
    assert_same_rows(after_df.drop(column), before_df.drop(column))
    assert bag(after_df, column) != bag(before_df, column)
    assert not spark.read.parquet(f"{job_dir}/rejected_requests").isEmpty()


def test_update_variants_preserves_order_and_other_fields(spark, awkward_dir, out_dir):
    result_df = maintenance.update_variants(spark, awkward_dir, out_dir)
    after_df = read_stored_catalog(spark, out_dir)
    assert_same_rows(
        flatten_variants(after_df, "price", quantity="inventory_quantity"),
        result_df.drop("updated_at"),
    )
    unchanged_cols = ["variants.id", "variants.sku", "variants.compare_at_price"]
    assert_same_rows(
        after_df.select(*unchanged_cols),
        Inputs(spark, awkward_dir).table("catalog_products").select(*unchanged_cols),
    )


@pytest.mark.parametrize("step", [1, -1])
def test_highest_edit_id_breaks_timestamp_ties_per_column(spark, tmp_path, step):
    base_request = {
        "store": "AA",
        "edit_kind": "set_variant",
        "requested_at": NOON,
        "product_id": 1,
        "variant_id": 1,
    }
    changes = [{"price": 5, "quantity": 5}, {"price": 6, "quantity": 6}, {"price": 7}]
    requests = [
        base_request | {"edit_id": edit_id} | change
        for edit_id, change in enumerate(changes)
    ]
    requests.append(
        base_request | {"edit_id": 9, "requested_at": NOON + timedelta(days=1)}
    )
    data_dir = write_tables(
        tmp_path,
        catalog_products=[product(1, variant(1))],
        edit_requests=requests[::step],
    )
    assert list(
        bag(
            maintenance.update_variants(spark, data_dir),
            "price",
            "quantity",
            "updated_at",
        )
    ) == [(7, 6, NOON)]


def test_deletes_requested_products_and_reports_unmatched_requests(
    spark, tmp_path, out_dir
):
    targets = [("AA", 1), ("AA", 2), ("BB", 3), ("AA", None)]
    requests = [
        {
            "edit_id": n,
            "store": store,
            "edit_kind": "delete_product",
            "requested_at": NOON,
            "product_id": product_id,
        }
        for n, (store, product_id) in enumerate(targets)
    ]
    catalog = [product(n, variant(n)) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data", catalog_products=catalog, edit_requests=requests * 2
    )
    assert list(
        bag(maintenance.delete_products(spark, data_dir, out_dir), "product_id")
    ) == [(3,)]
    assert bag(
        spark.read.parquet(f"{out_dir}/delete_products/rejected_requests"), "edit_id"
    ) == {(2,): 1, (3,): 1}


def test_expiration_is_sixty_days_after_now_in_utc(spark, awkward_dir):
    now = datetime(2030, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    extended_df = feed.extend_expiration(spark, awkward_dir, now=now).where(
        "was_extended"
    )
    assert set(bag(extended_df, "expiration_date")) == {("2030-03-01T23:00:00Z",)}


def test_malformed_feed_pages_are_quarantined(spark, tmp_path, out_dir):
    # All but the first two responses are intentionally malformed.
    bodies = [
        '{"resources": [{"id": "a"}]}',
        '{"resources": []}',
        '{"resources": [{"id": "b"}]',
        "{}",
        None,
    ]
    calls = [
        {"call_id": n, "endpoint": "offer_list", "response_body": body}
        for n, body in enumerate(bodies)
    ]
    offers_df = feed.read_feed_pages(
        spark, write_tables(tmp_path / "data", feed_calls=calls * 2), out_dir
    )
    assert bag(offers_df, "feed_id") == {("a",): 1}
    assert bag(spark.read.parquet(f"{out_dir}/unreadable_pages"), "call_id") == {
        (2,): 1,
        (3,): 1,
        (4,): 1,
    }


@pytest.mark.parametrize(
    "job",
    [
        price_tables.append_new_variants,
        price_tables.upsert_latest_quotes,
        price_tables.evolve_price_table,
    ],
)
def test_reloading_same_dates_is_idempotent(spark, awkward_dir, out_dir, job):
    first_result = job(spark, awkward_dir, out_dir).toArrow()
    assert_same_rows(job(spark, awkward_dir, out_dir), first_result)


def test_register_variants_rejects_schema_mismatch(spark, out_dir):
    with pytest.raises(ValueError, match="The load has the columns"):
        price_tables.register_variants(
            Outputs(spark, out_dir), spark.sql("SELECT 'AA' AS store, 1L AS variant_id")
        )


def test_external_table_lifecycle(spark, tmp_path):
    table = NamedTable(spark, "costs_under_test")
    table.drop()
    table.create("isbn string, cost int", str(tmp_path / "costs"))
    table.append(spark.sql("SELECT 5 AS cost, '01' AS isbn"))
    table.create("other int", str(tmp_path / "elsewhere"))
    table.add_column("created_date", "date")
    with pytest.raises(ValueError, match="The load has the columns"):
        table.append(spark.sql("SELECT '02' AS isbn, 6 AS cost"))
    table.append(spark.sql("SELECT '02' AS isbn, 6 AS cost"), created_date=DAY)
    assert set(bag(table.read())) == {("01", 5, None), ("02", 6, DAY)}
    assert table.name in list_table_names(spark)

    table.drop()
    assert table.name not in list_table_names(spark)
    assert list((tmp_path / "costs").glob("*.parquet"))


def test_lookups_and_parameterized_query(spark, awkward_dir):
    assert price_tables.look_up(spark, awkward_dir, "tax_rates").count() == 2
    assert list(
        bag(price_tables.look_up(spark, awkward_dir, "tax_rates", ["country"], seq=1))
    ) == [("XB",)]
    statement = "SELECT seq FROM tax_rates WHERE country = :country"
    options = {
        "statement": statement,
        "parameters": {"country": "US"},
        "tables": ["tax_rates"],
    }
    assert list(
        bag(price_tables.query_price_tables(spark, awkward_dir, **options))
    ) == [(2,)]


def test_update_rows_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="no column colour"):
        update_rows(
            spark.range(1),
            spark.sql("SELECT 1 AS id, 1 AS seq, 'red' AS colour"),
            ["id"],
            ["seq"],
        )


def test_find_violations_with_composite_key(spark):
    df = spark.sql(
        "VALUES ('a', 'b,c'), ('a,b', 'c'), ('x', 'y'), ('x', 'y'), ('z', NULL), ('z', NULL)"
    )
    violations_df = find_violations(
        df, Constraints(primary_key=["col1", "col2"], not_null=["col2"])
    )
    assert set(bag(violations_df)) == {
        ("primary_key", "col1,col2", "x,y", 2),
        ("not_null", "col2", "", 2),
    }


@pytest.mark.parametrize(
    ("skip_on_repeat", "expected"), [(False, [6, 5, 6, 6]), (True, [6, 5, 6, 7])]
)
def test_finds_restart_page_for_stopped_runs(spark, skip_on_repeat, expected):
    run_notes = [["Done"], ["lost"], ["lost", None], ["lost", "Done"]]
    log = [
        make_page_log_row(10 * run_id + n, 5, note, run_id)
        for run_id, notes in enumerate(run_notes)
        for n, note in enumerate(notes)
    ]
    restarts_df = find_page_restart_points(
        frame(spark, "page_log", log), skip_on_repeat=skip_on_repeat
    )
    assert sorted(bag(restarts_df, "run_id", "next_page")) == list(enumerate(expected))
