"""Hand-computed tests for the plan diagnostics and tuning jobs. For costs up to 23, the target price is cost + 14."""

from datetime import timedelta
from fractions import Fraction

import pytest

from shelfmark.plans import planning, price_tables, pricing, repricing
from tests.support import (
    DAY,
    ISBN10,
    NOON,
    edit,
    to_sorted_rows,
    to_money,
    product,
    quote,
    stock,
    update,
    variant,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)

# Variant id -> (crawled cost, current price, quantity). The price gaps are 3, 1, -6, -9, -10, -10 and -20.
SAMPLE_INVENTORY = {
    1: ("10", 21, 1),
    2: ("10", 23, 0),
    3: ("10", 30, 0),
    4: ("11", 34, 1),
    5: ("12", 36, 1),
    6: ("12", 36, 1),
    7: ("0", 20, 2),
    8: ("9", None, None),
    9: (None, None, 1),
    10: ("8", None, 0),
}


@pytest.fixture(scope="module")
def shelf_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shelf"),
        crawl_quotes=[
            quote(f"book{variant_id}", cost)
            for variant_id, (cost, *_) in SAMPLE_INVENTORY.items()
            if cost
        ],
        inventory_rows=[
            stock(variant_id, *stock_args)
            for variant_id, (_, *stock_args) in SAMPLE_INVENTORY.items()
        ],
    )


def test_lowest_cost_null_price_variants_fill_remaining_budget(spark, shelf_dir):
    admitted_df = planning.admit_missing_old_price(spark, shelf_dir)
    assert to_sorted_rows(
        admitted_df.where("old_price IS NULL"), "fill_rank", "variant_id", "quantity"
    ) == [(1, 10, 0), (2, 8, 3)]
    over_budget_df = planning.admit_missing_old_price(spark, shelf_dir, budget=2)
    assert to_sorted_rows(over_budget_df, "variant_id", "fill_rank") == [
        (variant_id, None) for variant_id in range(1, 8)
    ]


def test_highest_cost_price_drops_fill_budget_after_required_updates(spark, shelf_dir):
    # One price increase, two restocks and two in-stock variants without a cost use 5 of the 6 budget slots.
    assert to_sorted_rows(
        planning.admit_price_drops(spark, shelf_dir),
        "drop_rank",
        "variant_id",
        "room",
        "admitted",
    ) == [
        (1, 5, 1, True),
        (2, 6, 1, False),
        (3, 4, 1, False),
        (4, 7, 1, False),
    ]
    assert (
        to_sorted_rows(
            planning.admit_price_drops(spark, shelf_dir, budget=Fraction(1, 5)), "room"
        )
        == [(0,)] * 4
    )


def test_threshold_sweep_counts_each_setting_independently(spark, shelf_dir):
    counts = {
        row[2:4]: row[4:]
        for row in to_sorted_rows(planning.gap_threshold_sweep(spark, shelf_dir))
    }
    assert len(counts) == 18
    assert [counts[0, -5], counts[1, -8], counts[3, -12]] == [
        (2, 4, 5, 0),
        (1, 3, 4, 2),
        (0, 0, 1, 2),
    ]


def test_price_census_counts_join_fan_out_from_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crawl_quotes=[quote("book1", cost) for cost in ("5", "5", "None", "$5")],
        inventory_rows=[
            *[stock(1, None, 1), stock(2, 9, 1)] * 2,
            stock(1, 9, 1, day=NEXT_DAY),
        ],
    )
    assert to_sorted_rows(pricing.price_census(spark, data_dir).drop("store")) == [
        (DAY, 4, 8, 2, 2, 6, 6, 1),
        (NEXT_DAY, 1, 1, 1, 0, 0, 0, 1),
    ]


def test_unquoted_inventory_reports_first_matching_cause(spark, tmp_path):
    keys = [
        "0809141808_NEW",
        f"{ISBN10}_NEW",
        f"{ISBN10}_used",
        "080442957X_new",
        f"{ISBN10}_new",
    ]
    rows = [
        stock(variant_id, 9, 1, asin_condition=key)
        for variant_id, key in enumerate(keys)
    ]
    rows += [rows[0], stock(5, 9, 1, day=NEXT_DAY, asin_condition=keys[-1])]
    data_dir = write_tables(
        tmp_path, crawl_quotes=[quote(ISBN10, "0")], inventory_rows=rows
    )
    assert to_sorted_rows(
        pricing.unquoted_inventory(spark, data_dir), "variant_id", "cause"
    ) == [
        (0, "bad_isbn"),
        (1, "bad_condition"),
        (2, "other_condition"),
        (3, "not_crawled"),
        (5, "no_crawl"),
    ]


def test_assigns_tiers_in_both_numbering_schemes(spark, tmp_path):
    cases = [
        (None, 5, 1),
        (9, 0, 0),
        (0, 5, 1),
        (100, 5, 1),
        (100.01, 5, 1),
        (200.01, 5, 1),
        (None, -1, 1),
    ]
    cases += [(9, 0, 1), (-1, 5, 1), (9, None, 0)]
    data_dir = write_tables(
        tmp_path,
        pending_updates=[
            update(1, variant_id, *args) for variant_id, args in enumerate(cases)
        ],
    )
    assert [
        row[1:]
        for row in to_sorted_rows(
            repricing.assign_tiers(spark, data_dir), "variant_id", "tier", "six_tier"
        )
    ] == [
        *[(-1, 0), (0, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)],
        *[(None, None)] * 3,
    ]


def test_tier_sizes_count_distinct_rows_and_include_empty_tiers(spark, tmp_path):
    increases = [
        (1, 1, 9),
        (1, 1, 9),
        (2, 2, 9),
        (2, 2, 8),
        (3, 3, 9),
        (3, 4, 9),
        (3, 5, 9),
        (None, 6, 9),
    ]
    updates = [
        *(update(*increase) for increase in increases),
        update(1, 1, 9, -5),
        update(1, 1, 9, None, store="BB"),
    ]
    sizes = to_sorted_rows(
        repricing.tier_sizes(spark, write_tables(tmp_path, pending_updates=updates))
    )
    assert [row[:2] for row in sizes] == [
        (store, tier) for store in ("AA", "BB") for tier in range(-1, 6)
    ]
    assert [row for row in sizes if any(row[2:])] == [
        ("AA", 2, 6, 3, 5, 1, 1, 1),
        ("AA", 5, 1, 1, 1, 1, 0, 0),
    ]


def test_storefront_gaps_use_latest_costs_and_catalog_price(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crawl_quotes=[
            quote("book1", "5"),
            quote("book1", "10", day=NEXT_DAY),
            quote("book2", "20", day=NEXT_DAY),
        ],
        inventory_rows=[
            stock(1, 19, 1),
            stock(1, 24, 1, day=NEXT_DAY),
            stock(2, 30, 1, day=NEXT_DAY),
        ],
        catalog_products=[product(1, variant(1, 21, 7))],
    )
    gaps_df = pricing.storefront_price_gaps(spark, data_dir)
    assert to_sorted_rows(
        gaps_df, "variant_id", "old_price", "quantity", "new_price", "gap"
    ) == [
        (1, 21, 7, 24, 3),
        (2, None, None, 34, None),
    ]


def test_edit_price_table_applies_latest_edit_per_column(spark, tmp_path):
    def make_variant_edit(edit_id: int, **values) -> dict:
        return edit(edit_id, "set_variant", product_id=1, variant_id=1, **values)

    data_dir = write_tables(
        tmp_path,
        inventory_rows=[stock(variant_id, 20, 1) for variant_id in (1, 2, 3)],
        edit_requests=[
            *(
                make_variant_edit(1, price=to_money(5), quantity=9),
                make_variant_edit(2, price=to_money(6)),
                make_variant_edit(3),
            ),
            *(
                edit(4, "delete_product", product_id=2),
                edit(5, "delete_product", product_id=3, store="BB"),
            ),
        ],
    )
    assert to_sorted_rows(
        price_tables.edit_price_table(spark, data_dir),
        "variant_id",
        "price",
        "quantity",
        "updated_at",
    ) == [
        (1, 6, 9, NOON + timedelta(seconds=2)),
        (3, 20, 1, None),
    ]
