"""Compare set-based repricing with a reference implementation that applies updates sequentially."""

from collections import Counter
from copy import deepcopy
from itertools import groupby

import pytest

from shelfmark.plans import repricing
from shelfmark.plans.snapshots import read_stored_catalog
from tests.awkward_data import generate_edge_case_tables
from tests.support import bag, to_money, write_tables


def apply(settings: dict, variant: dict, cost) -> tuple:
    """Apply a cost update to a variant in place and return its offer as (variant ID, price, availability)."""
    if cost == 0:
        variant["inventory_quantity"] = 0
    else:
        price = to_money(
            round(
                max(settings["rate"] * float(cost), float(cost) + settings["margin"]), 2
            )
        )
        if price != variant["price"]:
            variant.update(
                price=price, inventory_quantity=variant["inventory_quantity"] or 3
            )
    return variant["id"], variant["price"], cost != 0


def build_expected_new_offer(settings: dict, variants: list[dict]) -> tuple | None:
    if len(variants) != 2 or any(variant["price"] is None for variant in variants):
        return None
    sku_parts = (variants[0]["sku"] or "foreign").split("-")
    if settings["sku_check"] and not (
        sku_parts[0] == settings["sku_prefix"] and sku_parts[-1][:1] in ("0", "1")
    ):
        return None
    cheapest = min(
        (variant for variant in variants if variant["price"]),
        key=lambda v: v["price"],
        default=None,
    )
    return cheapest and (
        cheapest["id"],
        cheapest["price"],
        bool(cheapest["inventory_quantity"]),
    )


def build_expected_product_offer(
    settings: dict, variants: list[dict], variant_offers: list[tuple]
) -> tuple | None:
    match variant_offers:
        case [_]:
            return build_expected_new_offer(settings, variants)
        case [(_, _, False), second]:
            return second
        case [first, (_, _, False)]:
            return first
        case [first, second]:
            return first if first[1] <= second[1] else second
    return None


@pytest.mark.parametrize("seed", [11, 12])
def test_feed_actions_and_updated_catalog_match_sequential_replay(
    spark, tmp_path, out_dir, seed
):
    tables = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path / "data", **tables)
    profiles = {profile["store"]: profile for profile in tables["store_profiles"]}
    catalog = {
        (product["store"], product["id"]): deepcopy(product["variants"])
        for product in tables["catalog_products"]
    }

    expected = Counter()
    updates = (
        repricing.order_updates(spark, data_dir).orderBy("store", "work_no").collect()
    )
    for (store, _, product_id), rows in groupby(
        updates, lambda row: (row.store, row.tier, row.product_id)
    ):
        if store not in profiles:
            continue
        settings, variants = profiles[store], catalog.get((store, product_id), [])
        offers = {
            row.work_no: apply(settings, variant, row.basic_price)
            for row in rows
            for variant in variants
            if variant["id"] == row.variant_id and row.basic_price is not None
        }
        if offers and not settings["variant_grain"]:
            offers = {
                max(offers): build_expected_product_offer(
                    settings, variants, list(offers.values())
                )
            }
        expected.update(
            (store, work_no, *offer) for work_no, offer in offers.items() if offer
        )

    actions = repricing.repricing_feed_actions(spark, data_dir)
    assert (
        bag(
            actions.selectExpr(
                "store", "work_no", "variant_id", "price", "availability = 'in stock'"
            )
        )
        == expected
    )

    repricing.apply_repricing(spark, data_dir, out_dir)
    stored_df = read_stored_catalog(spark, out_dir).selectExpr("inline(variants)")
    cols = ["id", "price", "inventory_quantity"]
    assert bag(stored_df, *cols) == Counter(
        tuple(map(v.get, cols)) for variants in catalog.values() for v in variants
    )
