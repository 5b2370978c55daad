"""Tests for applying price updates and generating the resulting feed actions, requests and checkpoints."""

import json
from collections import Counter
from random import Random

import pytest

from shelfmark import plain_sql
from shelfmark.operators import run_logs
from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.flushes import plan_flushes
from shelfmark.operators.repricing import apply_updates
from shelfmark.operators.work_order import order_work
from shelfmark.plans import repricing
from shelfmark.plans.snapshots import read_stored_catalog
from shelfmark.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    bag,
    fail,
    to_money,
    product,
    run_sql,
    update,
    variant,
    write_tables,
)


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        catalog_products=[
            product(1, variant(11, 20, 7), variant(12, 30, 0)),
            product(2, variant(21, 24, 0), variant(22, 40, 1)),
            product(3, variant(31, 50, 1), variant(32, 50, 1), tags="untouched"),
            product(4, variant(41, 10, 1), store="ZZ"),
        ],
        pending_updates=[
            update(1, 11, 0, sort_value=20),
            update(1, 11, 20, sort_value=14),
            update(1, 12, 19, sort_value=3),
            update(2, 21, 10, sort_value=4),
            update(2, 22, None),
            update(2, 99, 10, sort_value=-1),
            update(3, 31, 10, sort_value=0),
            update(4, 41, 10, store="ZZ"),
        ],
    )


def test_updates_are_applied_sequentially(spark, shop_dir, out_dir):
    changes = repricing.apply_repricing(spark, shop_dir, out_dir).where("store = 'AA'")
    assert sorted(
        bag(
            changes,
            "work_no",
            "variant_id",
            "outcome",
            "old_price",
            "new_price",
            "new_quantity",
        )
    ) == [
        (1, 22, "skipped", None, None, None),
        (2, 11, "sold_out", 20, 20, 0),
        (3, 11, "repriced", 20, 34, 3),
        (4, 12, "repriced", 30, 33, 3),
        (5, 21, "unchanged", 24, 24, 0),
        (6, 99, "unknown", None, None, None),
    ]
    rejected_df = spark.read.parquet(f"{out_dir}/repricing/rejected_updates")
    assert set(bag(rejected_df, "variant_id", "reject_reason")) == {
        (31, "tier"),
        (99, "variant"),
        (41, "variant"),
    }

    before_df = Inputs(spark, shop_dir).table("catalog_products")
    after_df = read_stored_catalog(spark, out_dir)
    assert_same_rows(after_df.where("id != 1"), before_df.where("id != 1"))
    first, second = after_df.where("id = 1").first().variants
    assert (
        first.id,
        first.price,
        first.inventory_quantity,
        first.sku,
        second.price,
    ) == (11, 34, 3, "AA-B-01", 33)
    assert to_money(41.8) <= first.compare_at_price <= to_money(45.8)


def test_product_updates_are_split_by_part_size(spark, shop_dir):
    def collect_parts(part_size):
        parts = repricing.group_variants(spark, shop_dir, part_size=part_size).where(
            "product_id = 1 AND tier = 2"
        )
        return sorted(bag(parts, "part", "variant_ids", "costs"))

    assert collect_parts(2) == [(0, (11, 12), (20, 19))]
    assert collect_parts(1) == [(0, (11,), (20,)), (1, (12,), (19,))]


def test_store_without_profile_uses_fallback_profile(spark, shop_dir):
    changes = repricing.apply_repricing(spark, shop_dir, fallback_store="AA").where(
        "store = 'ZZ'"
    )
    assert list(bag(changes, "outcome", "new_price")) == [("repriced", 24)]


@pytest.mark.parametrize("block_rows", [1, 3])
def test_blockwise_replay_of_skewed_variant_matches_sql(spark, awkward_dir, block_rows):
    inputs = Inputs(spark, awkward_dir)
    ordered_updates = order_work(inputs.table("pending_updates"))
    changes = apply_updates(
        ordered_updates,
        inputs.table("catalog_products"),
        inputs.profiles,
        block_rows=block_rows,
    )
    assert_same_rows(
        changes.drop("old_quantity"),
        run_sql(plain_sql.statement("apply_repricing"), awkward_dir),
    )


def test_restocks_variants_with_unchanged_price_when_enabled(
    spark, shop_dir, awkward_dir
):
    changes = repricing.apply_repricing(spark, shop_dir, restock_unchanged=True)
    assert list(bag(changes.where("variant_id = 21"), "outcome", "new_quantity")) == [
        ("unchanged", 3)
    ]

    inputs = Inputs(spark, awkward_dir)
    tables = (
        order_work(inputs.table("pending_updates")),
        inputs.table("catalog_products"),
        inputs.profiles,
    )
    baseline_df = apply_updates(*tables, restock_unchanged=True)
    assert baseline_df.where(
        "outcome = 'unchanged' AND coalesce(new_quantity, 0) = 0"
    ).isEmpty()
    assert_same_rows(
        apply_updates(*tables, restock_unchanged=True, block_rows=2), baseline_df
    )


def test_blockwise_replay_of_long_update_sequences_matches_sql(spark, tmp_path):
    rng = Random(3)
    costs = rng.choices([None, 0, 10, 11], weights=[2, 1, 8, 1], k=600)
    data_dir = write_tables(
        tmp_path,
        catalog_products=[product(1, variant(1, 24, 0), variant(2, None, 9))],
        pending_updates=[
            update(1, 1 + n % 2, cost, sort_value=-1 - n)
            for n, cost in enumerate(costs)
        ],
    )
    inputs = Inputs(spark, data_dir)
    ordered_updates = order_work(inputs.table("pending_updates"))
    changes = apply_updates(
        ordered_updates,
        inputs.table("catalog_products"),
        inputs.profiles,
        block_rows=10,
    )
    assert_same_rows(
        changes.drop("old_quantity"),
        run_sql(plain_sql.statement("apply_repricing"), data_dir),
    )


def test_apply_cost_list_updates_catalog_snapshot(spark, shop_dir, out_dir):
    repricing.apply_cost_list(spark, shop_dir, out_dir)
    variants = flatten_variants(
        read_stored_catalog(spark, out_dir), "price", "inventory_quantity"
    )
    states = set(bag(variants, "variant_id", "price", "inventory_quantity"))
    assert states == {
        (11, 34, 3),
        (12, 33, 3),
        (21, 24, 0),
        (22, 40, 1),
        (31, 24, 1),
        (32, 50, 1),
        (41, 10, 1),
    }


def test_unchanged_final_price_restocks_only_after_intermediate_price_change(
    spark, tmp_path
):
    costs = {1: [10], 2: [5, 10], 3: [0, 10], 4: [0, 5, 10], 5: [-1, None]}
    data_dir = write_tables(
        tmp_path,
        catalog_products=[
            product(
                1,
                *(
                    variant(variant_id, 24, 0 if variant_id < 3 else 7)
                    for variant_id in costs
                ),
            )
        ],
        pending_updates=[
            update(1, variant_id, cost)
            for variant_id, amounts in costs.items()
            for cost in amounts
        ],
    )
    final_states = bag(
        repricing.apply_cost_list(spark, data_dir),
        "variant_id",
        "new_price",
        "new_quantity",
    )
    assert sorted(final_states) == [(1, 24, 0), (2, 24, 3), (3, 24, 0), (4, 24, 3)]


@pytest.mark.parametrize(
    ("delete_tiers", "sell_out"), [((0, 1), "delete"), ((), "update")]
)
def test_emits_one_feed_action_per_product_and_tier(
    spark, shop_dir, out_dir, delete_tiers, sell_out
):
    actions = repricing.repricing_feed_actions(
        spark, shop_dir, out_dir, delete_tiers=delete_tiers
    )
    assert sorted(
        bag(actions, "work_no", "variant_id", "action", "price", "availability")
    ) == [
        (2, 11, sell_out, 20, "out of stock"),
        (4, 12, "update", 33, "in stock"),
        (5, 21, "update", 24, "out of stock"),
    ]
    assert (
        spark.read.parquet(f"{out_dir}/feed_actions/version=1/store=AA/tier=2").count()
        == 2
    )


def test_inventory_batches_is_idempotent(spark, shop_dir, out_dir):
    first_run_df = repricing.inventory_batches(spark, shop_dir, out_dir)
    assert_same_rows(
        repricing.inventory_batches(spark, shop_dir, out_dir), first_run_df
    )
    assert json.loads(first_run_df.first().body)["entries"][1] == {
        "batchId": 1,
        "merchantId": 7,
        "storeCode": "online",
        "productId": "online:en:US:2",
        "inventory": {
            "availability": "out of stock",
            "price": {"value": 24, "currency": "USD"},
        },
    }


@pytest.mark.parametrize("fan_in", [7, 1_000])
def test_planned_flushes_match_sequential_buffer(spark, fan_in):
    rng = Random(fan_in)
    counts = {
        tier: rng.choices([0, 1, 1, 2, 3, 12], k=num_products)
        for tier, num_products in enumerate([300, 49, 1])
    }
    ranks = [
        ("AA", tier, 1000 + rank, rank)
        for tier in counts
        for rank in range(len(counts[tier]))
    ]
    actions = [row[:3] for row in ranks for _ in range(counts[row[1]][row[3]])]

    expected = Counter()
    for tier, sizes in counts.items():
        flushes, buffered = [], 0
        for rank, size in enumerate(sizes):
            buffered += size
            if buffered >= 10 or (size and not any(sizes[rank + 1 :])):
                flushes.append((tier, len(flushes), buffered, 1000 + rank))
                buffered = 0
        expected.update(flushes)

    key_schema = "store string, tier int, product_id bigint"
    dfs = spark.createDataFrame(actions, key_schema), spark.createDataFrame(
        ranks, f"{key_schema}, product_rank bigint"
    )
    assert (
        bag(
            plan_flushes(*dfs, 10, fan_in),
            "tier",
            "flush_no",
            "action_count",
            "last_product_id",
        )
        == expected
    )


def test_checkpoints_are_appended_as_a_new_run(spark, shop_dir, out_dir):
    for _ in range(2):
        repricing.flush_checkpoints(spark, shop_dir, out_dir, size=1)
    log = (
        spark.read.parquet(f"{out_dir}/price_log")
        .orderBy("seq")
        .select("run_id", "tier", "done_count", "note")
    )
    expected_rows = [(1, 1, "Done"), (2, 1, "Processing"), (2, 2, "Done")]
    assert [tuple(row) for row in log.collect()] == [
        (run_id, *row) for run_id in (1, 2) for row in expected_rows
    ]


def test_resume_writes_changes_once_and_rerun_is_noop(
    spark, awkward_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(run_logs, "as_log_rows", fail)
        repricing.resume_repricing(spark, awkward_dir, out_dir)
    changes = repricing.resume_repricing(spark, awkward_dir, out_dir)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/resumed_repricing/changes").select(
            *changes.columns
        ),
        changes,
    )
    original_log = Inputs(spark, awkward_dir).table("price_log")
    appended_df = spark.read.parquet(f"{out_dir}/resumed_repricing/price_log").join(
        original_log, "seq", "left_anti"
    )
    assert bag(appended_df, "store", "tier", "note") == {
        (*tier, "Done"): 1 for tier in bag(changes, "store", "tier")
    }
    assert repricing.resume_repricing(spark, awkward_dir, out_dir).isEmpty()
