"""End-to-end tests from the update list through storefront saves to feed calls, using fake clients."""

import json
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from shelfmark.operators.catalog import flatten_variants
from shelfmark.operators.delivery import SaveLimits
from shelfmark.plans import repricing
from shelfmark.plans.announcing import reprice_save_announce
from shelfmark.plans.consumed_lists import ChangedListError
from shelfmark.plans.snapshots import read_stored_catalog
from tests.support import (
    FakeClock,
    assert_same_rows,
    dying_at_write,
    to_sorted_rows,
    product,
    profile,
    update,
    variant,
    write_tables,
)


def test_sends_all_actions_in_flush_batches_when_saves_succeed(
    spark, awkward_dir, out_dir
):
    options = {"flush_size": 7, "clock": FakeClock()}
    sent_df = reprice_save_announce(
        spark, awkward_dir, lambda change: None, lambda call: "{}", out_dir, **options
    )
    assert_same_rows(
        sent_df.drop("call_no", "batch_id"),
        repricing.repricing_feed_actions(spark, awkward_dir),
    )
    flushes_df = repricing.flush_checkpoints(spark, awkward_dir, size=7)
    flush_sizes = [
        row[-1]
        for row in to_sorted_rows(
            flushes_df, "store", "tier", "flush_no", "action_count"
        )
    ]
    batch_ids = [
        row[-1] for row in to_sorted_rows(sent_df, "store", "work_no", "batch_id")
    ]
    assert batch_ids == [batch_id for size in flush_sizes for batch_id in range(size)]
    checkpoint_cols = ["store", "tier", "done_count", "note"]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/announcing/price_log"), *checkpoint_cols
    ) == to_sorted_rows(flushes_df, *checkpoint_cols)


def test_splits_large_flush_into_multiple_calls(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_profiles=[profile(variant_grain=True)],
        catalog_products=[
            product(1, *map(variant, range(260))),
            product(2, variant(999)),
        ],
        pending_updates=[
            update(2, 999, 10),
            *(update(1, variant_id, 10) for variant_id in range(260)),
        ],
    )
    sent_df = reprice_save_announce(
        spark, data_dir, lambda change: None, lambda call: "{}", clock=FakeClock()
    )
    assert to_sorted_rows(sent_df.groupBy("call_no").count()) == [
        (0, 250),
        (1, 10),
        (2, 1),
    ]


@pytest.mark.parametrize("dies", [False, True])
def test_publishes_only_confirmed_changes_without_duplicate_calls(
    spark, tmp_path, out_dir, dies
):
    # In processing order: variant 1 is saved, 2 is rejected and then unchanged, 3 is unchanged, 4 misses the deadline,
    # and 5 is unchanged but follows that deferred save.
    prices = {1: 20, 2: 20, 3: 24, 4: 20, 5: 24}
    updates = [update(n, n, 10) for n in prices] + [
        update(2, 2, 10, 4),
        update(6, 6, 10, store="BB"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        store_profiles=[profile(store, variant_grain=True) for store in ("AA", "BB")],
        catalog_products=[
            product(6, variant(6), store="BB"),
            *(product(n, variant(n, prices[n])) for n in prices),
        ],
        pending_updates=updates,
    )
    call_log = Path(tmp_path, "journal")

    def save(change):
        with call_log.open("a") as file:
            print(change["variant_id"], file=file)
        if change["variant_id"] == 2:
            raise ValueError("refused")

    def transport(call):
        with call_log.open("a") as file:
            print(
                *(
                    entry["productId"][-3:]
                    for entry in json.loads(call["request_body"])["entries"]
                ),
                file=file,
            )
        return "{}"

    def run(*stores):
        options = {"limits": SaveLimits(1, timedelta(seconds=2)), "clock": FakeClock()}
        return reprice_save_announce(
            spark, data_dir, save, transport, out_dir, stores=stores, **options
        )

    if dies:
        with dying_at_write("catalog", 1):
            run("AA")
    assert to_sorted_rows(run("AA"), "call_no", "batch_id", "variant_id", "price") == [
        (0, 0, 1, 24),
        (0, 1, 3, 24),
    ]
    assert to_sorted_rows(run("BB"), "call_no", "batch_id", "variant_id") == [(0, 0, 6)]
    assert call_log.read_text().splitlines() == ["1", "2", "1_1 3_3", "6", "6_6"]
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/announcing/unconfirmed"), "work_no", "doubt"
    ) == [
        (2, "failed"),
        (3, "after_failed"),
        (5, "deferred"),
        (6, "after_deferred"),
    ]
    variants_df = flatten_variants(read_stored_catalog(spark, out_dir), "price")
    assert dict(to_sorted_rows(variants_df, "variant_id", "price")) == prices | {
        1: 24,
        6: 24,
    }


def test_changed_update_list_requires_new_run_name(spark, tmp_path, out_dir):
    def run(cost: int, **options):
        tables = {
            "store_profiles": [profile(variant_grain=True)],
            "catalog_products": [product(1, variant(1))],
        }
        data_dir = write_tables(
            tmp_path / uuid4().hex, pending_updates=[update(1, 1, cost)], **tables
        )
        clients = lambda change: None, lambda call: "{}"
        return reprice_save_announce(
            spark, data_dir, *clients, out_dir, clock=FakeClock(), **options
        )

    assert to_sorted_rows(run(10), "price") == [(24,)]
    with pytest.raises(ChangedListError, match="another list of AA"):
        run(0)
    assert to_sorted_rows(run(0, run="evening"), "action", "price") == [("delete", 24)]
