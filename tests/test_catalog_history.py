"""Tests for diffing and reverting changes to the shared catalog."""

import random

import pytest
from pyspark.sql.functions import col

from shelfmark.cli import main
from shelfmark.operators.catalog_diffs import (
    find_changed_keys,
    join_snapshots,
    revert_product,
)
from shelfmark.plans.catalog_history import catalog_changes, undo_catalog_change
from shelfmark.plans.snapshots import import_catalog, open_catalog, read_stored_catalog
from tests.support import bag, frame, to_sorted_rows, product, variant, write_tables


def reference_revert(
    current: dict | None, old: dict | None, new: dict | None
) -> dict | None:
    if current == new:
        return old
    if None in (current, old, new):
        return current
    result = dict(current)
    price_fields = ["price", "compare_at_price"]
    for field in current:
        if all(
            current[name] == new[name]
            for name in (price_fields if field in price_fields else [field])
        ):
            result[field] = old[field]
        elif field == "variants":
            variant_maps = [
                {item["id"]: item for item in snapshot[field]}
                for snapshot in (current, old, new)
            ]
            merged = (
                reference_revert(*(by_id.get(key) for by_id in variant_maps))
                for key in variant_maps[0] | variant_maps[1]
            )
            result[field] = [item for item in merged if item]
    return result


def test_revert_matches_python_reference_on_random_histories(spark):
    rng = random.Random(1)

    def make_random_product(product_id: int) -> dict:
        variants = [
            variant(
                key,
                rng.choice([None, 1, 1]),
                rng.choice([0, 3, 3]),
                compare_at_price=rng.choice([None, 2, 2]),
            )
            for key in rng.choice([[], [1], [1, 2], [1, 2], [2, 1]])
        ]
        title, vendor = rng.choice([("Tides", None), (None, "Tides")])
        return product(
            product_id,
            *variants,
            title=title,
            vendor=vendor,
            images=rng.choice([[], [{"src": None}]])
        )

    snapshots = {
        name: frame(
            spark,
            "catalog_products",
            [make_random_product(i) for i in range(900) if rng.random() < 0.85],
        )
        for name in ("now", "old", "new")
    }
    current, old, new = (
        {row["id"]: row for row in df.toArrow().to_pylist()}
        for df in snapshots.values()
    )
    changed_keys = [key for key in old | new if old.get(key) != new.get(key)]
    joined_df = join_snapshots(
        find_changed_keys(snapshots["old"], snapshots["new"]), **snapshots
    )
    result = (
        joined_df.select("id", revert_product(*map(col, snapshots)).alias("final"))
        .toArrow()
        .to_pylist()
    )
    expected = {
        key: reference_revert(current.get(key), old.get(key), new.get(key))
        for key in changed_keys
    }
    assert {row["id"]: row["final"] for row in result} == expected
    assert len(changed_keys) < len(old | new)


def test_undo_preserves_later_changes_and_is_idempotent_and_reversible(
    spark, tmp_path, out_dir
):
    def make_catalog(
        first_variant: dict, second_variant: dict, *other_products: dict
    ) -> list[dict]:
        return [product(1, first_variant, second_variant), *other_products]

    history = [
        make_catalog(
            variant(1, 20, 0), variant(2, 20, 0), product(2), product(9, store="BB")
        ),
        make_catalog(variant(1, 99, 3), variant(2, 99, 3), product(3)),
        make_catalog(variant(1, 99, 7), variant(2, 25, 3), product(3), product(4)),
    ]
    for index, products in enumerate(history):
        import_catalog(
            spark,
            write_tables(tmp_path / str(index), catalog_products=products),
            out_dir,
        )
    removed_df = catalog_changes(spark, out_dir, 1, stores=["BB"]).where("field = 'id'")
    assert bag(removed_df) == {("BB", 9, None, "id", "9", None): 1}

    report_df = (
        undo_catalog_change(spark, out_dir, 1, 2)
        .where("product_id = 1")
        .drop("store", "product_id")
    )
    assert to_sorted_rows(report_df) == [
        (1, "inventory_quantity", "0", "3", "7", False),
        (1, "price", "20.00", "99.00", "20.00", True),
        (2, "inventory_quantity", "0", "3", "0", True),
        (2, "price", "20.00", "99.00", "25.00", False),
    ]
    expected = make_catalog(
        variant(1, 20, 7),
        variant(2, 25, 0),
        product(2),
        product(4),
        product(9, store="BB"),
    )
    assert bag(read_stored_catalog(spark, out_dir)) == bag(
        frame(spark, "catalog_products", expected)
    )

    undo_catalog_change(spark, out_dir, 1, 2)
    assert open_catalog(spark, out_dir).version == 4
    main(["undo", "--out", out_dir, "--since", "3", "--until", "4"])
    assert catalog_changes(spark, out_dir, 3).collect() == []
    with pytest.raises(ValueError, match="no snapshot 6"):
        catalog_changes(spark, out_dir, 6)
