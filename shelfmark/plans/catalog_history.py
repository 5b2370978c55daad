"""Jobs that diff snapshots of the shared catalog and revert the changes between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfmark.operators.catalog_diffs import (
    find_changed_keys,
    diff_fields,
    join_snapshots,
    revert_product,
)
from shelfmark.operators.catalog_edits import without_products
from shelfmark.plans.snapshots import open_catalog
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import RangePartitionedTable
from shelfmark.workspace import materialize


def catalog_changes(
    spark: SparkSession,
    out_dir: str,
    since: int,
    until: int | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Return every field that differs between snapshots ``since`` and ``until`` (default: the current snapshot).

    Only the range partitions rewritten between the two snapshots are read.

    Raises:
        ValueError: either snapshot does not exist.
    """
    catalog = open_catalog(spark, out_dir)
    old, new = _read_rewritten_ranges(
        catalog, since, catalog.version if until is None else until, stores
    )
    return diff_fields(join_snapshots(find_changed_keys(old, new), old=old, new=new))


def undo_catalog_change(
    spark: SparkSession,
    out_dir: str,
    since: int,
    until: int,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Revert the changes between two snapshots, such as a price run on a bad crawl, preserving all later changes.

    Returns the ``catalog_changes`` rows with each field's ``final_value`` and a ``restored`` flag that is true when it
    equals the old value, and writes them to ``undone_changes``. The revert is committed as a new snapshot, so it can
    itself be diffed and reverted, and the next ``sync_feed`` propagates it. The operation is idempotent. A reverted
    update list still counts as applied.

    Raises:
        ValueError: either snapshot does not exist.
    """
    catalog = open_catalog(spark, out_dir)
    old, new = _read_rewritten_ranges(catalog, since, until, stores)
    changed_keys = find_changed_keys(old, new)
    states = join_snapshots(
        changed_keys,
        old=old,
        new=new,
        now=catalog.around(changed_keys.select("store", "id")),
    )
    states = states.withColumn(
        "final", revert_product(col("now"), col("old"), col("new"))
    )
    states = materialize(
        states.selectExpr("* EXCEPT (now)", "NOT final <=> now AS is_due")
    )
    report = diff_fields(states, "final").withColumn(
        "restored", expr("final_value <=> old_value")
    )

    to_revert = states.where("is_due")
    target_keys = to_revert.selectExpr("store", "id AS product_id")
    reverted_products = to_revert.where("final IS NOT NULL").select("final.*")
    catalog.rewrite(
        target_keys,
        lambda products: without_products(products, target_keys).unionByName(
            reverted_products
        ),
        lambda: Outputs(spark, out_dir).write("undone_changes", report),
    )
    return report


def _read_rewritten_ranges(
    catalog: RangePartitionedTable, since: int, until: int, stores: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    old_snapshot = catalog.at(since)
    new_snapshot = catalog.at(until)
    if not (old_snapshot.version and new_snapshot.version):
        missing_version = until if old_snapshot.version else since
        raise ValueError(
            f"The catalog has no snapshot {missing_version}; its latest is {catalog.version}."
        )
    store_codes = (
        {part.store for part in old_snapshot.ranges + new_snapshot.ranges}
        if stores is None
        else stores
    )
    return new_snapshot.differences(dict.fromkeys(store_codes, since))
