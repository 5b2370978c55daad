"""The versioned catalog that is read and updated by all jobs sharing an output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.catalog_edits import upsert_products
from shelfmark.operators.stores import (
    filter_stores_and_day,
    collect_store_fingerprints,
    group_stores_by_value,
)
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import DataFrameTransform, RangePartitionedTable


def load_shared_catalog(
    inputs: Inputs, outputs: Outputs, range_rows: int | None = None
) -> RangePartitionedTable:
    """Load the current ``catalog``, falling back to the ``catalog_products`` input until a job has written one."""
    return RangePartitionedTable(
        outputs.shared,
        "catalog",
        inputs.table("catalog_products"),
        range_rows=range_rows,
    )


def save_products(
    catalog: RangePartitionedTable,
    products: DataFrame,
    *pre_commit_actions: Callable[[], Any],
) -> None:
    """Upsert full product rows by id, committing only after all ``pre_commit_actions`` have succeeded."""
    catalog.rewrite(
        products.select("store", "id"),
        lambda df: upsert_products(df, products),
        *pre_commit_actions,
    )


def open_catalog(
    spark: SparkSession, out_dir: str, version: int | None = None
) -> RangePartitionedTable:
    """Open the catalog in ``out_dir`` at ``version`` (latest by default), without falling back to an export."""
    outputs = Outputs(spark, out_dir)
    return RangePartitionedTable(
        outputs,
        "catalog",
        outputs.parts("catalog", [], TABLE_SCHEMAS["catalog_products"]),
        version,
    )


def read_stored_catalog(
    spark: SparkSession,
    out_dir: str,
    *,
    stores: Sequence[str] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read the catalog in ``out_dir`` at ``version`` (latest by default). Empty if no job has written one."""
    return open_catalog(spark, out_dir, version).read(stores)


def import_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    stores: Sequence[str] | None = None,
    range_rows: int | None = None,
) -> DataFrame:
    """Overwrite the products of ``stores`` (all by default) with a new export and return them.

    Use this to ingest changes made directly in the storefronts. ``range_rows`` sets the size of the range partitions
    that later changes rewrite.
    """
    inputs = Inputs(spark, data_dir)
    catalog = load_shared_catalog(inputs, Outputs(spark, out_dir), range_rows)
    # The initial snapshot must include all stores.
    stores_to_replace = stores if catalog.version else None
    export = filter_stores_and_day(inputs.table("catalog_products"), stores_to_replace)
    catalog.rewrite(
        export.unionByName(catalog.read(stores_to_replace)).select("store", "id"),
        lambda _: export,
    )
    return catalog.read(stores)


class IdempotentListRun:
    """A job run that applies each store's update list (its rows in ``lists``) to the ``catalog`` exactly once.

    The catalog commit records each list's fingerprint and the version of the job's output tables. ``fresh`` holds the
    stores whose list differs from the last one applied; results for the other stores are read from earlier output.
    """

    def __init__(self, inputs: Inputs, outputs: Outputs, lists: DataFrame):
        self.catalog = load_shared_catalog(inputs, outputs)
        self._outputs = outputs
        self._fingerprints = collect_store_fingerprints(lists)
        applied_fingerprints = {
            store: marker["fingerprint"] for store, marker in self._marks.items()
        }
        self.fresh = sorted(
            store
            for store, fingerprint in self._fingerprints.items()
            if applied_fingerprints.get(store) != fingerprint
        )
        self.is_due = bool(self.fresh) or outputs.job not in self.catalog.marks
        self._version = (
            outputs.seal("runs", {"stores": self.fresh}) if self.is_due else None
        )

    @property
    def applied_before(self) -> list[str]:
        """The stores in this run that already have committed ``results``."""
        return sorted(self._fingerprints.keys() & self._marks.keys())

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table's rows for the ``fresh`` stores. They appear in ``results`` once the run is committed."""
        return self._outputs.write(name, df, version=self._version)

    def commit(
        self,
        keys: DataFrame,
        transform: DataFrameTransform,
        *pre_commit_actions: Callable[[], Any],
    ) -> None:
        """Commit the run and its catalog change. Arguments are passed to ``RangePartitionedTable.rewrite``."""
        markers = {
            store: {"fingerprint": self._fingerprints[store], "version": self._version}
            for store in self.fresh
        }
        self.catalog.rewrite(
            keys, transform, *pre_commit_actions, marks={self._outputs.job: markers}
        )

    def results(self, name: str) -> DataFrame:
        """Read a table's rows for the most recently applied list of each store in this run."""
        schema = self._outputs.schema(name)
        stores_by_version = group_stores_by_value(
            (store, self._marks[store]["version"]) for store in self.applied_before
        )
        dfs = (
            filter_stores_and_day(
                self._outputs.parts(name, [f"version={version}"], schema),
                stores_by_version[version],
            )
            for version in stores_by_version
        )
        return reduce(DataFrame.union, dfs, self._outputs.parts(name, [], schema))

    @property
    def _marks(self) -> Mapping[str, dict]:
        return self.catalog.marks.get(self._outputs.job, {})
