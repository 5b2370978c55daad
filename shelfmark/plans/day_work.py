"""Process daily update lists, checkpointing each tier's progress in ``price_log``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, lit

from shelfmark.functions.errors import DONE, PROCESSING
from shelfmark.functions.tiers import TIERS
from shelfmark.operators import repricing, run_logs, work_order
from shelfmark.operators.catalog_edits import listed_products
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.stores import (
    matches_store_pairs,
    lookup_by_store,
    filter_stores_and_day,
)
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import MONEY_TYPE, PRODUCT_KEY, STORE_DAY_KEY, STORE_TIER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.run_log import RunLog
from shelfmark.workspace import run_concurrently, materialize

STORE_DAY_TIER_KEY = [*STORE_DAY_KEY, "tier"]

_CHANGE_SCHEMA = f"{repricing.CHANGE_SCHEMA}, sort_value {MONEY_TYPE}, quantity int, run_date date, run_id bigint"


def read_stored_changes(outputs: Outputs) -> DataFrame:
    """Read the ``changes`` table for all days and runs."""
    return outputs.read("changes", _CHANGE_SCHEMA)


class DailyUpdateBatch:
    """A batch of ``updates`` for each store's run date in ``days``, up to and including ``last_tier``.

    Updates are applied to ``start`` if given, otherwise to the shared ``catalog``. Each revision of a list (see
    ``revisions``) is a separate run. Set ``ordered`` if the updates come from ``order_work``, to skip sorting them.

    A tier is logged as 'Processing' once its ``changes`` are written, and as 'Done' once all downstream outputs are.
    The catalog is committed last, so a store is ``settled`` if the catalog has the commit marker for its run. ``due``
    lists the pending (store, tier) pairs, which are neither done nor settled, and ``finishing`` lists the stores whose
    day is complete once those are processed.
    """

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        days: Mapping[str, date],
        updates: DataFrame,
        last_tier: int = TIERS[-1],
        *,
        revisions: Mapping[str, int] | None = None,
        start: DataFrame | None = None,
        ordered: bool = False,
    ):
        self.inputs = inputs
        self.outputs = outputs
        self.days = days
        self._updates = updates
        self._start = start
        self._ordered = ordered
        self.catalog = load_shared_catalog(inputs, outputs)
        self._log = RunLog(outputs, "price_log")
        self._run_ids = {
            store: int(f"{day:%Y%m%d}{(revisions or {}).get(store, 0):04}")
            for store, day in days.items()
        }
        self.is_own = matches_store_pairs(self._run_ids.items(), "run_id")
        self.settled = {
            store
            for store, _ in self._run_ids.items()
            & self.catalog.marks.get(outputs.job, {}).items()
        }

        log_entries = (
            self._log.read().where(self.is_own).select(*STORE_TIER_KEY, "note")
        )
        tiers = log_entries.union(
            work_order.get_valid_updates(updates).selectExpr(*STORE_TIER_KEY, "NULL")
        ).groupBy(*STORE_TIER_KEY)
        unfinished = [
            row
            for row in tiers.agg(collect_set("note").alias("notes")).collect()
            if DONE not in row.notes
        ]
        unfinished = [
            row for row in unfinished if row.notes or row.store not in self.settled
        ]
        self._open = [
            (store, tier) for store, tier, _ in unfinished if tier <= last_tier
        ]
        self._unstored = [
            (store, tier)
            for store, tier, notes in unfinished
            if tier <= last_tier and not notes
        ]
        self.due = [
            (store, tier) for store, tier in self._open if store not in self.settled
        ]
        self.due_stores = sorted({store for store, _ in self.due})
        self.finishing = sorted(
            {*self.due_stores}
            - {store for store, tier, _ in unfinished if tier > last_tier}
        )

    @cached_property
    def nearby(self) -> DataFrame:
        """The pre-update products in the range partitions touched by the pending stores' updates.

        They are not materialized, so steps that need only a few variant fields benefit from column pruning.
        """
        return filter_stores_and_day(
            self.catalog.around(self._named) if self._start is None else self._start,
            self.due_stores,
        )

    @cached_property
    def products(self) -> DataFrame:
        """The ``nearby`` products referenced by the updates, materialized for steps that read full rows repeatedly."""
        return materialize(listed_products(self.nearby, self._named))

    def store_changes(self, restock_unchanged: bool = False) -> None:
        """Compute and write ``changes`` for the pending tiers that have none, and log those tiers as 'Processing'."""
        if not self._unstored:
            return
        # Replay all of a store's tiers, since later tiers depend on earlier ones.
        updates = filter_stores_and_day(
            self._updates, [store for store, _ in self._unstored]
        )
        ordered_updates, products = run_concurrently(
            self.inputs.spark,
            lambda: updates if self._ordered else work_order.order_work(updates),
            lambda: self.nearby,
        )
        changes = repricing.apply_updates(
            ordered_updates,
            products,
            self.inputs.profiles,
            restock_unchanged=restock_unchanged,
            keep=["sort_value", "quantity"],
        )
        is_new = matches_store_pairs(self._unstored, "tier")
        partition_columns = [*STORE_DAY_KEY, "run_id", "tier"]
        tier_sizes = run_logs.build_tier_checkpoints(
            ordered_updates.where(is_new), [], count_distinct("product_id")
        )
        checkpoints, _ = run_concurrently(
            self.inputs.spark,
            lambda: broadcast_summary(tier_sizes),
            lambda: self.outputs.replace(
                "changes", self._of_run(changes.where(is_new)), partition_columns
            ),
        )
        self._append_to_log(
            self._of_run(checkpoints).withColumn("done_count", lit(0)), PROCESSING
        )

    def changes(self, stores: Iterable[str] | None = None) -> DataFrame:
        """Read the stored changes for this batch's runs, optionally filtered to ``stores``."""
        return filter_stores_and_day(
            read_stored_changes(self.outputs).where(self.is_own), stores
        ).drop("run_date", "run_id")

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add a ``run_date`` column holding the day of each row's store."""
        return rows.select(
            "store",
            lookup_by_store(self.days, "date").alias("run_date"),
            *rows.drop("store").columns,
        )

    def store_due_tiers(self, name: str, rows: DataFrame) -> None:
        """Overwrite the pending tiers' partitions in a table partitioned by store, day and tier."""
        self.outputs.replace(
            name,
            self.dated(rows.where(matches_store_pairs(self.due, "tier"))),
            STORE_DAY_TIER_KEY,
        )

    def marks(self, stores: Iterable[str]) -> dict[str, dict]:
        """Return the catalog commit markers that record the runs of ``stores`` as applied."""
        return {self.outputs.job: {store: self._run_ids[store] for store in stores}}

    def finish(self) -> None:
        """Log the tiers as 'Done'. A first run with no updates persists the input catalog as the shared catalog."""
        self.catalog.store_origin()
        if self._open:
            started_tiers = self._log.read().where(
                self.is_own & matches_store_pairs(self._open, "tier")
            )
            self._append_to_log(
                started_tiers.withColumn("done_count", col("tier_size")), DONE
            )

    @property
    def _named(self) -> DataFrame:
        return filter_stores_and_day(self._updates, self.due_stores).select(
            *PRODUCT_KEY
        )

    def _of_run(self, rows: DataFrame) -> DataFrame:
        return self.dated(rows).withColumn(
            "run_id", lookup_by_store(self._run_ids, "bigint")
        )

    def _append_to_log(self, checkpoints: DataFrame, note: str) -> None:
        self._log.append(
            checkpoints.withColumn("note", lit(note)), STORE_DAY_TIER_KEY, few=True
        )
