"""Jobs that process files produced by other programs: update lists and logs of interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from shelfmark.functions.errors import DONE, PROCESSING
from shelfmark.operators import run_logs
from shelfmark.operators.catalog import merge_variants
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.paging import PAGE_SIZE, STORE_PAGE_KEY
from shelfmark.operators.repricing import applied, find_revised_states
from shelfmark.operators.stores import filter_stores_and_day, group_stores_by_value
from shelfmark.operators.work_order import reconcile_update_lines
from shelfmark.plans.consumed_lists import ConsumedLists, Receipt
from shelfmark.plans.day_work import DailyUpdateBatch, read_stored_changes
from shelfmark.plans.publishing import publish_ranges, get_remaining_page_ranges
from shelfmark.plans.repricing import apply_remaining_updates
from shelfmark.plans.snapshots import load_shared_catalog
from shelfmark.schemas import PRODUCT_KEY, RUN_KEY, STORE_TIER_KEY
from shelfmark.sources import hand_offs
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import RangePartitionedTable
from shelfmark.workspace import run_concurrently, materialize, scratch_scope

logger = logging.getLogger(__name__)


def apply_update_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    day: date,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    revise: bool = True,
) -> DataFrame:
    """Reprice the catalog from the day's update lists in ``files_dir`` and return the outcome of each distinct line.

    ``hand_offs.find_update_files`` selects the files; a stored ``plan`` is a valid input directory. Files for stores
    outside ``stores`` are not opened. To resume an interrupted run, call again with the same ``out_dir``.

    If a file arrives late or is corrected, the store's entire list is reapplied as a new revision, against the catalog
    snapshot used by the first revision. The output and catalog then match a single run on the final files, except that
    a variant modified by another job in the meantime keeps that change. Stores with no remaining files are unchanged.

    The ``update_files`` subdirectory holds ``consumed_files``, the ``changes`` of every revision, ``price_log``,
    ``unreadable_lines`` with their raw text, and ``superseded_variants`` with the state that was not applied.

    Raises:
        FileNotFoundError: there is no update list for the day.
        ChangedListError: a list has changed and ``revise`` is false. The error names the affected files.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "update_files")
    store_by_path = hand_offs.find_update_files(spark, files_dir, day)
    if not (
        store_by_path := {
            path: store
            for path, store in store_by_path.items()
            if stores is None or store in stores
        }
    ):
        raise FileNotFoundError(f"{files_dir} has no update list for {day}.")
    lines = materialize(
        hand_offs.clear_raw_for_valid_records(
            filter_stores_and_day(
                hand_offs.read_update_files(spark, list(store_by_path)), stores
            )
        )
    )
    catalog = load_shared_catalog(inputs, outputs)
    consumed_lists = ConsumedLists(outputs, day)
    # Snapshot the source catalog so later revisions start from the same state even if the export changes.
    run_concurrently(
        spark,
        catalog.store_origin,
        lambda: outputs.write(
            "unreadable_lines", hand_offs.filter_malformed_records(lines)
        ),
    )
    receipts = consumed_lists.take_up(
        lines.where("fault IS NULL"), store_by_path.values(), catalog.version, revise
    )

    updates = hand_offs.filter_valid_records(lines)
    initial_catalog = _read_initial_catalog(catalog, receipts)
    revisions = {store: receipt.revision for store, receipt in receipts.items()}
    run_dates = dict.fromkeys(receipts, day)
    batch = DailyUpdateBatch(
        inputs,
        outputs,
        run_dates,
        filter_stores_and_day(updates, run_dates),
        revisions=revisions,
        start=initial_catalog,
    )
    unapplied_stores = {
        store for store, receipt in receipts.items() if not receipt.applied
    }
    with scratch_scope():
        batch.store_changes()
        if uncommitted_stores := unapplied_stores - batch.settled:
            _apply_latest_revisions(batch, uncommitted_stores, day, initial_catalog)
    batch.finish()
    consumed_lists.mark_applied(unapplied_stores)
    return reconcile_update_lines(updates, batch.changes())


def _read_initial_catalog(
    catalog: RangePartitionedTable, receipts: Mapping[str, Receipt]
) -> DataFrame:
    """Read each store's products at the catalog version used by the first revision of its list."""
    stores_by_version = group_stores_by_value(
        (store, receipt.catalog_version) for store, receipt in receipts.items()
    )
    return reduce(
        DataFrame.union,
        (
            catalog.at(version).read(stores)
            for version, stores in stores_by_version.items()
        ),
    )


def _apply_latest_revisions(
    batch: DailyUpdateBatch,
    stores: Collection[str],
    day: date,
    initial_catalog: DataFrame,
) -> None:
    """Apply each store's latest revision to the catalog, replacing the effects of earlier revisions."""
    changes = applied(
        filter_stores_and_day(read_stored_changes(batch.outputs), stores, day)
    )
    current_catalog = batch.catalog.around(changes.select(*PRODUCT_KEY))
    revised_states = materialize(
        find_revised_states(changes, batch.is_own, initial_catalog, current_catalog)
    )
    edits, superseded_variants = (
        revised_states.where(col("superseded") == flag).drop("superseded")
        for flag in (False, True)
    )
    batch.catalog.rewrite(
        edits.select(*PRODUCT_KEY),
        lambda products: merge_variants(products, edits, set_nulls=True),
        lambda: batch.outputs.write(
            "superseded_variants", batch.dated(superseded_variants)
        ),
        marks=batch.marks(stores),
    )
    if not superseded_variants.isEmpty():
        logger.warning(
            "Some variants keep a newer change; see %s",
            batch.outputs.path("superseded_variants"),
        )


def resume_from_log_files(
    spark: SparkSession,
    data_dir: str,
    page_logs_dir: str,
    price_logs_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Resume each store's interrupted publishing and repricing runs from its latest log file of each kind.

    Returns one row per file with its restart point and, for the latest files, ``resumed_rows``. The outputs of
    ``resume_publishing`` and ``resume_repricing`` are written to the ``log_files`` subdirectory. The resumed files are
    copied, with 'Done' records appended, to a new version of ``page_log_files`` and ``price_log_files`` there; resuming
    from those copies is a no-op.

    Malformed records are counted and copied, and quarantined with their raw text in ``unreadable_page_records`` or
    ``unreadable_price_records``. The run resumes from the valid records. If a file has malformed records and no valid
    progress record, it is rejected rather than treated as a fresh start: its restart point and ``resumed_rows`` are
    null.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "log_files")

    def resume_pages() -> DataFrame:
        logs = _LogFiles(outputs, page_logs_dir, "page", tells_progress=lit(True))
        page_ranges = get_remaining_page_ranges(logs.latest_records, logs.latest).drop(
            "run_id", "run_date"
        )
        page_ranges = broadcast_summary(page_ranges.join(logs.latest, "store"))
        pages, published = publish_ranges(inputs, outputs, page_ranges, page_size)
        logs.copy_latest(pages.withColumn("note", lit(DONE)), STORE_PAGE_KEY)
        restart_points = run_logs.find_page_restart_points(logs.records).select(
            *RUN_KEY, "next_page"
        )
        return logs.report(restart_points, 1, published)

    def resume_prices() -> DataFrame:
        logs = _LogFiles(
            outputs,
            price_logs_dir,
            "price",
            tells_progress=col("note").isin(DONE, PROCESSING),
        )
        restart_points = run_logs.find_repricing_restart_points(logs.records).select(
            *RUN_KEY, "next_tier", "next_index"
        )
        updates = inputs.table("pending_updates").join(
            logs.latest, "store", "left_semi"
        )
        tiers, changes = apply_remaining_updates(
            inputs, outputs, updates, logs.latest.join(restart_points, RUN_KEY, "left")
        )
        logs.copy_latest(tiers, STORE_TIER_KEY)
        return logs.report(restart_points, 0, changes)

    page_report, price_report = run_concurrently(spark, resume_pages, resume_prices)
    return page_report.unionByName(price_report, allowMissingColumns=True).select(
        "log_kind",
        "store",
        "run_date",
        "record_count",
        "next_page",
        "next_tier",
        "next_index",
        "resumed_rows",
    )


class _LogFiles:
    """The log files of one ``kind`` in a directory, exposing the valid ``records`` and each store's ``latest`` file.

    A file is rejected if it has a malformed record and no valid record matching ``tells_progress``. A store whose
    latest file is rejected is excluded from ``latest``.
    """

    def __init__(
        self, outputs: Outputs, folder: str, kind: str, tells_progress: Column
    ):
        spark = outputs.spark
        self._outputs = outputs
        self._kind = kind
        self._table = f"{kind}_log"
        self._all = materialize(
            hand_offs.clear_raw_for_valid_records(
                hand_offs.read_store_logs(spark, folder, self._table)
            )
        )
        if not outputs.write(
            f"unreadable_{kind}_records", hand_offs.filter_malformed_records(self._all)
        ).isEmpty():
            logger.warning(
                "Some log records are unreadable; see %s",
                outputs.path(f"unreadable_{kind}_records"),
            )
        is_rejected = (count("fault") > 0) & (
            count_if(isnull("fault") & tells_progress) == 0
        )
        file_stats = self._all.groupBy(*RUN_KEY).agg(
            count("*").alias("record_count"), is_rejected.alias("refused")
        )
        files = hand_offs.list_store_logs(spark, folder).join(
            file_stats, RUN_KEY, "left"
        )
        self._files = broadcast_summary(
            files.fillna({"record_count": 0, "refused": False})
        )

        self.records = hand_offs.filter_valid_records(self._all)
        latest_runs = run_logs.get_latest_runs(self._files).where("NOT refused")
        self.latest = broadcast_summary(latest_runs.select(*RUN_KEY, "run_date"))
        self.latest_records = self.records.join(self.latest, RUN_KEY, "left_semi")

    def copy_latest(self, completed_df: DataFrame, sort_columns: Sequence[str]) -> None:
        """Copy the latest files to a new version, appending a record for each row of ``completed_df``."""
        last_seq = self._all.agg(F.max("seq")).first()[0] or 0
        new_records = run_logs.as_log_rows(
            completed_df, self.records.schema, sort_columns, last_seq
        )
        combined_records = self._all.join(
            self.latest, RUN_KEY, "left_semi"
        ).unionByName(new_records, allowMissingColumns=True)
        table_name = f"{self._table}_files"
        folder = self._outputs.version_path(
            table_name, self._outputs.next_version(table_name)
        )
        hand_offs.write_store_logs(combined_records, folder, self._table)

    def report(
        self, restart_points: DataFrame, default_start: int, resumed_df: DataFrame
    ) -> DataFrame:
        """Return one row per file with its record count, restart point (or ``default_start``) and resumed row count."""
        resumed_counts = self.latest.join(
            resumed_df.groupBy("store").count(), "store", "left"
        )
        files = self._files.withColumn("log_kind", lit(self._kind))
        for details in (
            restart_points,
            resumed_counts.selectExpr(*RUN_KEY, "coalesce(count, 0) AS resumed_rows"),
        ):
            files = files.join(details, RUN_KEY, "left")
        restart_columns = restart_points.drop(*RUN_KEY).columns
        return files.withColumns(
            {
                column: expr(f"if(refused, NULL, nvl({column}, {default_start}))")
                for column in restart_columns
            }
        )
