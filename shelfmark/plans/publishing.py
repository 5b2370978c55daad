"""Jobs that publish full catalogs to the feed, page by page."""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, least, lit

from shelfmark.functions.errors import DONE, is_success_note
from shelfmark.operators import offers, paging, run_logs
from shelfmark.operators.documents import RenderedTaxes
from shelfmark.operators.joins import broadcast_summary
from shelfmark.operators.paging import PAGE_SIZE, STORE_PAGE_KEY
from shelfmark.operators.requests import (
    INSERT_REQUEST_SCHEMA,
    select_offer_entries,
    batch_entries,
    explode_request_offers,
)
from shelfmark.operators.stores import filter_stores_and_day
from shelfmark.plans.snapshots import save_products, load_shared_catalog
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.ranged_table import RangePartitionedTable
from shelfmark.sources.run_log import RunLog
from shelfmark.workspace import run_concurrently, materialize, materialize_by_step

logger = logging.getLogger(__name__)

# By default, a publication is written in at most MAX_STEPS steps, each large enough to justify its own Spark job.
MAX_STEPS = 16
MIN_STEP_PAGES = 32

# Approximate number of pages per task when joining offers to their page numbers.
JOINED_PAGES_PER_TASK = 256

# Log note prefix for write failures. These are not caused by a specific page, so they never make a restart skip one.
WRITE_FAILED_PREFIX = "Write failed: "


class Publication:
    """A paginated catalog for the stores in ``profiles``, with its products screened for offer eligibility.

    If ``ranges`` provides each store's ``first_page`` and ``last_page``, only products on those pages are migrated.
    """

    def __init__(
        self,
        inputs: Inputs,
        catalog: DataFrame,
        profiles: DataFrame,
        page_size: int = PAGE_SIZE,
        ranges: DataFrame | None = None,
    ):
        store_filter = col("store").isin(
            [profile.store for profile in profiles.select("store").collect()]
        )

        def screen_catalog(condition: Column) -> DataFrame:
            return offers.screen_products(
                catalog, inputs.table("product_metafields"), profiles, condition
            )

        def paginate_catalog() -> tuple[DataFrame, DataFrame]:
            pages = paging.paginate_products(
                catalog.where(store_filter), profiles, page_size
            )
            return pages, paging.compute_store_sizes(pages, profiles, page_size)

        screened, (self._pages, self._sizes), self._taxes = run_concurrently(
            inputs.spark,
            lambda: screen_catalog(store_filter) if ranges is None else None,
            paginate_catalog,
            lambda: RenderedTaxes.of(inputs.table("tax_rates")),
        )
        self._page_counts = [row.page_count for row in self._sizes.collect()]
        self.layout = paging.summarize_pages(self._pages, self._sizes)
        page_filter = lit(True)
        if ranges is not None:
            self.layout = paging.filter_page_ranges(self.layout, ranges)
            page_filter = _build_product_id_filter(self.layout)
            screened = screen_catalog(page_filter)
        self.screened = screened.where(page_filter)

    def requests(
        self, entries: DataFrame | None = None, page_count: int | None = None
    ) -> DataFrame:
        """Build insert requests for ``entries`` spanning ``page_count`` pages, or for all pages by default.

        ``entries`` is the output of ``select_offer_entries`` with an added ``page`` column.
        """
        entries = (
            self._entries(self.screened, self._pages) if entries is None else entries
        )
        return batch_entries(entries, self._taxes, page_count or sum(self._page_counts))

    def publish(
        self,
        pending_pages: DataFrame,
        add_progress: Callable[[DataFrame], DataFrame],
        catalog: RangePartitionedTable,
        outputs: Outputs,
        stores: Sequence[str] | None = None,
        pages_per_step: int | None = None,
    ) -> None:
        """Save migrations to ``catalog``, write rejected products for ``stores``, then publish ``pending_pages``.

        Pages are written in steps. Each step's requests are partitioned by store and by the ``pages_before`` column
        that ``add_progress`` adds to the store's first ``page`` in the step. That value must only advance once the
        written pages are logged. If a run fails before logging, the retry then overwrites the same partition, so no
        offer is duplicated.
        """
        if pending_pages.isEmpty():
            logger.warning(
                "The publication in %s has no page left to do.", outputs.root
            )
            return
        max_page_count = max(self._page_counts)
        step_size = pages_per_step or max(
            MIN_STEP_PAGES, math.ceil(max_page_count / MAX_STEPS)
        )
        step_col = expr(f"(page - 1) div {step_size}")

        def save_migrations() -> None:
            migrated = self.screened.where("migrated")
            save_products(
                catalog,
                migrated,
                lambda: outputs.write(
                    "migrated_products",
                    migrated.selectExpr("store", "id AS product_id"),
                ),
                lambda: outputs.write(
                    "rejected_products",
                    filter_stores_and_day(
                        offers.rejected_products(self.screened), stores
                    ),
                ),
            )

        entries = self._entries(
            filter_stores_and_day(self.screened, stores),
            self._pages.join(pending_pages, STORE_PAGE_KEY, "left_semi"),
        )
        _, entries_by_step = run_concurrently(
            outputs.spark,
            save_migrations,
            lambda: (
                {0: entries}
                if max_page_count <= step_size
                else materialize_by_step(entries, step_col)
            ),
        )
        for step_no in range(math.ceil(max_page_count / step_size)):
            page_count = sum(
                min(step_size, max(0, count - step_no * step_size))
                for count in self._page_counts
            )
            build_requests = partial(
                self.requests,
                entries_by_step.get(step_no, entries.limit(0)),
                page_count,
            )
            self._publish_step(
                pending_pages.where(step_col == step_no),
                build_requests,
                add_progress,
                outputs,
            )

    def _entries(self, products: DataFrame, pages: DataFrame) -> DataFrame:
        """Return the offer entries for the screened products on ``pages``.

        Entries are built before the join to avoid shuffling nested product rows.
        """
        entries, pages = (
            paging.repartition_pages(
                df, ["product_id"], sum(self._page_counts), JOINED_PAGES_PER_TASK
            )
            for df in (
                select_offer_entries(offers.build_offers(products)),
                pages.selectExpr("id AS product_id", "page"),
            )
        )
        return entries.join(pages, "product_id")

    def _publish_step(
        self,
        pages: DataFrame,
        build_requests: Callable[[], DataFrame],
        add_progress: Callable[[DataFrame], DataFrame],
        outputs: Outputs,
    ) -> None:
        """Write one step's requests and log its pages. A failure is logged against each store's first page."""
        first_pages = broadcast_summary(
            add_progress(pages.groupBy("store").agg(F.min("page").alias("page")))
        )
        if first_pages.isEmpty():
            return

        def append_to_log(df: DataFrame, note: str) -> None:
            RunLog(outputs, "page_log").append(
                df.withColumn("note", lit(note)), STORE_PAGE_KEY
            )

        partitions = first_pages.drop("page")
        try:
            outputs.replace(
                "insert_requests",
                build_requests().join(partitions, "store"),
                partitions.columns,
            )
        except Exception as error:
            append_to_log(
                pages.join(first_pages, STORE_PAGE_KEY, "left_semi"),
                f"{WRITE_FAILED_PREFIX}{error}",
            )
            raise
        append_to_log(pages, DONE)


def catalog_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the publication page layout for each store that has a profile."""
    inputs = Inputs(spark, data_dir)
    pages = paging.paginate_products(
        inputs.table("catalog_products"), inputs.profiles, page_size
    )
    return paging.summarize_pages(
        pages, paging.compute_store_sizes(pages, inputs.profiles, page_size)
    )


def insert_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch a full publication into insert requests, without a run log. Writes ``insert_batches`` by store."""
    inputs = Inputs(spark, data_dir)
    requests = Publication(
        inputs, inputs.table("catalog_products"), inputs.profiles
    ).requests()
    return Outputs(spark, out_dir).write(
        "insert_batches", requests.drop("offers"), ["store"]
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
    start_page: int = 1,
    end_page: int | None = None,
    pages_per_step: int | None = None,
    page_size: int = PAGE_SIZE,
    publication: str = "publication",
) -> DataFrame:
    """Publish the stores' catalogs from ``start_page`` through ``end_page`` and return their offers.

    Offers are built from the shared catalog, and product migrations are saved to it first. Writes ``insert_requests``
    (partitioned by store), ``migrated_products``, ``rejected_products`` and ``page_log`` to the subdirectory named
    by ``publication``.

    Rerunning with the same name skips pages already logged as done; use a new name to publish from scratch. A failure
    loses at most one step of ``pages_per_step`` pages, by default ``1 / MAX_STEPS`` of the largest catalog.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, publication)
    catalog = load_shared_catalog(inputs, outputs)
    profiles = filter_stores_and_day(inputs.profiles, stores)
    last_page = lit(end_page).cast("int")
    ranges = profiles.select(
        "store", lit(start_page).alias("first_page"), last_page.alias("last_page")
    )
    ranges = ranges if start_page > 1 or end_page is not None else None
    paged_catalog = Publication(
        inputs, catalog.read(stores), profiles, page_size, ranges
    )
    pending_pages = paged_catalog.layout.join(
        _read_completed_pages(outputs), STORE_PAGE_KEY, "left_anti"
    )
    pending_pages = materialize(
        pending_pages.withColumns(
            {"end_page": least("page_count", last_page), "run_id": lit(1)}
        )
    )

    def with_committed_page_count(first_pages: DataFrame) -> DataFrame:
        committed_pages = _read_completed_pages(outputs).join(
            _read_insert_requests(outputs), STORE_PAGE_KEY, "left_semi"
        )
        counts = committed_pages.groupBy("store").agg(
            F.count("*").alias("pages_before")
        )
        return first_pages.join(counts, "store", "left").fillna(0, ["pages_before"])

    paged_catalog.publish(
        pending_pages,
        with_committed_page_count,
        catalog,
        outputs,
        stores,
        pages_per_step,
    )
    in_range = col("page").between(start_page, coalesce(last_page, "page"))
    return (
        filter_stores_and_day(read_published_offers(outputs), stores)
        .where(in_range)
        .drop("product_id")
    )


def read_published_offers(outputs: Outputs) -> DataFrame:
    """Read the offers from a publication's stored insert requests."""
    return explode_request_offers(_read_insert_requests(outputs))


def migrated_products(outputs: Outputs) -> DataFrame:
    """Return the ``store`` and ``product_id`` of each product migrated by a publication."""
    return outputs.history(
        "migrated_products", "store string, product_id bigint"
    ).distinct()


def resume_publishing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Resume each store's latest logged publication and return the offers on its remaining pages.

    The original run's end page still applies. The first call copies the input log to ``page_log`` and appends to
    that copy, so a rerun publishes nothing. The other output tables match those of ``publish_catalog`` and are
    written to the ``resumed_publication`` subdirectory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "resumed_publication")
    ranges = get_remaining_page_ranges(
        RunLog(outputs, "page_log").continuing(inputs.table("page_log")),
        inputs.profiles,
    )
    _, published_offers = publish_ranges(inputs, outputs, ranges, page_size)
    return published_offers.selectExpr(
        "store",
        "feed_id",
        "page",
        "request_no",
        "batch_id",
        "price",
        "availability",
        "link",
    )


def get_remaining_page_ranges(page_log: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's latest run and its remaining page range: ``first_page`` and a nullable ``last_page``."""
    attempts = page_log.where(
        isnull("note") | ~col("note").startswith(WRITE_FAILED_PREFIX)
    )
    restart_points = stores.select("store").join(
        run_logs.find_page_restart_points(run_logs.get_latest_runs(attempts)),
        "store",
        "left",
    )
    range_exprs = (
        "coalesce(next_page, 1) AS first_page",
        "if(end_page < page_count, end_page, NULL) AS last_page",
    )
    return broadcast_summary(
        restart_points.selectExpr("store", "run_id", "run_date", *range_exprs)
    )


def publish_ranges(
    inputs: Inputs, outputs: Outputs, ranges: DataFrame, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Publish the ranges from ``get_remaining_page_ranges`` and return their pages and offers."""
    catalog = load_shared_catalog(inputs, outputs)
    profiles = inputs.profiles.join(ranges, "store", "left_semi")
    publication = Publication(
        inputs, catalog.read(), broadcast_summary(profiles), page_size, ranges
    )
    pending_pages = materialize(
        publication.layout.withColumn("end_page", least("page_count", "last_page"))
    )
    publication.publish(
        pending_pages,
        lambda first_pages: first_pages.selectExpr("*", "page - 1 AS pages_before"),
        catalog,
        outputs,
    )
    return pending_pages, explode_request_offers(
        _read_insert_requests(outputs).join(pending_pages, STORE_PAGE_KEY, "left_semi")
    )


def _build_product_id_filter(layout: DataFrame) -> Column:
    """Build an id-range predicate for each store's consecutive pages that lets a scan skip files."""
    id_ranges = (
        layout.groupBy("store")
        .agg(F.min("first_id"), F.max("last_id"))
        .dropna()
        .collect()
    )
    conditions = (
        (col("store") == store) & col("id").between(min_id, max_id)
        for store, min_id, max_id in id_ranges
    )
    return reduce(operator.or_, conditions, lit(False))


def _read_completed_pages(outputs: Outputs) -> DataFrame:
    return RunLog(outputs, "page_log").read().where(is_success_note(col("note")))


def _read_insert_requests(outputs: Outputs) -> DataFrame:
    return outputs.read(
        "insert_requests", f"{INSERT_REQUEST_SCHEMA}, pages_before bigint"
    )
