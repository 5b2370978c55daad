"""Incrementally update the daily price lists from crawl and inventory TSV files that can arrive in any order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.file_names import CRAWL, INVENTORY
from shelfmark.operators import intake, pricing
from shelfmark.operators.joins import broadcast_summary, find_skewed_keys
from shelfmark.operators.stores import matches_store_pairs
from shelfmark.schemas import MONEY_TYPE, STORE_DAY_KEY
from shelfmark.sources import hand_offs, tsv
from shelfmark.sources.inputs import Inputs, build_file_stream_reader
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.micro_batches import append_batch, drain
from shelfmark.workspace import run_concurrently, materialize, scratch_scope

PRICE_LIST_SCHEMA = f"""store string, run_date date, product_id bigint, variant_id bigint, basic_price {MONEY_TYPE},
    old_price {MONEY_TYPE}, quantity int, inventory_file string, crawl_file string"""


@dataclass(frozen=True)
class _FileSpec:
    """Ingestion settings for one file type.

    ``code`` names the column derived from the file's directory. ``table`` and ``columns`` define the target table.
    """

    name: str
    code: str
    fields: Sequence[tsv.Field]
    table: str
    columns: str

    def stored_rows(self, outputs: Outputs) -> DataFrame:
        common_schema = "store string, run_date date, isbn10 string, item_condition string, file_name string, batch bigint"
        return outputs.read(self.table, f"{common_schema}, {self.columns}")


_CRAWL_SPEC = _FileSpec(
    CRAWL, "store", hand_offs.CRAWL_FIELDS, "quotes", f"basic_price {MONEY_TYPE}"
)
_INVENTORY_SPEC = _FileSpec(
    INVENTORY,
    "site",
    hand_offs.INVENTORY_FIELDS,
    "inventory",
    f"product_id bigint, variant_id bigint, old_price {MONEY_TYPE}, quantity int",
)


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_step: int | None = None,
) -> DataFrame:
    """Ingest each file that has landed since the last run once, and return the price lists for all stores and days.

    The result matches ``prepare_prices`` over all files so far, plus the names of each row's two source files. Quotes
    are therefore retained indefinitely for late inventory, and a row without a cost is replaced when its quote arrives.
    ``hand_offs.with_landing_partitions`` derives each file's store and day. A file must not appear under its final name
    until it is fully written.

    The ``landed_files`` subdirectory holds ``price_list``, partitioned by store and day; a run overwrites only the
    partitions with new data. It also holds the accepted ``quotes`` and ``inventory``, their ``rejected_`` tables, and
    the list of ingested ``files``. A file whose header has ``missing_columns`` is recorded in that list and skipped.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "landed_files")

    def ingest(kind: _FileSpec, check: Callable[[DataFrame], DataFrame]) -> None:
        text_df = build_file_stream_reader(spark, files_per_step).text(
            landing_dir,
            pathGlobFilter=hand_offs.build_landed_file_glob(kind.name),
            recursiveFileLookup=True,
        )
        drain(
            tsv.with_source_file(text_df),
            outputs,
            kind.table,
            partial(_process_micro_batch, kind, check, outputs),
        )

    check_inventory = partial(intake.check_inventory, profiles=inputs.profiles)
    run_concurrently(
        spark,
        lambda: ingest(_CRAWL_SPEC, intake.check_quotes),
        lambda: ingest(_INVENTORY_SPEC, check_inventory),
    )
    with scratch_scope():
        _refresh_price_lists(outputs)
    return outputs.read("price_list", PRICE_LIST_SCHEMA)


def _process_micro_batch(
    kind: _FileSpec,
    check: Callable[[DataFrame], DataFrame],
    outputs: Outputs,
    lines: DataFrame,
    batch: int,
) -> None:
    """Parse a micro-batch using each file's header, then write the accepted rows, rejected rows and file metadata."""
    files_df = broadcast_summary(tsv.profile_files(lines))
    files_df = files_df.withColumn("missing_columns", tsv.missing_columns(kind.fields))
    valid_files_df = files_df.where("size(missing_columns) = 0")
    parsed_df = tsv.parse_by_header(
        tsv.reread_multiline_files(lines, valid_files_df), valid_files_df, kind.fields
    )
    checked_df = check(
        hand_offs.with_landing_partitions(parsed_df, kind.name).withColumnRenamed(
            "code", kind.code
        )
    )
    checked_df = materialize(
        intake.clear_accepted_raw_values(
            checked_df.withColumn("file_name", col("raw.file_name"))
        )
    )
    file_metadata_df = files_df.select(
        "file_path", "line_count", "missing_columns"
    ).coalesce(1)
    accepted_df = intake.accepted(checked_df).hint("rebalance", *STORE_DAY_KEY)
    run_concurrently(
        outputs.spark,
        lambda: append_batch(outputs, kind.table, accepted_df, batch, STORE_DAY_KEY),
        lambda: append_batch(
            outputs,
            f"rejected_{kind.table}",
            intake.filter_rejected_lines(checked_df),
            batch,
        ),
        lambda: append_batch(
            outputs, f"files/kind={kind.table}", file_metadata_df, batch
        ),
    )


def _refresh_price_lists(outputs: Outputs) -> None:
    """Recompute the price list partitions (store and day) that have received rows since the last refresh."""
    last_batch_ids = outputs.state("covered_batches")
    stale_partitions = set()
    tables = {
        spec.table: spec.stored_rows(outputs) for spec in (_CRAWL_SPEC, _INVENTORY_SPEC)
    }
    for name, df in tables.items():
        updates = (
            df.where(col("batch") > last_batch_ids.get(name, -1))
            .groupBy(*STORE_DAY_KEY)
            .max("batch")
            .collect()
        )
        stale_partitions.update((store, day) for store, day, _ in updates)
        last_batch_ids[name] = max(
            (batch_id for *_, batch_id in updates), default=last_batch_ids.get(name, -1)
        )
    if not stale_partitions:
        return
    quotes_df, inventory_df = (
        df.where(matches_store_pairs(stale_partitions, "run_date")).drop("batch")
        for df in tables.values()
    )
    prices_df = pricing.join_costs(
        inventory_df.withColumnRenamed("file_name", "inventory_file"),
        quotes_df.withColumnRenamed("file_name", "crawl_file"),
        find_skewed_keys(quotes_df, pricing.QUOTE_KEY),
    )
    price_list_df = prices_df.select(
        *pricing.PRICE_COLUMNS, "inventory_file", "crawl_file"
    ).hint("rebalance", *STORE_DAY_KEY)
    outputs.replace("price_list", price_list_df, STORE_DAY_KEY)
    outputs.seal("covered_batches", last_batch_ids)
