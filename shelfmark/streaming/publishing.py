"""Publish a catalog incrementally as its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import offers
from shelfmark.plans.publishing import Publication
from shelfmark.schemas import MONEY_TYPE
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.micro_batches import append_batch, drain
from shelfmark.workspace import run_concurrently

OUTCOME_SCHEMA = f"""store string, product_id bigint, outcome string, offer_count int, feed_ids array<string>,
    low_price {MONEY_TYPE}"""


def publish_stream(products: DataFrame, inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Publish a stream of catalog products and return the outcome of every product processed so far.

    Appends to ``insert_requests`` (partitioned by store), ``migrated_products``, ``rejected_products`` and
    ``outcomes``.
    """
    profiles = inputs.profiles

    def publish_batch(catalog_df: DataFrame, batch_id: int) -> None:
        publication = Publication(inputs, catalog_df, profiles)
        screened_df = publication.screened
        migrated_df = screened_df.where("migrated").select(*catalog_df.columns)
        run_concurrently(
            inputs.spark,
            lambda: append_batch(
                outputs, "insert_requests", publication.requests(), batch_id, ["store"]
            ),
            lambda: append_batch(outputs, "migrated_products", migrated_df, batch_id),
            lambda: append_batch(
                outputs,
                "rejected_products",
                offers.rejected_products(screened_df),
                batch_id,
            ),
            lambda: append_batch(
                outputs, "outcomes", offers.summarize_products(screened_df), batch_id
            ),
        )

    drain(products, outputs, "publish", publish_batch)
    return outputs.read("outcomes", OUTCOME_SCHEMA)


def publish_arriving_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_step: int | None = None,
) -> DataFrame:
    """Publish the catalog files that have arrived since the last run.

    The output tables of ``publish_stream`` are written to the ``stream_publish`` subdirectory.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "stream_publish")
    return publish_stream(
        inputs.stream("catalog_products", files_per_step), inputs, outputs
    )
