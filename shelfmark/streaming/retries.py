"""Maintain a retry queue of the offers whose latest feed request did not succeed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import feed_state
from shelfmark.operators.feed_calls import match_responses
from shelfmark.schemas import OFFER_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming.micro_batches import KeyedTable, drain
from shelfmark.workspace import materialize

ENTRY_SCHEMA = """call_id bigint, batch_id int, store string, endpoint string, called_at timestamp, feed_id string,
    outcome string"""
QUEUE_SCHEMA = """store string, feed_id string, endpoint string, outcome string, last_call_id bigint,
    failures bigint, failing_since timestamp"""


def get_retry_queue_table(outputs: Outputs) -> KeyedTable:
    """Return the retry queue table. Call ``current`` on it to read the queue."""
    return KeyedTable(outputs, "retry_queue", QUEUE_SCHEMA, OFFER_KEY)


def stream_retry_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_step: int | None = None,
) -> DataFrame:
    """Update ``retry_queue`` from archived feed calls, which may arrive out of order, and return it.

    A late-arriving success can fall between two failures, so counts alone are not sufficient as state.
    ``recent_entries`` keeps each offer's entries since its last success, which also allows repeated calls to be
    deduplicated. In both tables, a micro-batch writes only the offers that its calls reference.
    """
    outputs = Outputs(spark, out_dir)
    state = KeyedTable(outputs, "recent_entries", ENTRY_SCHEMA, OFFER_KEY)
    queue = get_retry_queue_table(outputs)

    def update_queue(calls_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(
            match_responses(calls_df).drop("message", "price", "availability")
        )
        recent_df = state.put(
            feed_state.get_entries_since_last_success(
                entries_df.unionByName(state.before(batch_id, entries_df))
            ),
            batch_id,
        )
        queue.put(
            feed_state.find_failing_offers(recent_df),
            batch_id,
            touched=queue.before(batch_id, recent_df),
        )

    drain(
        Inputs(spark, data_dir).stream("feed_calls", files_per_step),
        outputs,
        "retry_queue",
        update_queue,
    )
    return queue.current()
