"""Tests that streaming results match the batch SQL, regardless of arrival order or restarts."""

import json
import os
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest

from shelfmark import plain_sql
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.streaming import crawl, micro_batches, publishing, retries, sessions
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    NOON,
    add_table_file,
    assert_same_rows,
    bag,
    make_batch_call,
    make_page_log_row,
    quote,
    run_sql,
    settings,
    write_tables,
)

STREAMING_JOBS = [
    (crawl, "stream_crawl_candidates", "crawl_quotes"),
    (crawl, "stream_crawl_health", "crawl_quotes"),
    (publishing, "publish_arriving_products", "catalog_products"),
    (retries, "stream_retry_queue", "feed_calls"),
    (sessions, "stream_run_sessions", "page_log"),
]


def drain_and_die(stream, outputs, name, handle, **options):
    """Run the stream, failing after a micro-batch writes its output but before it is committed."""

    def process_batch_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise OSError("machine lost")

    micro_batches.drain(stream, outputs, name, process_batch_then_fail, **options)


@pytest.mark.parametrize(
    ("module", "name", "table"),
    STREAMING_JOBS,
    ids=[name for _, name, _ in STREAMING_JOBS],
)
def test_late_files_and_batch_replay_cause_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, module, name, table
):
    tables = generate_edge_case_tables(seed=2)
    rows = Random(0).sample(tables[table], len(tables[table]))
    data_dir = write_tables(tmp_path / "data", **tables | {table: rows[0::3]})
    out_dir = str(tmp_path / "out")
    job = getattr(module, name)

    job(spark, data_dir, out_dir)
    os.utime(add_table_file(data_dir, table, rows[1::3]), (0, 0))
    add_table_file(data_dir, table, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="machine lost"):
        patch.setattr(module, "drain", drain_and_die)
        job(spark, data_dir, out_dir, files_per_step=1)

    expected = run_sql(plain_sql.statement(name), data_dir)
    assert_same_rows(job(spark, data_dir, out_dir, files_per_step=1), expected)
    assert_same_rows(job(spark, data_dir, out_dir), expected)


def test_keyed_state_does_not_need_batches_before_latest_full_snapshot(spark, out_dir):
    state = micro_batches.KeyedTable(
        Outputs(spark, out_dir), "state", "key int, value int", ["key"], full_every=2
    )
    for batch_id, values in enumerate(
        ["(1, 0), (2, 0), (2, 1)", "(2, 5)", "(3, 6)", "(1, 7), (1, 8)"]
    ):
        state.put(spark.sql(f"VALUES {values} AS rows(key, value)"), batch_id)
    assert bag(spark.read.parquet(f"{out_dir}/state/batch=2"), "key", "value") == {
        (1, 0): 1,
        (2, 5): 1,
        (3, 6): 1,
    }
    assert sorted(bag(state.current()).elements()) == [(1, 7), (1, 8), (2, 5), (3, 6)]
    assert list(bag(state.before(3, spark.sql("SELECT 1 AS key")))) == [(1, 0)]


def test_single_offer_batch_touches_only_that_offer_and_its_bucket(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(
        retries, "KeyedTable", partial(micro_batches.KeyedTable, bucket_rows=10)
    )
    data_dir = write_tables(
        tmp_path / "data",
        feed_calls=[make_batch_call(1, "delete", list(map(str, range(99))), None)],
    )
    assert retries.stream_retry_queue(spark, data_dir, out_dir).count() == 99
    add_table_file(
        data_dir, "feed_calls", [make_batch_call(2, "delete", ["7"], [{"batchId": 0}])]
    )
    queue = retries.stream_retry_queue(spark, data_dir, out_dir)
    assert set(bag(queue, "feed_id")) == {(str(i),) for i in range(99) if i != 7}
    for table in ("retry_queue", "recent_entries"):
        assert bag(spark.read.parquet(f"{out_dir}/{table}/batch=1"), "feed_id") == {
            ("7",): 1
        }

    buckets = dict(
        bag(
            spark.read.parquet(f"{out_dir}/retry_queue/batch=0"), "feed_id", "bucket"
        ).keys()
    )
    assert len(set(buckets.values())) > 8
    for file in Path(out_dir, "retry_queue", "batch=0").glob("*/*.parquet"):
        if file.parent.name != f"bucket={buckets['7']}":
            file.write_text("deliberately corrupted, since no other bucket may be read")
    lookup_keys = spark.sql("SELECT 'AA' AS store, '7' AS feed_id")
    assert bag(
        retries.get_retry_queue_table(Outputs(spark, out_dir)).before(1, lookup_keys),
        "failures",
    ) == {(1,): 1}


def test_crawl_health_writes_only_changed_hours_and_preserves_session_config(
    spark, tmp_path, out_dir, monkeypatch
):
    def drain_with_spy(stream, outputs, name, handle, **options):
        def record_config_and_process(batch_df, batch_id):
            shuffle_partitions.append(spark.conf.get("spark.sql.shuffle.partitions"))
            handle(batch_df, batch_id)

        micro_batches.drain(stream, outputs, name, record_config_and_process, **options)

    quotes = [
        quote("a", "5", crawl_time=NOON + timedelta(hours=hours)) for hours in range(5)
    ]
    shuffle_partitions = []
    data_dir = write_tables(tmp_path / "data", crawl_quotes=quotes)
    monkeypatch.setattr(crawl, "drain", drain_with_spy)
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        crawl.stream_crawl_health(spark, data_dir, out_dir)
        add_table_file(data_dir, "crawl_quotes", quotes[:1])
        assert bag(
            crawl.stream_crawl_health(spark, data_dir, out_dir), "line_count"
        ) == {(1,): 4, (2,): 1}
    assert bag(spark.read.parquet(f"{out_dir}/crawl_health/batch=1"), "hour_start") == {
        (NOON,): 1
    }
    assert shuffle_partitions == ["19", "19"]


def test_late_row_merges_two_sessions(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        page_log=[make_page_log_row(seq, 1, "Done") for seq in (0, 600, 901)],
    )
    assert sessions.stream_run_sessions(spark, data_dir, out_dir).count() == 3
    add_table_file(data_dir, "page_log", [make_page_log_row(300, 2, None)])
    merged = sessions.stream_run_sessions(spark, data_dir, out_dir)
    assert set(bag(merged, "attempts", "failures", "high_page")) == {
        (3, 1, 2),
        (1, 0, 1),
    }


def test_table_partitioned_by_store_and_day_can_be_streamed(
    spark, awkward_dir, tmp_path
):
    quotes = Inputs(spark, awkward_dir).table("crawl_quotes")
    quotes.write.partitionBy("store", "run_date").parquet(
        str(tmp_path / "crawl_quotes.parquet")
    )
    expected = run_sql(plain_sql.statement("stream_crawl_health"), awkward_dir)
    assert_same_rows(crawl.stream_crawl_health(spark, str(tmp_path)), expected)


def test_streamed_products_are_either_published_or_rejected(
    spark, awkward_dir, out_dir
):
    outcomes = publishing.publish_arriving_products(spark, awkward_dir, out_dir)
    requested_feed_ids = [
        f"online:en:US:{entry['product']['offerId']}"
        for request in spark.read.parquet(
            f"{out_dir}/stream_publish/insert_requests"
        ).collect()
        for entry in json.loads(request.body)["entries"]
    ]
    assert sorted(requested_feed_ids) == sorted(
        feed_id for row in outcomes.collect() for feed_id in row.feed_ids
    )
    rejected = bag(
        spark.read.parquet(f"{out_dir}/stream_publish/rejected_products"),
        "product_id",
        "reject_reason",
    )
    assert rejected == bag(outcomes.where("offer_count = 0"), "product_id", "outcome")


def test_state_lookup_scans_bounded_rows_regardless_of_state_size(spark, out_dir):
    state = micro_batches.KeyedTable(
        Outputs(spark, out_dir),
        "state",
        "id bigint, value int",
        ["id"],
        bucket_rows=100,
    )
    state.put(spark.range(3_000).selectExpr("id", "0 AS value"), 0)
    state.put(spark.range(2).selectExpr("id", "1 AS value"), 1)
    matched_df = state.before(2, spark.range(3))
    assert bag(matched_df) == {(0, 1): 1, (1, 1): 1, (2, 0): 1}
    assert (
        spark.read.parquet(
            *(file for file in matched_df.inputFiles() if "/state/" in file)
        ).count()
        < 4 * 100
    )
