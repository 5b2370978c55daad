"""Tests for sending requests and saving changes through a caller-supplied client. All clients here are fakes."""

import os
import time
from datetime import date, timedelta
from pathlib import Path
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmark.functions.errors import DAILY_LIMIT_TEXT, RATE_LIMIT_TEXT
from shelfmark.operators.delivery import SaveLimits, SegmentConfig, send_requests
from shelfmark.plans.delivery import (
    CALLS_PER_SEGMENT,
    requests_to_calls,
    deliver_requests,
    save_to_storefronts,
)
from shelfmark.plans.publishing import insert_batches
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.workspace import register_pickle_by_value
from tests.support import FakeClock, bag

register_pickle_by_value(__name__)


def changes(spark, count: int, stores=("AA",)):
    return spark.range(1, count + 1).selectExpr(
        f"explode(array({', '.join(map(repr, stores))})) AS store",
        *(f"id AS {column}" for column in ("work_no", "product_id", "variant_id")),
        *(
            f"CAST(9 AS decimal(12,2)) AS {column}"
            for column in ("new_price", "compare_at_price")
        ),
        "3 AS new_quantity",
        "if(id = 2, 'unchanged', 'repriced') AS outcome",
    )


def test_restart_sends_only_calls_without_response(spark, tmp_path, out_dir):
    def make_requests(count):
        columns = [
            "id AS call_id",
            "'AA' AS store",
            "'delete' AS endpoint",
            """'{"entries":[{}]}' AS request_body""",
        ]
        return spark.range(count).union(spark.range(1)).selectExpr(*columns)

    def make_transport(failing_ids):
        def send(request):
            Path(tmp_path, f"sent-{request['call_id']}-{uuid4().hex}").touch()
            if request["call_id"] in failing_ids:
                raise ConnectionError("busy")
            return f"answer {request['call_id']}"

        return send

    first_run_df = deliver_requests(
        make_requests(3), make_transport({1}), out_dir, senders=2, calls_per_segment=1
    )
    assert bag(
        first_run_df,
        "call_id",
        "entry_count",
        "delivered",
        "response_body",
        "error_text",
    ) == {
        (0, 1, True, "answer 0", None): 1,
        (1, 1, False, None, "busy"): 1,
        (2, 1, True, "answer 2", None): 1,
    }
    second_run_df = deliver_requests(
        make_requests(4), make_transport(set()), out_dir, senders=2
    )
    assert bag(second_run_df, "call_id", "delivered") == {
        (call_id, True): 1 for call_id in range(4)
    }
    assert sorted(file.name[5] for file in tmp_path.glob("sent-*")) == [
        "0",
        "1",
        "1",
        "2",
        "3",
    ]
    assert spark.read.parquet(f"{out_dir}/outbox").count() == 4
    assert bag(spark.read.parquet(f"{out_dir}/responses"), "call_id") == {
        (call_id,): 1 for call_id in range(4)
    }
    assert spark.read.parquet(f"{out_dir}/attempts").count() == 5


def make_numbered_calls(spark, count: int):
    requests_df = spark.range(count).selectExpr(
        "explode(array('AA', 'BB')) AS store",
        "int(id div 12) AS tier",
        "id % 12 AS request_no",
        "string(id) AS body",
    )
    return requests_to_calls(requests_df, "inventory")


def make_recording_transport(log_dir: Path, failing_calls=()):
    """Create a transport that appends request bodies to one file per store, in arrival order."""

    def send(call):
        with Path(log_dir, call["store"]).open("a") as file:
            print(call["request_body"], file=file)
        if (call["store"], call["request_body"]) in failing_calls:
            raise ConnectionError("busy")
        return "fine"

    return send


def read_received_bodies(log_dir: Path, store: str) -> list[int]:
    return list(map(int, Path(log_dir, store).read_text().split()))


def make_crash_once_transport(transport, marker_dir: Path, crash_body):
    """Wrap ``transport`` so that it kills its process after sending ``crash_body`` for the first time."""

    def send(call):
        response = transport(call)
        if call["request_body"] == crash_body and not Path(marker_dir, "died").exists():
            Path(marker_dir, "died").touch()
            os._exit(1)
        return response

    return send


def test_calls_arrive_in_order_and_crash_resends_one_segment(spark, tmp_path, out_dir):
    count = 2 * CALLS_PER_SEGMENT + 5
    crash_index = 2 * CALLS_PER_SEGMENT - 1
    transport = make_crash_once_transport(
        make_recording_transport(tmp_path), tmp_path, str(crash_index)
    )
    with pytest.raises(Exception, match="crashed"):
        deliver_requests(
            make_numbered_calls(spark, count).where("store = 'AA'"), transport, out_dir
        )
    assert (
        deliver_requests(make_numbered_calls(spark, count), transport, out_dir).count()
        == 2 * count
    )
    assert read_received_bodies(tmp_path, "AA") == [
        *range(2 * CALLS_PER_SEGMENT),
        *range(CALLS_PER_SEGMENT, count),
    ]
    assert read_received_bodies(tmp_path, "BB") == [*range(count)]


def test_retried_task_skips_committed_segments(spark, tmp_path, out_dir):
    columns = "*", "0 AS lane", "int(request_body) + 1 AS turn", "1 AS entry_count"
    calls_df = make_numbered_calls(spark, 10).where("store = 'AA'").selectExpr(*columns)
    send_args = (
        calls_df,
        make_crash_once_transport(make_recording_transport(tmp_path), tmp_path, "7"),
        SegmentConfig(out_dir, 3),
        1,
        False,
    )
    with pytest.raises(Exception, match="crashed"):
        send_requests(*send_args)
    for _ in range(2):
        send_requests(*send_args)
    assert read_received_bodies(tmp_path, "AA") == [*range(8), 6, 7, 8, 9]
    assert bag(spark.read.parquet(out_dir), "call_id") == bag(calls_df, "call_id")


def test_spark_job_count_does_not_grow_with_call_count(spark):
    def count_spark_jobs(count: int) -> int:
        sc, job_group = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        delivered_df = deliver_requests(
            make_numbered_calls(spark, count), lambda call: "fine", calls_per_segment=2
        )
        saved_df = save_to_storefronts(
            changes(spark, count),
            lambda _: None,
            saves_per_segment=2,
            clock=FakeClock(),
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert bag(delivered_df, "delivered") == {(True,): 2 * count} and bag(
            saved_df, "status"
        ) == {("saved",): count - 1}
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Allow a few extra jobs because adaptive query execution may replan joins.
    assert 0 < count_spark_jobs(400) <= count_spark_jobs(4) + 4


def test_halt_on_failure_defers_remaining_calls_for_same_store(
    spark, tmp_path, out_dir
):
    for failing_calls in ({("AA", "1")}, ()):
        transport = make_recording_transport(tmp_path, failing_calls)
        deliver_requests(
            make_numbered_calls(spark, 5),
            transport,
            out_dir,
            calls_per_segment=3,
            halt_on_failure=True,
        )
        assert read_received_bodies(tmp_path, "BB") == [0, 1, 2, 3, 4]
    assert read_received_bodies(tmp_path, "AA") == [0, 1, 1, 2, 3, 4]


def test_stored_insert_requests_can_be_delivered(spark, awkward_dir):
    requests_df = insert_batches(spark, awkward_dir)
    result_df = deliver_requests(
        requests_to_calls(requests_df, "insert"),
        lambda call: call["endpoint"],
        senders=2,
        in_order=False,
    )
    assert bag(result_df, "store", "entry_count") == bag(
        requests_df, "store", "entry_count"
    )
    assert set(bag(result_df, "response_body")) == {("insert",)}


def test_identical_bodies_in_different_tiers_get_distinct_call_ids(spark):
    query = "VALUES ('AA', 1, 'delete', '{}'), ('AA', 2, 'update', '{}') AS requests(store, tier, action, body)"
    endpoint_by_call_id = dict(
        bag(requests_to_calls(spark.sql(query)), "call_id", "endpoint").elements()
    )
    assert sorted(endpoint_by_call_id.values()) == ["delete", "inventory"]


def test_saves_are_rate_limited_and_retried_once_when_throttled(spark, tmp_path):
    clock, call_log = FakeClock(), tmp_path / "calls"
    errors = {
        3: [f"{RATE_LIMIT_TEXT} 'Retry-After': '4.0'"],
        4: [RATE_LIMIT_TEXT] * 5,
        5: [DAILY_LIMIT_TEXT],
    }

    def save(change):
        with call_log.open("a") as file:
            print(f"{change['work_no']}@{clock.now}", file=file)
        if errors.get(change["work_no"]):
            raise ConnectionError(errors[change["work_no"]].pop())

    result_df = save_to_storefronts(changes(spark, 6), save, clock=clock)
    assert sorted(bag(result_df, "work_no", "status", "attempts")) == [
        (1, "saved", 1),
        (3, "saved", 2),
        (4, "failed", 2),
        (5, "failed", 1),
        (6, "saved", 1),
    ]
    assert call_log.read_text().split() == [
        "1@0.0",
        "3@0.5",
        "3@5.5",
        "4@6.0",
        "4@9.0",
        "5@9.5",
        "6@10.0",
    ]


def test_deadline_and_daily_limit_defer_remaining_saves_to_next_run(spark, out_dir):
    def save(change):
        if change["store"] == "BB" and change["work_no"] == 3:
            raise ConnectionError(DAILY_LIMIT_TEXT)

    changes_df = changes(spark, 9, ("AA", "BB"))
    limits = SaveLimits(2, timedelta(seconds=2), stop_at_daily_limit=True)
    first_run_df = save_to_storefronts(
        changes_df, save, out_dir, limits=limits, clock=FakeClock()
    )
    expected_saved = [("AA", 1), ("AA", 3), ("AA", 4), ("AA", 5), ("BB", 1)]
    assert (
        sorted(bag(first_run_df.where("status = 'saved'"), "store", "work_no"))
        == expected_saved
    )
    assert bag(first_run_df, "status")["deferred",] == 11

    second_run_df = save_to_storefronts(
        changes_df, lambda change: None, out_dir, limits=SaveLimits(1_000), clock=time
    )
    assert bag(second_run_df, "status", "attempts") == {("saved", 1): 16}


def test_crash_repeats_one_save_segment_without_extending_deadline(
    spark, tmp_path, out_dir
):
    def save(change):
        make_crash_once_transport(make_recording_transport(tmp_path), tmp_path, 5)(
            {"store": change["store"], "request_body": change["work_no"]}
        )

    options = {
        "limits": SaveLimits(2, timedelta(seconds=2.5)),
        "saves_per_segment": 2,
        "clock": FakeClock(),
    }
    with pytest.raises(Exception, match="crashed"):
        save_to_storefronts(changes(spark, 9), save, out_dir, **options)
    result_df = save_to_storefronts(changes(spark, 9), save, out_dir, **options)
    assert bag(result_df, "status") == {("saved",): 5, ("deferred",): 3}
    assert read_received_bodies(tmp_path, "AA") == [1, 3, 4, 5, 4, 5, 6]


def test_saves_each_distinct_change_list_in_run_date_order(spark, tmp_path, out_dir):
    def save(change):
        make_recording_transport(tmp_path)(
            {"store": change["store"], "request_body": change["variant_id"]}
        )

    def make_changes(id_offset: int):
        return changes(spark, 3).withColumn("variant_id", col("variant_id") + id_offset)

    daily_dfs = [
        make_changes(10 * day).withColumn("run_date", lit(date(2024, 3, day)))
        for day in (3, 2)
    ]
    for changes_df in (
        make_changes(0),
        make_changes(10),
        make_changes(10),
        daily_dfs[0].union(daily_dfs[1]),
    ):
        saved_df = save_to_storefronts(changes_df, save, out_dir, clock=FakeClock())
        assert bag(saved_df, "variant_id") == bag(
            changes_df.where("outcome = 'repriced'"), "variant_id"
        )
    assert read_received_bodies(tmp_path, "AA") == [1, 3, 11, 13, 21, 23, 31, 33]


@pytest.mark.parametrize("stop_at_daily_limit", [False, True])
def test_replaying_recorded_responses_matches_equivalent_client(
    spark, stop_at_daily_limit
):
    rng = Random(0)
    stores = [f"S{i}" for i in range(8)]
    errors = [
        None,
        "",
        RATE_LIMIT_TEXT,
        RATE_LIMIT_TEXT,
        f"{RATE_LIMIT_TEXT} 'Retry-After': '0.5'",
        DAILY_LIMIT_TEXT,
    ]
    outcomes = (
        [(True, None)] * 5 + [(False, None)] + [(None, error) for error in errors]
    )
    calls = [
        (rng.choice(stores), rng.randint(1, 40), rng.randint(1, 2))
        for _ in range(1_200)
    ]
    responses = [
        (*rng.choice(outcomes), rng.choice([None, -5, 250, 750, 2_000])) for _ in calls
    ]
    latest_responses = dict(zip(calls, responses))
    clock = FakeClock()

    def save(change):
        accepted, error, latency_ms = latest_responses.get(
            (change["store"], change["variant_id"], change["attempt"]), (True, None, 0)
        )
        clock.sleep(max(latency_ms or 0, 0) / 1000)
        if not accepted:
            raise ConnectionError(error or "refused")

    rows = [
        (i, *call, *response)
        for i, (call, response) in enumerate(zip(calls, responses))
    ]
    changes_df = changes(spark, 40, stores)
    limits = SaveLimits(2, timedelta(seconds=30), stop_at_daily_limit)
    replayed_df = save_to_storefronts(
        changes_df,
        spark.createDataFrame(rows, TABLE_SCHEMAS["storefront_replies"]),
        limits=limits,
    )
    assert bag(replayed_df) == bag(
        save_to_storefronts(changes_df, save, limits=limits, clock=clock)
    )
    assert set(bag(replayed_df, "status")) == {("saved",), ("failed",), ("deferred",)}


def test_replays_large_store_in_single_step_until_deadline(spark, out_dir):
    responses_df = spark.createDataFrame(
        [(1, "AA", 1, 1, True, None, 15 * 3_600_000)],
        TABLE_SCHEMAS["storefront_replies"],
    )
    result_df = save_to_storefronts(changes(spark, 40_000), responses_df, out_dir)
    totals_df = result_df.groupBy("status").agg(
        F.count("*"), F.max("work_no"), F.max("seconds_used")
    )
    assert bag(totals_df) == {
        ("saved", 36_001, 36_002, 72_000): 1,
        ("deferred", 3_998, 40_000, 0): 1,
    }
    assert (
        spark.read.parquet(f"{out_dir}/saves")
        .select("status", "version")
        .distinct()
        .count()
        == 2
    )
