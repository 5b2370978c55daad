"""Tests for the operators that distribute large groups across tasks, and for the main jobs' physical plans."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from shelfmark import plain_sql
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import (
    broadcast_if_small,
    broadcast_summary,
    find_skewed_keys,
    full_outer_join,
    prefilter_by_keys,
    salted_join,
    skew_join,
)
from shelfmark.operators.numbering import with_dense_index, number_rows
from shelfmark.plans import cleanup, offers, pricing, publishing, run_logs
from shelfmark.plans.intake import Intake
from shelfmark.sources.inputs import Inputs
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    bag,
    get_executed_plan,
    product,
    quote,
    run_sql,
    settings,
    stock,
    variant,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key."""
    df = spark.range(0, 40_000, numPartitions=16)
    return df.selectExpr("if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS text")


def test_row_numbering_distributes_large_group_across_tasks(skewed):
    numbered_df = number_rows(
        skewed.selectExpr("key = 0 AS hot", "text"), ["hot"], [desc("text")], "n"
    )
    assert len(numbered_df.inputFiles()) == 8
    rows = bag(numbered_df)
    for group in (True, False):
        sorted_rows = sorted(
            ((text, n) for is_hot, text, n in rows if is_hot == group), reverse=True
        )
        assert [n for _, n in sorted_rows] == list(range(1, 20_001))


def test_dense_index_is_contiguous_across_blocks(spark):
    positions = sorted(Random(1).sample(range(2_000), 300))
    df = spark.createDataFrame(
        pa.table(
            {"odd": [position % 2 for position in positions], "position": positions}
        )
    )
    expected = {
        (odd, pos, n)
        for odd in (0, 1)
        for n, pos in enumerate(pos for pos in positions if pos % 2 == odd)
    }
    assert (
        set(bag(with_dense_index(df, ["odd"], "position", "n", block_rows=16)))
        == expected
    )


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(skewed):
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert bag(joined_df, "count") == {(20_000,): 20_000, (1,): 20_000}


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed):
    hot_keys = find_skewed_keys(skewed, ["key"], rows_per_salt=500)
    assert set(bag(hot_keys, "key")) == {(0,)}
    left = spark.sql("SELECT explode(array(0L, 1L, 3L, -1L, NULL)) AS key")
    joined_df = salted_join(left, skewed, ["key"], hot_keys, "left")
    assert bag(joined_df) == bag(left.join(skewed, "key", "left"))
    assert max(bag(joined_df.select(spark_partition_id())).values()) <= 8_000

    # A single row occupies only one salt bucket; the key's other buckets must not produce unmatched rows.
    one_row_df = spark.sql("SELECT 0L AS key, 'only' AS text")
    assert bag(salted_join(left, one_row_df, ["key"], hot_keys, "left")) == bag(
        left.join(one_row_df, "key", "left")
    )


def test_pricing_with_skewed_quotes_matches_sql(spark, tmp_path):
    quotes = [quote("book1", str(min(number, 7))) for number in range(150_000)] + [
        quote("book2", "5")
    ]
    inventory = [
        stock(1, 20, 3),
        stock(4, 21, 3, asin_condition="book1_new"),
        stock(2, 20, 3),
        stock(3, 20, 3),
    ]
    data_dir = write_tables(tmp_path, crawl_quotes=quotes, inventory_rows=inventory)
    assert not Intake.of(Inputs(spark, data_dir)).crowded_books().isEmpty()
    for job in (pricing.prepare_prices, pricing.sale_prices):
        assert_same_rows(
            job(spark, data_dir), run_sql(plain_sql.statement(job.__name__), data_dir)
        )


def test_full_outer_join_is_null_safe_and_fans_out_duplicate_keys(spark):
    left = spark.sql(
        "SELECT * FROM VALUES (NULL, 'a'), (NULL, 'b'), (1, 'c') AS rows(key, one)"
    )
    right = spark.sql(
        "SELECT * FROM VALUES (NULL, 'x'), (NULL, 'x'), (2, 'y') AS rows(key, other)"
    )
    matched_rows = [(None, "a", "x", "both"), (None, "b", "x", "both")] * 2
    assert bag(full_outer_join(left, right), "key", "one", "other", "side") == Counter(
        [*matched_rows, (1, "c", None, "left"), (2, None, "y", "right")]
    )


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit_without_truncating(
    spark, max_rows, broadcast
):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 10


def test_table_too_large_to_broadcast_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    large_df = broadcast_if_small(
        spark.range(50).mapInArrow(count_rows, "id long"), max_rows=9
    )
    assert large_df.join(large_df, "id").count() == rows_computed.value == 50


def test_summary_with_wide_row_is_written_to_disk_instead_of_collected(spark):
    narrow, wide = (
        spark.range(3).selectExpr("id", f"repeat('x', int(id) * {size}) AS note")
        for size in (9, 9_000)
    )
    assert (
        not broadcast_summary(narrow).inputFiles()
        and broadcast_summary(wide).inputFiles()
    )
    assert_same_rows(broadcast_summary(wide), wide)


@pytest.mark.parametrize(("max_rows", "kept"), [(10, 10), (9, 100)])
def test_prefilter_is_skipped_when_key_count_exceeds_limit(spark, max_rows, kept):
    assert (
        prefilter_by_keys(spark.range(100), spark.range(10), max_rows).count() == kept
    )


def test_connected_components_of_chain_ring_and_star_graphs(spark):
    nodes = Random(5).sample(range(10_000), 700)
    chain = nodes[:300]
    ring = nodes[300:400]
    star = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((max(star), node) for node in star),
    ]
    roots = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    expected = [
        (node, min(members))
        for members in (chain, ring, star)
        for node in members
        if node != min(members)
    ]
    assert bag(roots) == Counter(expected)


def test_offer_documents_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(offers.offer_documents(spark, sample_dir))
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_scans_prune_unused_columns_and_nested_fields(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        isbn_plan = get_executed_plan(cleanup.normalize_isbns(spark, sample_dir))
        assert "variants:array<struct<id:bigint,barcode:string>>>" in isbn_plan
        assert "crawl_time" not in get_executed_plan(
            pricing.sale_prices(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "job", [run_logs.page_resume_points, run_logs.plan_resume_points]
)
def test_resume_points_apply_window_group_limit_before_shuffle(spark, sample_dir, job):
    assert "row_number(), 2, Partial" in get_executed_plan(job(spark, sample_dir))


@pytest.mark.parametrize("page_count", [300, 1_200])
def test_pages_per_task_stay_bounded_as_catalog_grows(spark, tmp_path, page_count):
    catalog = [
        product(number, variant(2 * number), variant(2 * number + 1))
        for number in range(page_count)
    ]
    inputs = Inputs(spark, write_tables(tmp_path, catalog_products=catalog))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        publication = publishing.Publication(
            inputs, inputs.table("catalog_products"), inputs.profiles, page_size=1
        )
        requests = (
            publication.requests()
            .select("page", "first_feed_id", spark_partition_id().alias("task"))
            .toArrow()
        )
    assert bag(requests, "page", "first_feed_id") == {
        (n + 1, f"online:en:US:{n}"): 1 for n in range(page_count)
    }
    assert max(bag(requests, "task").values()) < 100
