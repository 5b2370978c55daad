"""Track cost and inventory history.

Rows are aggregated to one per key and day first, so no window partition has more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, row_number

from shelfmark.functions.ordering import nulls_last
from shelfmark.operators.joins import broadcast_summary, skew_join
from shelfmark.schemas import BOOK_KEY, STORE_DAY_KEY

STORE_BOOK_KEY = [*BOOK_KEY, "store"]


def compute_daily_costs(quotes: DataFrame) -> DataFrame:
    """Return the lowest positive quote per store, book and quoted day, or 0 if no quote is positive."""
    cost = expr(
        "coalesce(min(if(basic_price > 0, basic_price, NULL)), 0) AS basic_price"
    )
    return quotes.groupBy(*STORE_BOOK_KEY, "run_date").agg(cost)


def build_cost_periods(quotes: DataFrame) -> DataFrame:
    """Build SCD Type 2 cost periods per store and book. ``valid_to`` is exclusive, and null for the current period."""
    book_window = Window.partitionBy(*STORE_BOOK_KEY).orderBy("run_date")
    daily_costs = compute_daily_costs(quotes).withColumns(
        {
            "previous": lag("basic_price").over(book_window),
            "day_no": row_number().over(book_window),
            "days": count("*").over(
                book_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return daily_costs.where("NOT basic_price <=> previous").select(
        "store",
        *BOOK_KEY,
        expr("run_date AS valid_from"),
        lead("run_date").over(book_window).alias("valid_to"),
        "basic_price",
        (
            coalesce(lead("day_no").over(book_window), col("days") + 1) - col("day_no")
        ).alias("quoted_days"),
    )


def forward_fill_costs(inventory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the most recent prior positive cost, and its age in days, for inventory with no same-day quote."""
    cost_history = (
        compute_daily_costs(quotes)
        .groupBy(*STORE_BOOK_KEY)
        .agg(expr("collect_list(struct(run_date, basic_price)) AS costs"))
    )
    variant_day_key = [*STORE_DAY_KEY, "variant_id", *BOOK_KEY]
    inventory_costs = skew_join(
        inventory.select(*variant_day_key).distinct(),
        cost_history,
        STORE_BOOK_KEY,
        "left",
    )
    unquoted_inventory = inventory_costs.where(
        "array_contains(costs.run_date, run_date) IS NOT TRUE"
    )
    latest_cost = expr(
        "array_max(filter(costs, it -> it.run_date < run_date AND it.basic_price > 0))"
    )
    return unquoted_inventory.withColumn("latest", latest_cost).selectExpr(
        *variant_day_key,
        "latest.run_date AS cost_date",
        "latest.basic_price AS last_cost",
        "datediff(run_date, latest.run_date) AS age_days",
    )


def diff_inventory_snapshots(inventory: DataFrame) -> DataFrame:
    """Return the variants added, removed or changed between each store's consecutive inventory snapshots."""
    store_window = Window.partitionBy("store").orderBy("run_date")
    dates = inventory.select(*STORE_DAY_KEY).distinct()
    dates = dates.withColumns(
        {
            "prev": lag("run_date").over(store_window),
            "next": lead("run_date").over(store_window),
        }
    )

    # Emit each row as the 'after' side of one comparison and the 'before' side of the next to avoid a self-join.
    states = inventory.withColumn("state", nulls_last(["old_price", "quantity"]))
    stacked_states = states.join(broadcast_summary(dates), STORE_DAY_KEY).selectExpr(
        "store",
        "variant_id",
        "stack(2, prev, run_date, NULL, state, run_date, next, state, NULL) AS (prev_date, run_date, was, now)",
    )
    state_pairs = (
        stacked_states.where("prev_date IS NOT NULL AND run_date IS NOT NULL")
        .groupBy("variant_id", *STORE_DAY_KEY, "prev_date")
        .agg(expr("min(was) AS was"), expr("min(now) AS now"))
    )
    return state_pairs.where("NOT was <=> now").selectExpr(
        *STORE_DAY_KEY,
        "variant_id",
        "prev_date",
        "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "was.old_price AS prev_price",
        "now.old_price AS price",
        "was.quantity AS prev_quantity",
        "now.quantity",
    )


def merge_latest_quotes(existing_quotes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert quotes into the table of latest costs. The merge is idempotent and order-independent."""
    all_quotes = existing_quotes.unionByName(
        quotes.withColumn("first_date", col("run_date"))
    )
    merged = all_quotes.groupBy(*STORE_BOOK_KEY).agg(
        expr(
            "max(struct(run_date, crawl_time, -basic_price AS thrift, basic_price)) AS winner"
        ),
        expr("min(first_date) AS first_date"),
    )
    return merged.selectExpr(
        "store",
        *BOOK_KEY,
        "winner.basic_price",
        "winner.run_date",
        "winner.crawl_time",
        "first_date",
    )


def get_first_seen_variants(inventory: DataFrame) -> DataFrame:
    """Return the earliest record for each store and variant, with its first-seen date as ``created_date``."""
    detail_columns = ["product_id", *BOOK_KEY, "old_price"]
    first_seen = inventory.groupBy("variant_id", "store").agg(
        F.min(nulls_last(["run_date", *detail_columns])).alias("first")
    )
    return first_seen.selectExpr(
        "store",
        "variant_id",
        *(f"first.{column}" for column in detail_columns),
        "first.run_date AS created_date",
    )
