"""Test the reports against manually calculated results."""

from datetime import timedelta

from shelfmark.plans import insights, run_logs
from tests.support import (
    DAY,
    ISBN13,
    to_sorted_rows,
    make_page_log_row,
    product,
    profile,
    quote,
    stock,
    variant,
    write_tables,
)

DAYS = [DAY + timedelta(days=offset) for offset in range(5)]


def make_crawl_quotes(*costs_by_day: tuple[str, ...]) -> list[dict]:
    return [
        quote("book1", cost, day=day)
        for day, costs in zip(DAYS, costs_by_day)
        for cost in costs
    ]


def test_cost_period_spans_days_without_quotes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crawl_quotes=make_crawl_quotes(("0", "5", "7"), (), ("5", "5"), ("0",), ("5",)),
    )
    assert to_sorted_rows(
        insights.cost_history(spark, data_dir),
        "valid_from",
        "valid_to",
        "basic_price",
        "quoted_days",
    ) == [
        (DAYS[0], DAYS[3], 5, 2),
        (DAYS[3], DAYS[4], 0, 1),
        (DAYS[4], None, 5, 1),
    ]


def test_last_known_cost_uses_prior_positive_quote_from_same_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crawl_quotes=[
            *make_crawl_quotes((), ("7", "6"), ("0",), (), ("1",)),
            quote("book1", "2", store="BB", day=DAYS[2]),
        ],
        inventory_rows=[stock(1, 20, 1, day=day) for day in DAYS],
    )
    assert to_sorted_rows(
        insights.last_known_costs(spark, data_dir),
        "run_date",
        "cost_date",
        "last_cost",
        "age_days",
    ) == [
        (DAYS[0], None, None, None),
        (DAYS[3], DAYS[1], 6, 2),
    ]


def test_inventory_is_compared_with_previous_available_snapshot(spark, tmp_path):
    before = [stock(1, 5, 1), stock(2, None, 1), stock(3, None, 1), stock(4, 5, 1)]
    after = [(1, 5, 1), (1, None, 0), (1, 9, 0), (2, None, 1), (3, 5, 1), (5, 7, None)]
    data_dir = write_tables(
        tmp_path, inventory_rows=before + [stock(*row, day=DAYS[3]) for row in after]
    )
    assert to_sorted_rows(
        insights.inventory_daily_changes(spark, data_dir).drop("store", "run_date")
    ) == [
        (3, DAY, "changed", None, 5, 1, 1),
        (4, DAY, "removed", 5, None, 1, None),
        (5, DAY, "added", None, 7, None, None),
    ]


def test_margins_roll_up_by_product_type_store_and_day(spark, tmp_path):
    costs = [
        ("book1", "10"),
        ("book1", "50"),
        ("book2", "10"),
        ("book3", "10"),
        ("book4", "10", "BB"),
    ]
    data_dir = write_tables(
        tmp_path,
        store_profiles=[profile("AA"), profile("BB")],
        crawl_quotes=[quote(*cost) for cost in costs],
        inventory_rows=[
            stock(1, 20, 2),
            stock(2, 9, 1),
            stock(3, 20, 0),
            stock(4, 24, 1, site="BB"),
        ],
        catalog_products=[
            product(1, product_type="Art"),
            product(2, product_type=""),
            product(4, product_type="Law"),
        ],
    )
    assert to_sorted_rows(insights.margin_rollup(spark, data_dir).drop("run_date")) == [
        (0, "(all)", "(all)", 3, 1, 2, 73, 40),
        (1, "AA", "(all)", 2, 1, 2, 49, 30),
        (1, "BB", "(all)", 1, 0, 0, 24, 10),
        (2, "AA", "(none)", 1, 1, 1, 9, 10),
        (2, "AA", "Art", 1, 0, 1, 40, 20),
        (2, "BB", "(none)", 1, 0, 0, 24, 10),
    ]


def test_stores_are_compared_by_lowest_in_stock_price(spark, tmp_path):
    catalog = [
        product(
            1,
            variant(1, 10),
            variant(2, 99),
            variant(3, 5, title="Like USED"),
            store="BB",
        ),
        product(2, variant(4, 10, barcode=ISBN13), variant(5, 1, 0)),
        product(3, variant(6, 14, title=None), variant(7, 0), store="CC"),
    ]
    comparison_df = insights.cross_store_prices(
        spark, write_tables(tmp_path, catalog_products=catalog)
    )
    assert to_sorted_rows(comparison_df) == [(ISBN13, "new", 3, 10, 14, 4, "AA")]


def test_run_speed_excludes_first_log_row(spark, tmp_path):
    attempts = [
        (0, 1, "Done"),
        (10, 2, None),
        (20, 2, "Done"),
        (30, 3, "done"),
        (60, 4, "Done"),
        (99, 1, "Done", 2),
    ]
    report = run_logs.publish_run_report(
        spark,
        write_tables(tmp_path, page_log=[make_page_log_row(*row) for row in attempts]),
    )
    assert to_sorted_rows(report.drop("store")) == [
        (1, 5, 2, 3, (3,), 60, 30),
        (2, 1, 0, 1, (), 0, None),
    ]


def test_outliers_require_five_quotes_and_over_5x_deviation_from_lower_median(
    spark, tmp_path
):
    quotes = make_crawl_quotes(("1", "2", "10"), ("12", "50", "51", "0")) + [
        quote("few", cost) for cost in ("1", "1", "1", "99")
    ]
    outliers = insights.quote_outliers(
        spark, write_tables(tmp_path, crawl_quotes=quotes)
    )
    assert to_sorted_rows(
        outliers, "basic_price", "median_cost", "quote_count", "direction"
    ) == [
        (1, 10, 6, "low"),
        (51, 10, 6, "high"),
    ]


def test_hot_isbns_require_one_percent_of_store_quotes_with_an_asin(spark, tmp_path):
    asins = ["hot"] * 4 + ["HOT", "", None] + [f"book{number}" for number in range(395)]
    quotes = [quote(asin, "$") for asin in asins] + [quote("HOT", "5", store="BB")]
    hot_isbns_df = insights.hot_isbns(
        spark, write_tables(tmp_path, crawl_quotes=quotes)
    )
    assert to_sorted_rows(hot_isbns_df) == [("AA", "hot", 400, 4), ("BB", "HOT", 1, 1)]
