"""Tests for the daily repricing plan's rules, budget and storage."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pytest

from shelfmark import plain_sql
from shelfmark.operators.planning import PlanRules
from shelfmark.plans import planning, pricing
from shelfmark.plans.intake import parse_crawl_quotes, parse_inventory
from shelfmark.sources.outputs import Outputs
from tests.support import (
    LARGE_DATA_CONF,
    DAY,
    assert_same_rows,
    bag,
    quote,
    run_sql,
    settings,
    stock,
    write_tables,
)

# Variant id -> (crawled cost, current price, quantity). The marked-up price is max(cost * 1.6, cost + 14).
SAMPLE_INVENTORY = {
    1: ("10", 20, 3),
    2: ("10", 22, 3),
    3: ("10", 22, 0),
    4: ("10", 32, 3),
    5: ("50", 100, 3),
    6: ("100", 150, 3),
    7: ("200", 300, 3),
    8: ("250", 300, 3),
    9: ("None", 30, 5),
    10: (None, 30, 5),
    11: (None, 30, 0),
    12: ("10", None, None),
    13: ("0", None, None),
}
UNPRICED_ROWS = {
    (9, "unpriced", 30, None),
    (10, "unpriced", 30, None),
    (13, "unpriced", None, None),
}
PRICE_INCREASE_ROWS = {
    (1, "rise", 4, 3),
    (6, "rise", 10, 3),
    (7, "rise", 20, 3),
    (8, "rise", 100, 3),
}
RESTOCK = (3, "restock", 0, 0)
DEAR_DROP = (5, "drop", -20, 3)
ZERO_DROP = (9, "drop", -30, 5)


def write_inventory_tables(directory, inventory=SAMPLE_INVENTORY, day=DAY) -> str:
    return write_tables(
        directory,
        crawl_quotes=[
            quote(f"book{variant_id}", cost, day=day)
            for variant_id, (cost, _, _) in inventory.items()
            if cost
        ],
        inventory_rows=[
            stock(variant_id, price, quantity, day=day)
            for variant_id, (_, price, quantity) in inventory.items()
        ],
    )


@pytest.fixture(scope="module")
def shelf_dir(spark, tmp_path_factory):
    return write_inventory_tables(tmp_path_factory.mktemp("shelf"))


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            PlanRules(),
            UNPRICED_ROWS | PRICE_INCREASE_ROWS | {RESTOCK, DEAR_DROP, ZERO_DROP},
        ),
        (
            PlanRules(comparison="anything", cost_ceiling=0),
            UNPRICED_ROWS | PRICE_INCREASE_ROWS | {RESTOCK, DEAR_DROP, ZERO_DROP},
        ),
        (
            PlanRules(budget=9),
            UNPRICED_ROWS | PRICE_INCREASE_ROWS | {RESTOCK, DEAR_DROP},
        ),
        (
            PlanRules(budget=1),
            UNPRICED_ROWS - {(13, "unpriced", None, None)}
            | PRICE_INCREASE_ROWS
            | {RESTOCK},
        ),
        (
            PlanRules(cost_ceiling=10),
            UNPRICED_ROWS | {(1, "rise", 4, 3), RESTOCK, ZERO_DROP},
        ),
        (
            PlanRules(gap_threshold=20, drop_limit=-20),
            UNPRICED_ROWS | {(8, "rise", 100, 3), RESTOCK, ZERO_DROP},
        ),
        (
            PlanRules(comparison="=="),
            UNPRICED_ROWS | {(2, "match", 2, 3), (3, "match", 2, 0)},
        ),
        (
            PlanRules(predicate="gap IS NULL AND basic_price > 0"),
            UNPRICED_ROWS | {(12, "match", None, 3)},
        ),
        (
            PlanRules(predicate="gap IS NULL", budget=14),
            UNPRICED_ROWS | {(13, "match", None, 3)},
        ),
    ],
)
def test_plan_matches_hand_computed_rows(spark, shelf_dir, rules, expected):
    plan_df = planning.plan_repricing(spark, shelf_dir, rules=rules)
    assert bag(plan_df, "variant_id", "reason", "sort_value", "quantity") == Counter(
        expected
    )


@pytest.mark.parametrize("budget", [12, 30, 70])
def test_budget_limited_plan_matches_sql(spark, awkward_dir, budget):
    sql = plain_sql.statement("plan_repricing")
    expected = run_sql(sql.replace("50000", str(budget)), awkward_dir)
    assert expected.num_rows < run_sql(sql, awkward_dir).num_rows
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            planning.plan_repricing(spark, awkward_dir, rules=PlanRules(budget=budget)),
            expected,
        )


@pytest.mark.parametrize("predicate", ["old_price > 1", "store = 'AA'", "gap >", "gap"])
def test_rejects_invalid_predicate(spark, shelf_dir, predicate):
    with pytest.raises(ValueError, match="Not a predicate"):
        planning.plan_by_predicate(spark, shelf_dir, predicate=predicate)


def test_rerun_overwrites_only_its_date_partition_even_with_empty_plan(
    spark, shelf_dir, tmp_path, out_dir
):
    def count_rows_by_date():
        return bag(planning.read_stored_plans(Outputs(spark, out_dir)), "run_date")

    next_day = DAY + timedelta(days=1)
    planning.plan_repricing(spark, shelf_dir, out_dir)
    summary_df = spark.read.parquet(f"{out_dir}/plan_summaries")
    assert list(
        bag(summary_df, "null_costs", "zero_costs", "priced_rows", "plan_rows")
    ) == [(2, 2, 11, 10)]

    assert (
        planning.plan_repricing(
            spark, write_inventory_tables(tmp_path / "a", day=next_day), out_dir
        ).count()
        == 10
    )
    planning.plan_repricing(
        spark,
        write_inventory_tables(tmp_path / "b", {1: SAMPLE_INVENTORY[1]}, next_day),
        out_dir,
    )
    assert count_rows_by_date() == {(DAY,): 10, (next_day,): 1}
    assert planning.plan_repricing(
        spark,
        write_inventory_tables(tmp_path / "c", {2: SAMPLE_INVENTORY[2]}, next_day),
        out_dir,
    ).isEmpty()
    assert count_rows_by_date() == {(DAY,): 10}


def test_empty_rerun_leaves_header_only_files_in_its_date_partition(
    spark, tmp_path, out_dir
):
    def count_csv_rows(table: str, day) -> int:
        contents = [
            file.read_text()
            for file in Path(out_dir, table, "store=AA", f"run_date={day}").glob(
                "*.csv"
            )
        ]
        assert contents and all(
            text.startswith("product_id\tvariant_id\t") for text in contents
        )
        return sum(len(text.splitlines()) - 1 for text in contents)

    next_day = DAY + timedelta(days=1)
    valid_dir = write_tables(
        tmp_path / "full",
        inventory_rows=[stock(1, 20, 3), stock(1, 20, 3, day=next_day)],
    )
    invalid_dir = write_tables(
        tmp_path / "spoilt",
        inventory_rows=[stock(1, 20, 3, day=next_day, asin_condition="x")],
    )
    jobs = {"plan": planning.plan_repricing, "price_list": pricing.prepare_prices}
    for table, job in (jobs | {"unquoted": pricing.unquoted_inventory}).items():
        job(spark, valid_dir, out_dir)
        job(spark, invalid_dir, out_dir)
        assert (count_csv_rows(table, DAY), count_csv_rows(table, next_day)) == (1, 0)
    for table, job in jobs.items():
        job(spark, invalid_dir, out_dir, day=DAY)
        assert count_csv_rows(table, DAY) == 0


def test_null_price_variants_fill_budget_and_can_match_predicate(
    spark, tmp_path, out_dir
):
    # Five priced and two unpriced rows (the zero-cost row counts as both) give a budget of 7 * 6/7 = 6.
    inventory = {
        1: ("0", 20, 1),
        2: ("10", 20, 1),
        3: ("30", None, None),
        4: ("20", None, None),
        5: ("5", None, 0),
    }
    data_dir = write_tables(
        tmp_path / "data",
        crawl_quotes=[
            quote(f"book{variant_id}", cost)
            for variant_id, (cost, *_) in inventory.items()
        ],
        inventory_rows=[
            stock(6, 9, 0),
            *(
                stock(variant_id, *stock_args)
                for variant_id, (_, *stock_args) in inventory.items()
            ),
        ],
    )
    plan_df = planning.plan_with_predicate_budget(
        spark, data_dir, out_dir, budget_share=Fraction(6, 7)
    )
    assert set(bag(plan_df, "variant_id", "sort_value", "quantity", "reason")) == {
        (1, 20, None, "unpriced"),
        (2, 4, 1, "match"),
        (4, None, 3, "match"),
    }
    summary_df = spark.read.parquet(f"{out_dir}/plan_summaries")
    assert list(
        bag(summary_df, "null_costs", "zero_costs", "admitted_priced_rows")
    ) == [(1, 1, 4)]


def test_stored_price_lists_are_tab_separated_and_produce_same_plan(
    spark, shelf_dir, out_dir
):
    pricing.prepare_prices(spark, shelf_dir, out_dir)
    (file,) = Path(out_dir, "price_list", "store=AA", f"run_date={DAY}").glob("*.csv")
    assert {"product_id\tvariant_id\tbasic_price", "9\t9\t0.00", "10\t10\t"} <= set(
        file.read_text().splitlines()
    )
    plan_from_lists_df = planning.plan_repricing(spark, shelf_dir, lists_dir=out_dir)
    assert_same_rows(plan_from_lists_df, planning.plan_repricing(spark, shelf_dir))


def test_rejected_rows_are_quarantined_with_raw_values(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        crawl_quotes=[quote("a", "$5"), quote("a", "5"), quote("", "5")],
        inventory_rows=[
            stock(1, 5, 1),
            stock(2, 5, 1, site="ZZ"),
            stock(3, 5, 1, asin_condition="x"),
        ],
    )
    parse_crawl_quotes(spark, data_dir, out_dir)
    parse_inventory(spark, data_dir, out_dir)
    quotes_df, inventory_df = (
        spark.read.parquet(f"{out_dir}/rejected_{name}")
        for name in ("quotes", "inventory")
    )
    assert set(bag(quotes_df, "reject_reason", "asin", "price")) == {
        ("price", "a", "$5"),
        ("asin", "", "5"),
    }
    assert set(bag(inventory_df, "reject_reason", "site", "variantid")) == {
        ("site", "ZZ", 2),
        ("isbn", "AA", 3),
    }
    assert set(bag(parse_inventory(spark, data_dir, stores=["AA"]), "variant_id")) == {
        (1,),
        (3,),
    }
