"""Test column functions with hand-computed cases and against Python reference implementations on generated inputs."""

from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    lit,
    struct,
    substring,
    transform,
    when,
)

from shelfmark.functions import (
    errors,
    feed,
    file_names,
    isbn,
    offer_choice,
    part_numbers,
    text,
    tiers,
)
from shelfmark.functions.money import (
    compare_at_price,
    is_valid_cost,
    parse_cost,
    compute_sale_price,
)
from tests.support import DAY, ISBN10, ISBN13, to_money

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def check(spark, column_fn, cases: dict) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` (one argument or a tuple) to its expected value."""
    arguments = [key if isinstance(key, tuple) else (key,) for key in cases]
    table = pa.table(
        {f"c{i}": column for i, column in enumerate(zip(*arguments, strict=True))}
    )
    results = (
        spark.createDataFrame(table)
        .select(column_fn(*map(col, table.column_names)))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_sale_price_applies_markup_and_preserves_null_and_zero(spark):
    expected = {
        10: 22,
        50: 75,
        24.01: 36.02,
        24.13: 36.20,
        24.15: 36.22,
        0: 0,
        None: None,
        -3: 9,
        9999999999: None,
    }
    cases = {to_money(cost): to_money(price) for cost, price in expected.items()}
    check(spark, lambda cost: compute_sale_price(cost, lit(1.5), lit(12.0)), cases)


@pytest.mark.parametrize(
    ("rate", "margin"), [(1.5, 12.0), (1.6, 14.0), (1.125, 0.005), (0.5, -9.0)]
)
def test_sale_price_rounding_matches_python(spark, rate, margin):
    costs = (
        spark.range(-5_000, 100_001)
        .selectExpr("CAST(id * 0.01 AS decimal(12,2)) AS cost")
        .where("cost != 0")
    )
    table = costs.select(
        "cost", compute_sale_price(col("cost"), lit(rate), lit(margin)).alias("price")
    ).toArrow()
    for cost, price in zip(
        table["cost"].to_pylist(), table["price"].to_pylist(), strict=True
    ):
        assert float(price) == round(
            max(rate * float(cost), float(cost) + margin), 2
        ), cost


def test_compare_at_price_covers_expected_range(spark):
    prices = spark.range(5_000).select(
        compare_at_price(lit(Decimal("10.01")), col("id")).alias("price")
    )
    min_price, max_price, distinct_count = prices.agg(
        F.min("price"), F.max("price"), count_distinct("price")
    ).first()
    assert (min_price, max_price, distinct_count) == (
        Decimal("13.01"),
        Decimal("17.01"),
        401,
    )


def test_validates_and_parses_crawled_costs(spark):
    valid_costs = {
        None: 0,
        "": 0,
        " None ": 0,
        " 7 ": 7,
        "-3.5": -3.5,
        "00000012.34": 12.34,
    }
    invalid_costs = [
        "none",
        "$5",
        "1,5",
        "1.",
        ".5",
        "1.234",
        "123456789",
        "7\n",
        "\t7",
        "1e2",
        "٣",
        "+1",
    ]
    cases = {
        cost: to_money(amount) for cost, amount in valid_costs.items()
    } | dict.fromkeys(invalid_costs)
    check(spark, lambda cost: when(is_valid_cost(cost), parse_cost(cost)), cases)


def test_converts_barcodes_to_isbn10_and_isbn13(spark):
    def format_isbns(barcode):
        body = isbn.isbn_body(barcode)
        return concat(isbn.isbn10(body), lit(" "), isbn.isbn13(body))

    valid_cases = dict.fromkeys(
        [ISBN10, ISBN13, "0-8091-4180-0", "978-0809141800"], f"{ISBN10} {ISBN13}"
    )
    invalid_cases = dict.fromkeys(
        [None, "", "abc", "9791096085019", "978080914180X", f" {ISBN10}", f"{ISBN10}\n"]
    )
    check(
        spark,
        format_isbns,
        valid_cases | invalid_cases | {"194175998x": "194175998X 9781941759981"},
    )


def test_decodes_part_numbers(spark):
    cases = {
        "0175536469534": ISBN13,
        "000694264034A": "9781941759981",
        "100694264034A": "978194175998X",
        "000694264034H": None,
        "017553646953": None,
    }
    check(
        spark,
        lambda code: part_numbers.decoded_isbn13(
            code, part_numbers.extract_isbn_tail(code)
        ),
        cases,
    )


@few_examples
@given(
    books=st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 10**9 - 1), min_size=1
    )
)
def test_part_number_encoding_round_trips(spark, books):
    def round_trip(variant_id, body):
        codes = array(part_numbers.encode(body, lit("used"), variant_id))
        isbns = transform(
            codes,
            lambda code: part_numbers.decoded_isbn13(
                code, part_numbers.extract_isbn_tail(code)
            ),
        )
        return substring(isbns[0], 4, 9)

    check(
        spark,
        round_trip,
        {
            (variant_id, f"{body:09}"): f"{body:09}"
            for variant_id, body in books.items()
        },
    )


def test_sku_status_and_stem(spark):
    statuses = {
        "BK-x-U1": 0,
        "BK-x-01": 1,
        "BK-1": 1,
        "BK-x-Z1": 0,
        "BK-": 0,
        "BK": 0,
        "ZZ-x-01": -1,
        None: -1,
    }
    check(
        spark, lambda sku: part_numbers.sku_status(sku, lit(True), lit("BK")), statuses
    )
    check(
        spark,
        lambda sku: part_numbers.sku_status(sku, lit(False), lit("BK")),
        dict.fromkeys(statuses, 1),
    )
    check(
        spark,
        part_numbers.sku_stem,
        {"a": "", "a-b": "a-", "a--c": "a--", "a-b-c-d-e": "a-b-c-"},
    )


def test_feed_part_number(spark):
    cases = {
        ("BK-x-017", True, True): "BL017",
        ("BK-x-017", False, True): "BK-x-017",
        ("BK-x-017", None, False): "BL017",
        ("BK-9", True, True): "9",
        ("a-b-c-", True, True): "",
        ("abc", False, False): "abc",
        (None, None, False): None,
    }
    check(
        spark,
        lambda sku, verified, checked: part_numbers.feed_mpn(
            sku, verified, checked, lit("BL")
        ),
        cases,
    )


def test_strip_handle_removes_only_leading_isbns(spark):
    cases = {
        f"{ISBN13}-{ISBN10}-a-book": "a-book",
        "194175998x-9781941759981-a-book": "a-book",
        f"{ISBN10}-{ISBN10}-a": f"{ISBN10}-a",
        f"{ISBN13}-{ISBN10}": "",
        f"a-{ISBN13}": f"a-{ISBN13}",
        ISBN13: ISBN13,
    }
    check(spark, text.strip_handle, cases)


@few_examples
@given(titles=st.sets(st.text('"a 😀', min_size=1, max_size=8), min_size=1))
def test_unquote_title_matches_python_reference(spark, titles):
    def unquote(title):
        inner = (
            title[1:-1].replace('""', '"') if title[0] == title[-1] == '"' else title
        )
        return inner.replace('""', '"')

    fixed_cases = {None: " ", "": " ", '"': "", '"The ""Big"" One"': 'The "Big" One'}
    check(
        spark,
        text.unquote_title,
        {title: unquote(title) for title in titles} | fixed_cases,
    )


def test_short_authors_and_dates(spark):
    name = "a" * 50
    authors = {
        "": None,
        "A,B": "A,B",
        "A,B,C": "A,B, etc.",
        name: name,
        f"{name}a": None,
        f"{name},b": f"{name}, etc.",
    }
    check(spark, text.short_author, authors | {f"{name}a,b": None})
    check(
        spark,
        text.short_date,
        {"May 2001": None, "on 1 May 2001": "1 May 2001", "a  b": "a  b", None: None},
    )


def test_title_enrichment(spark):
    cases = {
        ("Tides", "CD", "A", "D"): "Tides (CD - D - A)",
        ("Tides", "CD", None, "D"): "Tides (CD - D)",
        ("Tides", "CD", "A", None): "Tides (CD By A)",
        ("Tides (1)", "CD", "A", "D"): "Tides (1) - CD D A",
        ("Tides (1)", "CD", None, None): "Tides (1) - CD",
        (" Tides (Paperback) ", "CD", "A", "D"): " Tides (Paperback) ",
        ("\tTides ", "", "A", "D"): "Tides",
        (" ", "CD", "A", "D"): "",
        ("t" * 191, "CD", "A", "D"): "t" * 191 + " (CD By A)",
        ("t" * 250, "CD", "A", "D"): "t" * 250 + " (CD)",
        ("t" * 251, "CD", "A", "D"): "t" * 251,
    }
    check(spark, text.enrich_title, cases)


def test_ascii_filtering_and_offer_condition(spark):
    check(spark, text.ascii_only, {"Café <b>😀</b>": "Caf <b></b>", None: ""})
    check(
        spark,
        text.offer_condition,
        {"Book / USED\t": "used", "Used / New": "new", "Unused": "new", None: "new"},
    )


def test_picks_cheaper_variant_with_nonzero_price(spark):
    def get_cheaper_index(price_a, price_b):
        first, second = (
            struct(lit(i).alias("at"), price.alias("price"))
            for i, price in enumerate([price_a, price_b])
        )
        return offer_choice.pick_cheaper_variant(first, second).at

    cases = {
        (20, 15): 1,
        (15, 15): 0,
        (0, 15): 1,
        (15, 0): 0,
        (0, 0): None,
        (None, 5): None,
        (5, None): None,
    }
    check(spark, get_cheaper_index, cases)


def test_tier_boundaries(spark):
    increase_cases = {
        (None, 1, 3): -1,
        (0, 1, 3): 1,
        (100, 1, 3): 2,
        (101, 1, 3): 3,
        (200, 1, 3): 3,
        (201, 1, 3): 4,
    }
    other_cases = {
        (5, 0, 0): 0,
        (None, -1, 0): 5,
        (-5, 1, 3): None,
        (5, 0, None): None,
        (5, None, 0): None,
    }
    check(spark, tiers.update_tier, increase_cases | other_cases)


def test_file_name_matching_and_date_parsing(spark):
    valid_names = ["aa_price_20240301_newused.csv", "aa_price_20240301\nnewused.csv"]
    invalid_names = [
        "aa_price_20240301newused.csv",
        "AA_price_20240301_newused.csv",
        "aa_price_20240229_newused.csv",
    ]
    cases = dict.fromkeys(valid_names, True) | dict.fromkeys(
        [*invalid_names, f"{valid_names[0]}.tmp"], False
    )
    check(
        spark,
        lambda name: file_names.matches_daily_file_name(
            name, "price", lit("AA"), lit(DAY)
        ),
        cases,
    )
    check(
        spark,
        file_names.name_date,
        {"a_b_20240301": DAY, "a_b_20240230_c": None, "a_b_20240301.txt": None},
    )


def test_retry_delays(spark):
    throttled = errors.RATE_LIMIT_TEXT
    cases = {
        f"{throttled} 'Retry-After': '4.5'": 5.5,
        f"{throttled} 'Retry-After': '12.0'": 3.0,
        "other": None,
    }
    check(spark, errors.retry_seconds, cases)


def test_strict_json_parsing_rejects_malformed_input_and_trailing_data(spark):
    # Deliberately malformed JSON.
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": 1, "b": [}',
    ]
    cases = dict.fromkeys(malformed) | {' {"b": [], "a": 1}\n': 1}
    check(spark, lambda body: feed.parse_json_strict(body, "a: int").a, cases)


def test_extracts_product_id_from_feed_id(spark):
    cases = {
        ("online:en:US:s_1_45_6", True): 45,
        ("online:en:US:45", False): 45,
        ("online:en:US:x", False): None,
    }
    check(
        spark,
        lambda feed_id, variant_grain: feed.extract_product_id(
            feed_id, variant_grain, lit("s_1_")
        ),
        cases,
    )
