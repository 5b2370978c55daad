"""Helpers for building small test tables and comparing results. All stores, books and addresses are fictional."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.operators.feed_calls import (
    INVENTORY_RESPONSE_KIND,
    PRODUCTS_RESPONSE_KIND,
)
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
ISBN10, ISBN13 = "0809141809", "9780809141807"

# Spark settings that make small inputs partition, shuffle and split like large datasets.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def fail(*_, **__):
    """Raise ``OSError`` to simulate a failing job step."""
    raise OSError("disk lost")


class FakeClock:
    """A clock whose ``sleep`` advances simulated time without blocking."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def to_money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def profile(store: str = "AA", **overrides) -> dict:
    return {
        "store": store,
        "sites": [store],
        "brand": f"{store} Books",
        "rate": 1.6,
        "margin": 14.0,
        "variant_grain": False,
        "free_shipping": False,
        "sku_check": True,
        "sku_prefix": store,
        "mpn_prefix": "M",
        "offer_prefix": "",
        "link_prefix": "https://books.example/",
        "merchant_id": 7,
    } | overrides


def quote(asin, price, store: str = "AA", day: date = DAY, **columns) -> dict:
    file_name = f"{store.lower()}_price_{day:%Y%m%d}_a-newused.csv"
    row = {"asin": asin, "price": price, "sku": "AA-B-01"}
    return row | {"store": store, "run_date": day, "file_name": file_name} | columns


def stock(
    variant_id, price, quantity, site: str = "AA", day: date = DAY, **columns
) -> dict:
    return {
        "productid": variant_id,
        "variantid": variant_id,
        "price": to_money(price),
        "quantity": quantity,
        "asin_condition": f"book{variant_id}_new",
        "site": site,
        "run_date": day,
        "file_name": f"{site.lower()}_reference_{day:%Y%m%d}_a.txt",
    } | columns


def variant(variant_id: int, price=20, quantity=3, **fields) -> dict:
    return {
        "id": variant_id,
        "title": "New",
        "price": to_money(price),
        "sku": "AA-B-01",
        "barcode": ISBN10,
        "grams": 454,
        "inventory_quantity": quantity,
    } | fields


def product(product_id: int, *variants: dict, store: str = "AA", **columns) -> dict:
    defaults = {"title": "Tides", "handle": f"tides-{product_id}", "images": []}
    return (
        {"id": product_id, "store": store, "variants": list(variants)}
        | defaults
        | columns
    )


def update(
    product_id, variant_id, cost, sort_value=5, quantity=3, store: str = "AA"
) -> dict:
    amounts = {
        "basic_price": to_money(cost),
        "sort_value": to_money(sort_value),
        "quantity": quantity,
    }
    return {
        "store": store,
        "product_id": product_id,
        "variant_id": variant_id,
    } | amounts


def make_page_log_row(seq: int, page: int, note, run_id: int = 1, **columns) -> dict:
    run = {
        "run_id": run_id,
        "store": "AA",
        "run_date": DAY,
        "product_count": 2000,
        "end_page": 9,
        "page_count": 9,
    }
    return (
        run
        | {
            "seq": seq,
            "page": page,
            "note": note,
            "logged_at": NOON + timedelta(seconds=seq),
        }
        | columns
    )


def edit(edit_id: int, kind: str, **columns) -> dict:
    request = {"edit_id": edit_id, "store": "AA", "edit_kind": kind}
    return request | {"requested_at": NOON + timedelta(seconds=edit_id)} | columns


def offer(feed_id: str, price=None, **columns) -> dict:
    return {
        "feed_id": feed_id,
        "store": "AA",
        "price": {"amount": to_money(price), "currency": "USD"},
    } | columns


def make_api_call(
    call_id: int, endpoint: str, response: dict | None, **columns
) -> dict:
    bodies = {
        "request_body": "{}",
        "response_body": None if response is None else json.dumps(response),
    }
    return (
        {"call_id": call_id, "store": "AA", "endpoint": endpoint, "called_at": NOON}
        | bodies
        | columns
    )


def make_batch_call(
    call_id: int,
    endpoint: str,
    ids: list[str],
    responses: list[dict] | None,
    price: int = 9,
) -> dict:
    """Build a batch API call row for the offers in ``ids``. The response body is null if ``responses`` is None."""
    values = {"availability": "in stock", "price": {"value": price}}
    entries = [
        (
            {"product": {"offerId": key} | values}
            if endpoint == "insert"
            else {"productId": key, "inventory": values}
        )
        for key in ids
    ]
    request = json.dumps(
        {
            "entries": [
                {"batchId": batch_id} | entry for batch_id, entry in enumerate(entries)
            ]
        }
    )
    kind = (
        INVENTORY_RESPONSE_KIND if endpoint == "inventory" else PRODUCTS_RESPONSE_KIND
    )
    return make_api_call(
        call_id,
        endpoint,
        responses and {"kind": kind, "entries": responses},
        request_body=request,
    )


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(table)))


def add_table_file(folder, table: str, rows: list[dict]) -> Path:
    """Append ``rows`` to a table as a new Parquet part file."""
    path = Path(folder, f"{table}.parquet", f"part-{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)
    return path


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except ``store_profiles``, which gets one default profile."""
    tables.setdefault("store_profiles", [profile()])
    for table in TABLE_SCHEMAS:
        add_table_file(folder, table, tables.get(table, []))
    return str(folder)


def write_lines(path: Path, *lines: list, **dialect) -> None:
    """Write a tab-separated file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(
            file, **{"delimiter": "\t", "lineterminator": "\n", **dialect}
        ).writerows(lines)


@contextmanager
def dying_at_write(table: str, number: int) -> Iterator[None]:
    """Inject and expect a failure on the ``number``-th write of a versioned table, after its rows are computed."""
    original_write = Outputs.write
    write_counter = count(1)

    def write_or_fail(outputs, name, df, *args, **options):
        if name == table and next(write_counter) == number:
            fail(df.collect())
        return original_write(outputs, name, df, *args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk lost"
    ):
        patch.setattr(Outputs, "write", write_or_fail)
        yield


@contextmanager
def dying_at_seal(table: str, number: int) -> Iterator[None]:
    """Inject and expect a failure just before the ``number``-th commit of a table's state."""
    original_commit = Outputs.seal
    commit_counter = count(1)

    def commit_or_fail(outputs, name, *args):
        return (
            fail()
            if name == table and next(commit_counter) == number
            else original_commit(outputs, name, *args)
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk lost"
    ):
        patch.setattr(Outputs, "seal", commit_or_fail)
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def bag(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    result = result.select(list(columns)) if columns else result
    table = _to_arrow(result)
    values = [
        [_to_hashable(value, name) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return Counter(zip(*values, strict=True))


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, including duplicates."""
    return sorted(bag(result, *columns).elements())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. On failure, show a few extra and missing rows."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def get_executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return re.split("== Initial Plan ==", plan)[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_hashable(value, column: str):
    if column == "status_json":
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, dict):
        return tuple(
            (key, _to_hashable(field_value, key)) for key, field_value in value.items()
        )
    return (
        tuple(_to_hashable(element, column) for element in value)
        if isinstance(value, list)
        else value
    )
