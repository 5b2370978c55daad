"""Reader for crawled costs delivered as small SQLite files. Each file is opened in memory by the task that reads it."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_extract, split, try_to_date

from shelfmark.functions.money import is_valid_cost, parse_cost
from shelfmark.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_COLUMNS = ["file_name", "table_name", "isbn10", "cost", "skip_reason"]
_FILE_NAME_PATTERN = r"\A(.*?)_([0-9]{8})"
_FETCH_SIZE = 10_000


def read_price_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the raw rows of all ``<store>_<YYYYMMDD>*.db`` files, plus one row with a ``skip_reason`` per invalid file.

    A valid file contains exactly one table, whose first two columns are the ISBN and the cost.
    """
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.db", recursiveFileLookup=True
    )
    schema = ", ".join(f"{column} string" for column in _COLUMNS)
    return files_df.select("_metadata.file_name", "content").mapInArrow(
        _read_files, schema
    )


def file_quotes(lines: DataFrame) -> DataFrame:
    """Parse the output of ``read_price_files`` into typed quotes.

    The item condition is the second underscore-separated part of the table name.
    """
    return (
        lines.where("skip_reason IS NULL")
        .where(is_valid_cost(col("cost")))
        .select(
            regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("store"),
            try_to_date(
                regexp_extract("file_name", _FILE_NAME_PATTERN, 2), "yyyyMMdd"
            ).alias("run_date"),
            "isbn10",
            get(split("table_name", "_"), 1).alias("item_condition"),
            parse_cost(col("cost")).alias("basic_price"),
        )
    )


def skipped_files(lines: DataFrame) -> DataFrame:
    """Return the files that ``read_price_files`` skipped, with the reason for each."""
    return lines.where("skip_reason IS NOT NULL").select("file_name", "skip_reason")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(column, pa.string()) for column in _COLUMNS])
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            for rows in _iter_row_batches(content.as_py()):
                yield pa.record_batch(
                    [[file_name] * len(rows), *zip(*rows, strict=True)], schema=schema
                )


def _iter_row_batches(content: bytes) -> Iterator[list[tuple]]:
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            cursor = _query_price_rows(connection, content)
        except sqlite3.DatabaseError as error:
            yield [(None, None, None, str(error))]
            return
        while rows := cursor.fetchmany(_FETCH_SIZE):
            yield rows


def _query_price_rows(connection: sqlite3.Connection, content: bytes) -> sqlite3.Cursor:
    if content:
        connection.deserialize(content)
    tables = connection.execute(
        "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
    )
    tables = [name for (name,) in tables]
    if len(tables) != 1:
        raise sqlite3.DataError(f"holds {len(tables)} tables")
    columns = [
        name
        for (name,) in connection.execute(
            "SELECT name FROM pragma_table_info(?)", tables
        )
    ]
    if len(columns) < 2:
        raise sqlite3.DataError("has no cost column")
    table, isbn_col, cost_col = (
        '"' + name.replace('"', '""') + '"' for name in (*tables, *columns[:2])
    )
    return connection.execute(
        f"SELECT ?, CAST({isbn_col} AS TEXT), CAST({cost_col} AS TEXT), NULL FROM {table}",
        tables,
    )
