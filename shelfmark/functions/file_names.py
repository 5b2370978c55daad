"""Parsing of landed file names: ``<code>_<kind>_<YYYYMMDD><anything><suffix>``, with the code in lowercase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    lpad,
    month,
    octet_length,
    regexp_replace,
    when,
    year,
)

# File kinds as they appear in landed file names, and the suffix for each kind.
CRAWL, INVENTORY = "price", "reference"
FILE_SUFFIXES = {CRAWL: "newused.csv", INVENTORY: ".txt"}


def matches_daily_file_name(
    file_name: Column, kind: str, code: Column, day: Column
) -> Column:
    """Check whether the file name matches the given kind, store or site code, and day."""
    suffix, infix = FILE_SUFFIXES[kind], f"_{kind}_"
    date_str = lpad(
        (year(day) * 10_000 + month(day) * 100 + F.day(day)).cast("string"), 8, "0"
    )
    is_long_enough = octet_length(file_name) > octet_length(lower(code)) + len(
        f"{infix}YYYYMMDD{suffix}"
    )
    return (
        file_name.endswith(suffix)
        & is_long_enough
        & file_name.startswith(concat(lower(code), lit(infix), date_str))
    )


def name_date(file_name: Column) -> Column:
    """Parse the third '_'-separated segment of a file name as a date, or null if it is not a valid YYYYMMDD date."""
    pattern = r"(?s)\A[^_]*_[^_]*_(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})(?:_.*)?\z"
    return when(
        file_name.rlike(pattern),
        regexp_replace(file_name, pattern, "$1-$2-$3").try_cast("date"),
    )
