"""Readers and writers for files from upstream systems: crawls, inventories, update lists, run logs and catalog exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    struct,
    try_to_date,
    try_url_decode,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shelfmark.functions.file_names import CRAWL, FILE_SUFFIXES, INVENTORY
from shelfmark.schemas import MONEY_TYPE, TABLE_SCHEMAS
from shelfmark.sources.filesystem import TemporaryFolder, escape_glob, glob_paths
from shelfmark.sources.tsv import (
    WRITE_OPTIONS,
    Field,
    read_by_header,
    read_multiline_records,
    read_tsv,
)

CRAWL_FIELDS = [
    Field("asin", "string"),
    Field("price", "string"),
    Field("sku", "string"),
    Field("crawl_time", "timestamp", required=False),
]
INVENTORY_FIELDS = [
    Field("productid", "bigint"),
    Field("variantid", "bigint"),
    Field("price", MONEY_TYPE),
    Field("quantity", "int"),
    Field("asin_condition", "string"),
]
UPDATE_FIELDS = [
    Field("store", "string", required=False),
    Field("product_id", "bigint", aliases=("productid",)),
    Field("variant_id", "bigint", aliases=("variantid",)),
    Field("basic_price", MONEY_TYPE, aliases=("price",)),
    Field("sort_value", MONEY_TYPE, required=False),
    Field("quantity", "int", required=False),
]

# Maps the headers of the per-store log files to the log table's column names.
STORE_LOG_HEADERS = {
    "page_log": dict(
        num="product_count",
        page="page",
        end="end_page",
        size="page_count",
        note="note",
        time="logged_at",
    ),
    "price_log": dict(
        group="tier",
        id="last_id",
        index="done_count",
        size="tier_size",
        note="note",
        time="logged_at",
    ),
}

# Fields required to resume a run from a log record.
_RESUME_FIELDS = {"page_log": {"page", "end", "size"}, "price_log": {"group", "index"}}

_DATE_GLOB = "[0-9]" * 8
_LOG_FILE_GLOB = f"*_log_{_DATE_GLOB}.txt"
_UPDATE_LIST_INFIX = "_update_price_list_"


def read_crawl_files(
    spark: SparkSession, directory: str, run_date: date | None = None
) -> DataFrame:
    """Read landed crawl files as ``crawl_quotes`` records, parsing the store and run date from each file name."""
    return _read_landed_files(
        spark, directory, CRAWL, CRAWL_FIELDS, run_date
    ).withColumnRenamed("code", "store")


def read_inventory_files(
    spark: SparkSession, directory: str, run_date: date | None = None
) -> DataFrame:
    """Read landed inventory files as ``inventory_rows`` records, parsing the site and run date from each file name."""
    return _read_landed_files(
        spark, directory, INVENTORY, INVENTORY_FIELDS, run_date
    ).withColumnRenamed("code", "site")


def read_update_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read update lists into one typed DataFrame, resolving header aliases and including ``fault`` and ``raw`` columns.

    The store column is optional for files in a ``store=<store>`` partition or named ``<store>_update_price_list_*``.
    ``file_path`` identifies each record's source file.
    """
    store_from_name = upper(
        regexp_extract(
            _unescape_path(col("file_name")), rf"\A(.*?){_UPDATE_LIST_INFIX}", 1
        )
    )
    store = coalesce(
        "store", _extract_partition_value("store"), nullif(store_from_name, lit(""))
    )
    return (
        read_by_header(spark, paths, UPDATE_FIELDS)
        .withColumn("store", store)
        .drop("file_name")
    )


def find_update_files(
    spark: SparkSession, directory: str, run_date: date
) -> dict[str, str]:
    """Return a mapping from glob-escaped update list path to store for the given run date.

    Matches ``store=<store>/run_date=<run_date>`` partitions and files whose names contain the store and date.
    """
    root = escape_glob(str(directory))
    suffix = f"{_UPDATE_LIST_INFIX}{run_date:%Y%m%d}.csv"
    store_by_path = {}
    for path in glob_paths(spark, f"{root}/store=*/run_date={run_date}"):
        store_by_path[escape_glob(path)] = unquote(
            path.split("/")[-2].removeprefix("store=")
        )
    for path in (
        *glob_paths(spark, f"{root}/*{suffix}"),
        *glob_paths(spark, f"{root}/*/*{suffix}"),
    ):
        store_by_path[escape_glob(path)] = (
            path.split("/")[-1].removesuffix(suffix).upper()
        )
    return store_by_path


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the update file or store log records that parsed without errors."""
    return df.where("fault IS NULL").drop("fault", "raw", "file_path")


def clear_raw_for_valid_records(df: DataFrame) -> DataFrame:
    """Set ``raw`` to null for valid records, so that raw text is stored only for malformed ones."""
    return df.withColumn("raw", expr("if(fault IS NULL, NULL, raw)"))


def filter_malformed_records(df: DataFrame) -> DataFrame:
    """Return the malformed records with their ``fault`` and raw text."""
    return df.where("fault IS NOT NULL").select(
        "store", "raw.file_name", "fault", "raw.line"
    )


def read_log_files(
    spark: SparkSession, directory: str, table_name: str = "page_log"
) -> DataFrame:
    """Read a run log from TSV files partitioned by ``run_date``. Notes may span multiple lines."""
    schema = TABLE_SCHEMAS[table_name]
    return read_tsv(spark, directory, schema, line_breaks=True).selectExpr(
        *StructType.fromDDL(schema).names
    )


def read_store_logs(
    spark: SparkSession, directory: str, table_name: str = "page_log"
) -> DataFrame:
    """Read a run log from ``<store>_log_<YYYYMMDD>.txt`` files, each holding one run in line order.

    The date is used as the run ID. ``seq`` preserves line order because each file is read by a single task. A file with
    an unexpected header raises an error. Apply ``filter_valid_records`` before using the result: malformed records keep
    their ``raw`` text and have a ``fault``. It is 'cells' if the field count is wrong, and otherwise the header of the
    first field that has the wrong type, or is empty but required to resume.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    header_map = STORE_LOG_HEADERS[table_name]
    raw_df = read_multiline_records(
        spark,
        directory,
        list(header_map),
        pathGlobFilter=_LOG_FILE_GLOB,
        recursiveFileLookup=True,
        enforceSchema=False,
    )
    values = {
        header: col(header).try_cast(schema[column].dataType)
        for header, column in header_map.items()
    }
    fault = when(col("malformed"), "cells")
    for header, value in values.items():
        fault = fault.when(
            value.isNull()
            & (isnotnull(header) | (header in _RESUME_FIELDS[table_name])),
            header,
        )
    typed_cols = {
        header_map[header]: value for header, value in values.items()
    } | _parse_log_file_name(col("file_name"))
    parsed_df = raw_df.select(
        *(value.alias(column) for column, value in typed_cols.items()),
        monotonically_increasing_id().alias("seq"),
        fault.alias("fault"),
        struct("file_name", *header_map, col("value").alias("line")).alias("raw"),
    )
    return parsed_df.select(*schema.names, "fault", "raw")


def list_store_logs(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``store``, ``run_date`` and ``run_id`` of each store log file, including files with no records."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=_LOG_FILE_GLOB, recursiveFileLookup=True
    )
    run_cols = _parse_log_file_name(col("_metadata.file_name"))
    return (
        files_df.select(*(value.alias(name) for name, value in run_cols.items()))
        .dropna()
        .distinct()
    )


def write_store_logs(
    log_df: DataFrame, directory: str, table_name: str = "page_log"
) -> None:
    """Write a run log in the ``read_store_logs`` format, one subdirectory per date. The files must not already exist.

    Malformed records keep their original field values. If the field count does not match the header, the whole raw text
    is written to the note field so that it cannot corrupt the parsing of later records.
    """
    spark = log_df.sparkSession
    date_str = date_format("run_date", "yyyyMMdd")
    with_file_df = log_df.withColumn(
        "file",
        F.hex(format_string("%s/%s_log_%s.txt", date_str, lower("store"), date_str)),
    )
    sorted_df = with_file_df.repartition("file").sortWithinPartitions(
        "file", "run_id", "seq"
    )
    cols = (
        _format_log_field(log_df, header, column).alias(header)
        for header, column in STORE_LOG_HEADERS[table_name].items()
    )
    staging_dir = TemporaryFolder(spark, directory)
    sorted_df.select("file", *cols).write.options(**WRITE_OPTIONS).partitionBy(
        "file"
    ).csv(f"{staging_dir.path}/logs")
    for part_file in glob_paths(
        spark, f"{escape_glob(staging_dir.path)}/logs/file=*/part-*"
    ):
        staging_dir.move_out(
            part_file,
            f"{directory}/{bytes.fromhex(part_file.split('/')[-2].removeprefix('file=')).decode()}",
        )
    staging_dir.remove()


def read_catalog_export(
    spark: SparkSession, directory: str, *, page_per_file: bool = False
) -> DataFrame:
    """Read products from a storefront export with one JSON page, ``{"products": [...]}``, per line or per file.

    A malformed page fails the read, since skipping it would make its products appear deleted.
    """
    page_schema = StructType().add(
        "products", ArrayType(StructType.fromDDL(TABLE_SCHEMAS["catalog_products"]))
    )
    pages_df = spark.read.schema(page_schema).json(
        directory, mode="FAILFAST", multiLine=page_per_file, recursiveFileLookup=True
    )
    return pages_df.selectExpr("inline(products)")


def build_landed_file_glob(file_type: str, run_date: date | None = None) -> str:
    """Build the glob for crawl or inventory files, optionally for one date. Non-matching files are never opened."""
    date_pattern = f"{run_date:%Y%m%d}" if run_date else _DATE_GLOB
    return f"*_{file_type}_{date_pattern}?*{FILE_SUFFIXES[file_type]}"


def with_landing_partitions(df: DataFrame, file_type: str) -> DataFrame:
    """Add the store or site ``code`` and the ``run_date`` of each record's source file.

    Values come from the ``store=`` or ``site=`` and ``run_date=`` partition directories, falling back to the file name.
    """
    file_name = _unescape_path(col("file_name"))
    code, file_date = _parse_code_and_date(file_name, file_type)
    partition_cols = {
        "code": coalesce(_extract_partition_value("(?:store|site)"), code),
        "run_date": coalesce(
            _extract_partition_value("run_date").try_cast("date"), file_date
        ),
    }
    file_name_cols = {
        "file_name": file_name,
        "raw": col("raw").withField("file_name", file_name),
    }
    return df.withColumns(partition_cols | file_name_cols).where("run_date IS NOT NULL")


def _read_landed_files(
    spark: SparkSession,
    directory: str,
    file_type: str,
    fields: Sequence[Field],
    run_date: date | None,
) -> DataFrame:
    df = read_by_header(
        spark, directory, fields, build_landed_file_glob(file_type, run_date)
    )
    code, file_date = _parse_code_and_date(col("file_name"), file_type)
    return df.withColumns({"code": code, "run_date": file_date}).where(
        "run_date IS NOT NULL"
    )


def _extract_partition_value(key_pattern: str) -> Column:
    # Decode twice: the path is a URI, and Spark also percent-encodes the partition value within it.
    value = _unescape_path(
        _unescape_path(regexp_extract("file_path", f".*/{key_pattern}=([^/]*)/", 1))
    )
    return nullif(value, lit(""))


def _unescape_path(path: Column) -> Column:
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def _format_log_field(log_df: DataFrame, header: str, column: str) -> Column:
    if "fault" not in log_df.columns:
        return col(column)
    value = (
        date_format(column, WRITE_OPTIONS["timestampFormat"])
        if header == "time"
        else col(column)
    )
    raw_value = expr(
        f"if(fault = 'cells', {'raw.line' if header == 'note' else 'NULL'}, raw.`{header}`)"
    )
    return when(isnull("fault"), value.cast("string")).otherwise(raw_value)


def _parse_log_file_name(file_name: Column) -> dict[str, Column]:
    store, run_date = _parse_code_and_date(file_name, "log")
    return {
        "store": store,
        "run_date": run_date,
        "run_id": date_format(run_date, "yyyyMMdd").cast("bigint"),
    }


def _parse_code_and_date(file_name: Column, file_type: str) -> tuple[Column, Column]:
    code, date_str = (
        regexp_extract(file_name, rf"\A(.*?)_{file_type}_({_DATE_GLOB})", group)
        for group in (1, 2)
    )
    return upper(code), try_to_date(date_str, "yyyyMMdd")
