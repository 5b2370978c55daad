"""Parse raw crawl and inventory lines into typed rows. Invalid lines get a reject reason and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, substring, when

from shelfmark.functions import file_names
from shelfmark.functions.money import is_valid_cost, parse_cost
from shelfmark.functions.part_numbers import last_segment
from shelfmark.functions.text import is_filled
from shelfmark.operators.stores import map_sites_to_stores
from shelfmark.schemas import BOOK_KEY


def check_quotes(lines: DataFrame) -> DataFrame:
    """Parse crawl lines into cost quotes, setting ``reject_reason`` if invalid. ``raw`` holds the source values."""
    condition_flag = substring(last_segment(col("sku")), 2, 1)
    reject_reason = (
        when(~_is_run_date_file(file_names.CRAWL, "store"), "file")
        .when(_parse_error(lines).isNotNull(), _parse_error(lines))
        .when(~is_filled(col("asin")), "asin")
        .when(~is_filled(condition_flag), "sku")
        .when(~is_valid_cost(col("price")), "price")
    )
    return lines.select(
        "store",
        "run_date",
        "crawl_time",
        col("asin").alias("isbn10"),
        when(condition_flag == "0", "used").otherwise("new").alias("item_condition"),
        parse_cost(col("price")).alias("basic_price"),
        reject_reason.alias("reject_reason"),
        expr(_raw_column_sql(lines, "file_name, asin, price, sku, crawl_time")),
    )


def check_inventory(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parse inventory lines into variants, setting ``reject_reason`` if invalid. ``raw`` holds the source values."""
    reject_reason = (
        when(~_is_run_date_file(file_names.INVENTORY, "site"), "file")
        .when(expr("store IS NULL"), "site")
        .when(_parse_error(lines).isin("productid", "variantid"), "id")
        .when(_parse_error(lines).isNotNull(), _parse_error(lines))
        .when(expr("productid IS NULL OR variantid IS NULL"), "id")
        .when(
            expr("asin_condition IS NULL OR asin_condition NOT RLIKE '^[^_]+_[^_]'"),
            "isbn",
        )
    )
    checked = lines.join(map_sites_to_stores(profiles), "site", "left").withColumn(
        "reject_reason", reject_reason
    )
    return checked.selectExpr(
        "store",
        "run_date",
        "productid AS product_id",
        "variantid AS variant_id",
        "price AS old_price",
        "quantity",
        "substring_index(asin_condition, '_', 1) AS isbn10",
        "substring_index(substring_index(asin_condition, '_', 2), '_', -1) AS item_condition",
        "reject_reason",
        _raw_column_sql(
            lines,
            "file_name, site, productid, variantid, price, quantity, asin_condition",
        ),
    )


def clear_accepted_raw_values(checked: DataFrame) -> DataFrame:
    """Set ``raw`` to null on accepted lines, so that source values are stored only for rejected lines."""
    return checked.withColumn("raw", expr("if(reject_reason IS NULL, NULL, raw)"))


def accepted(checked: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return checked.where("reject_reason IS NULL").drop("reject_reason", "raw")


def get_valid_quotes(lines: DataFrame) -> DataFrame:
    """Parse crawl lines and return the valid quotes."""
    return accepted(check_quotes(lines))


def filter_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their reject reason and raw values."""
    return checked.where("reject_reason IS NOT NULL").selectExpr(
        "store", "run_date", "reject_reason", "raw.*"
    )


def mask_rejected_values(checked: DataFrame) -> DataFrame:
    """Set the parsed book key and cost to null on rejected lines, and drop ``raw``."""
    parsed_columns = [
        column for column in (*BOOK_KEY, "basic_price") if column in checked.columns
    ]
    masked_columns = {
        column: expr(f"if(reject_reason IS NULL, {column}, NULL)")
        for column in parsed_columns
    }
    return checked.withColumns(masked_columns).drop("raw")


def landed_files(crawl_lines: DataFrame, inventory_lines: DataFrame) -> DataFrame:
    """Return one row per landed file, with its row count and whether its name selects it for that day's run."""

    def summarize_files(lines: DataFrame, kind: str, code_col: str) -> DataFrame:
        lines_by_file = lines.groupBy(
            col(code_col).alias("code"), "run_date", "file_name"
        )
        return lines_by_file.agg(count("*").alias("row_count")).select(
            lit(kind).alias("kind"),
            "*",
            file_names.name_date(col("file_name")).alias("name_date"),
            _is_run_date_file(kind, "code").alias("selected"),
        )

    return summarize_files(crawl_lines, file_names.CRAWL, "store").union(
        summarize_files(inventory_lines, file_names.INVENTORY, "site")
    )


def _parse_error(lines: DataFrame) -> Column:
    """Return each line's parse error, or null for typed tables, which have no ``fault`` column."""
    return col("fault") if "fault" in lines.columns else lit(None).cast("string")


def _raw_column_sql(lines: DataFrame, columns: str) -> str:
    return "raw" if "raw" in lines.columns else f"struct({columns}) AS raw"


def _is_run_date_file(kind: str, code_col: str) -> Column:
    return file_names.matches_daily_file_name(
        col("file_name"), kind, col(code_col), col("run_date")
    )
