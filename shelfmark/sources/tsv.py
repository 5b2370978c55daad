"""Readers and format options for TSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    to_csv,
    transform,
    translate,
    when,
)

from shelfmark.operators.joins import broadcast_summary
from shelfmark.sources.filesystem import escape_glob

# Fields with tabs, quotes or line breaks are quoted, inner quotes are doubled and whitespace is preserved.
DIALECT = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **DIALECT,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^"\t][^\t]*+|'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_FIELD_PATTERN})\t)*+"(?:[^"]++|"")*+\z'


@dataclass(frozen=True)
class Field:
    """A column to read, matched by name or, failing that, by the first alias present in the header."""

    name: str
    data_type: str
    aliases: tuple[str, ...] = ()
    required: bool = True

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, *self.aliases)


def read_tsv(
    spark: SparkSession, path: str, schema: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read files that share a schema, regardless of extension. A header that does not match ``schema`` is an error.

    With ``line_breaks``, quoted fields may span multiple lines; each file is then read by a single task.
    """
    return (
        spark.read.schema(schema)
        .options(**DIALECT, multiLine=line_breaks, enforceSchema=False)
        .csv(path)
    )


def read_multiline_records(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], **options
) -> DataFrame:
    """Read files whose quoted fields may span multiple lines, with all fields as strings. No records are dropped.

    Returns ``columns`` plus ``file_path``, ``file_name`` and the record text as ``value``. ``malformed`` flags records
    with too many or too few fields, for example because of an unclosed quote. Each file is read by a single task.
    """
    schema = ", ".join(f"`{name}` string" for name in (*columns, "_corrupt"))
    reader = spark.read.schema(schema).options(
        **DIALECT, multiLine=True, columnNameOfCorruptRecord="_corrupt"
    )
    return (
        reader.options(columnPruning=False, **options)
        .csv(paths)
        .select(
            *columns,
            "_metadata.file_path",
            "_metadata.file_name",
            coalesce("_corrupt", to_csv(struct(*columns), WRITE_OPTIONS)).alias(
                "value"
            ),
            isnotnull("_corrupt").alias("malformed"),
        )
    )


def read_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[Field],
    glob_pattern: str = "*",
) -> DataFrame:
    """Read files with varying column names and order into one typed DataFrame, adding ``file_path`` and ``file_name``.

    Each line is joined to its file's column positions, so any mix of layouts is parsed in a single scan. Empty values
    become null and monetary amounts are rounded to cents. Blank lines and repeated headers are skipped.

    No other value is altered silently. ``raw`` holds the unparsed field values and the full ``line``. ``fault`` is
    'quote' for an unclosed quote, 'cells' if the field count differs from the header's, or else the name of the first
    field that cannot be cast to its type. A quoted line break counts as a parse error, which keeps files splittable.

    Raises:
        ValueError: a file's header has neither the name nor an alias of a required field.
    """
    lines_df = with_source_file(
        spark.read.text(paths, pathGlobFilter=glob_pattern, recursiveFileLookup=True)
    )
    headers_df = broadcast_summary(
        profile_files(lines_df.where("in_first_split")).select(
            "file_path", "header", "names"
        )
    )
    _validate_headers(headers_df, fields)
    return parse_by_header(lines_df, headers_df, fields)


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Drop blank lines from a batch or streaming text source and add source file metadata."""
    metadata_exprs = (
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start = 0 AS in_first_split",
    )
    return text_df.where("trim(value) != ''").selectExpr("value", *metadata_exprs)


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, column ``names``, ``line_count`` and ``has_breaks`` (quoted line breaks) flag."""
    numbered_df = lines_df.withColumn("number", monotonically_increasing_id())
    files_df = numbered_df.groupBy("file_path").agg(
        expr("min_by(value, if(in_first_split, number, NULL)) AS header"),
        (count("*") - 1).alias("line_count"),
        bool_or(
            F.col("value").contains('"') & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("has_breaks"),
    )
    return files_df.withColumn(
        "names", split(translate("header", '"\N{BYTE ORDER MARK}', ""), "\t")
    )


def missing_columns(fields: Sequence[Field]) -> Column:
    """Return an array of the required fields that a profiled file's header has no name or alias for."""
    missing = (
        when(_position(field).isNull(), field.name)
        for field in fields
        if field.required
    )
    return array_compact(array(*missing))


def reread_multiline_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Replace the lines of profiled files that contain quoted line breaks with records reread in multiline mode."""
    multiline_files_df = files_df.where("has_breaks")
    records_df = lines_df.join(multiline_files_df, "file_path", "left_anti").select(
        "value", "file_path", "file_name"
    )
    for column_count, uris in (
        multiline_files_df.groupBy(size("names"))
        .agg(collect_list("file_path"))
        .collect()
    ):
        paths = [escape_glob(unquote(uri)) for uri in uris]
        columns = [f"cell_{index}" for index in range(column_count)]
        records_df = records_df.union(
            read_multiline_records(lines_df.sparkSession, paths, columns).select(
                records_df.columns
            )
        )
    return records_df


def parse_by_header(
    lines_df: DataFrame, headers_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Parse the lines of the profiled files in ``headers_df`` as described in ``read_by_header``."""
    positions = (_position(field).alias(field.name) for field in fields)
    layouts_df = headers_df.select(
        "file_path", "header", size("names").alias("width"), *positions
    )
    lines_df = lines_df.select("value", "file_path", "file_name").join(
        layouts_df, "file_path"
    )
    lines_df = lines_df.where("value != header").withColumn(
        "cells", _split_fields(F.col("value"))
    )

    raw_cols = {
        field.name: nullif(get("cells", field.name), lit("")) for field in fields
    }
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.data_type) for field in fields
    }
    parse_error = when(isnull("cells"), "quote").when(
        size("cells") != F.col("width"), "cells"
    )
    for name in typed_cols:
        parse_error = parse_error.when(
            raw_cols[name].isNotNull() & typed_cols[name].isNull(), name
        )
    return lines_df.select(
        *(col.alias(name) for name, col in typed_cols.items()),
        "file_path",
        "file_name",
        parse_error.alias("fault"),
        struct(
            "file_name",
            *(col.alias(name) for name, col in raw_cols.items()),
            expr("value AS line"),
        ).alias("raw"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Returns null if a quoted field does not end with its closing quote."""

    def unquote_field(value: Column) -> Column:
        unescaped = replace(substring(value, 2, length(value) - 2), lit('""'), lit('"'))
        return when(value.startswith('"'), unescaped).otherwise(value)

    raw_fields = regexp_extract_all(
        concat(line, lit("\t")), lit(rf"\G({_FIELD_PATTERN})\t"), 1
    )
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:\t(?:{_FIELD_PATTERN}))*+\z"
    )
    return when(~line.contains('"'), split(line, "\t")).when(
        is_well_formed, transform(raw_fields, unquote_field)
    )


def _position(field: Field) -> Column:
    positions = [
        nullif(array_position("names", name), lit(0)) for name in field.spellings
    ]
    return (coalesce(*positions) - 1).cast("int")


def _validate_headers(headers_df: DataFrame, fields: Sequence[Field]) -> None:
    required_fields = [field for field in fields if field.required]
    invalid_file_aggs = [
        F.min(when(_position(field).isNull(), F.col("file_path")))
        for field in required_fields
    ]
    for field, file_path in zip(
        required_fields, headers_df.agg(*invalid_file_aggs).first(), strict=True
    ):
        if file_path:
            raise ValueError(
                f"{file_path} has no column {' or '.join(field.spellings)}"
            )
