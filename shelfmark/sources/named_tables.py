"""Parquet tables registered in the Spark catalog so that analysts can query them with SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfmark.operators.constraints import require_columns


def list_table_names(spark: SparkSession) -> list[str]:
    """Return the sorted names of the non-temporary tables in the current database."""
    return sorted(
        row.tableName
        for row in spark.sql("SHOW TABLES").collect()
        if not row.isTemporary
    )


class BucketSpec(NamedTuple):
    """A layout of ``number`` hash buckets on ``column``, with each file sorted by that column."""

    column: str
    number: int


@dataclass(frozen=True)
class NamedTable:
    """An external table. Dropping it removes the catalog entry and keeps the data files."""

    spark: SparkSession
    name: str

    def create(
        self,
        schema: StructType | str,
        location: str,
        *,
        partition: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Create the table if it does not exist, optionally bucketed and partitioned by the ``partition`` column."""
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        layout_clause = f"PARTITIONED BY (`{partition}`)" if partition else ""
        if buckets:
            layout_clause += f" CLUSTERED BY (`{buckets.column}`) SORTED BY (`{buckets.column}`) INTO {buckets.number} BUCKETS"
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) USING parquet {layout_clause}"
        self.spark.sql(
            f"{statement} LOCATION :location", {"name": self.name, "location": location}
        )

    def add_partitions(self, column: str, values: Sequence[str]) -> None:
        """Register partitions written by another session. ``values`` must not require escaping."""
        if partition_specs := " ".join(
            f"PARTITION (`{column}` = '{value}')" for value in values
        ):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}",
                {"name": self.name},
            )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self.name})

    def add_column(self, column: str, data_type: str) -> None:
        """Add a nullable column without rewriting files. Existing rows read it as null."""
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS (`{column}` {data_type})",
            {"name": self.name},
        )

    def append(self, df: DataFrame, created_date: date | None = None) -> None:
        """Append rows, setting ``created_date`` if given. Rows whose columns do not match the table's are rejected."""
        if created_date:
            df = df.withColumn("created_date", lit(created_date))
        require_columns(df, self.read()).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.spark.table(self.name)
