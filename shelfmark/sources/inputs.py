"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfmark.operators.joins import broadcast_summary
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.sources.filesystem import escape_glob, is_file


def build_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Build a stream reader that reads each file once regardless of age, up to ``max_files_per_trigger`` per micro-batch."""
    # By default the file source ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


@dataclass
class Inputs:
    """Reads the tables under ``data_dir`` with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files_per_trigger`` files per micro-batch."""
        reader = build_file_stream_reader(self.spark, max_files_per_trigger).schema(
            TABLE_SCHEMAS[name]
        )
        if is_file(self.spark, self._path(name)):
            # The file source requires a directory or a glob, so match the single file with a glob.
            return reader.parquet(
                f"{escape_glob(str(self.data_dir))}/{{{name}.parquet}}"
            )
        return reader.parquet(self._path(name))

    @cached_property
    def profiles(self) -> DataFrame:
        """The store profiles, broadcast to avoid a shuffle in joins."""
        return broadcast_summary(self.table("store_profiles"))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
