"""Storage for a job's output tables.

Most tables are *versioned*: each write goes to a new ``version=N`` directory and nothing is overwritten.
A snapshot table is read from its latest version, and a log table from all its versions. Tables partitioned by
store and date use *dynamic partition overwrite* instead, so that a rerun affects only its own partitions.

A version can be committed with a small JSON state file, written last and atomically (see ``Outputs.seal``). Tables that
span many directories use it as a manifest: readers load only the directories listed in the latest state.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import StructType

from shelfmark.operators.joins import broadcast_summary
from shelfmark.schemas import STORE_DAY_KEY
from shelfmark.sources import filesystem, tsv
from shelfmark.workspace import run_concurrently, create_scratch_dir

_VERSION_PREFIX = "version="
_STATE_FILE = "_state.json"


class Outputs:
    """Reads and writes the tables under ``out_dir``, or under a scratch directory if it is None.

    A named ``job`` gets its own subdirectory of ``shared_root`` to avoid table name collisions with other jobs.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, job: str | None = None
    ):
        self.spark, self.job = spark, job
        self.shared_root = (
            str(out_dir).rstrip("/") if out_dir else create_scratch_dir(spark)
        )
        self.root = f"{self.shared_root}/{job}" if job else self.shared_root

    @property
    def shared(self) -> Outputs:
        """The tables shared across jobs."""
        return Outputs(self.spark, self.shared_root)

    def path(self, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        *,
        version: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version or a reserved ``version``, partitioned ``by`` columns, and read it back."""
        version_dir = self.version_path(name, version or self.next_version(name))
        writer = _build_parquet_writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append" if version else "error").partitionBy(*by).save(version_dir)
        return self._load([version_dir], df.schema)

    def latest(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest complete version of a table, or return an empty DataFrame if there is none."""
        return self._load(self._complete_versions(name, most=1), schema)

    def history(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all complete versions. Include a ``version int`` column in ``schema`` to distinguish them."""
        return self._load(
            self._complete_versions(name), schema, basePath=self.path(name)
        )

    def parts(
        self, name: str, subdirs: Sequence[str], schema: StructType | str, **options
    ) -> DataFrame:
        """Read the given subdirectories of a table."""
        return self._load(
            [f"{self.path(name)}/{subdir}" for subdir in subdirs], schema, **options
        )

    def seal(self, name: str, state: Mapping, version: int | None = None) -> int:
        """Atomically write the state file for ``version``, by default a new one, and return the version number."""
        version = version or self.next_version(name)
        filesystem.write_text_atomically(
            self.spark,
            f"{self.version_path(name, version)}/{_STATE_FILE}",
            json.dumps(state),
        )
        return version

    def state(self, name: str, version: int | None = None) -> dict:
        """Return the committed state of ``version``, by default the latest, or an empty dict if there is none."""
        for candidate in (
            reversed(self._versions(name)) if version is None else [version]
        ):
            if filesystem.exists(
                self.spark,
                path := f"{self.version_path(name, candidate)}/{_STATE_FILE}",
            ):
                return json.loads(filesystem.read_text(self.spark, path))
        return {}

    def schema(self, name: str) -> StructType:
        """Return the schema of a versioned table's latest complete version."""
        return self.spark.read.parquet(
            *self._complete_versions(name, most=1) or [self.path(name)]
        ).schema

    def replace(
        self, name: str, df: DataFrame, by: Sequence[str], *, as_tsv: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged."""
        if as_tsv:
            writer = (
                df.hint("rebalance", *by)
                .write.format("csv")
                .options(**tsv.WRITE_OPTIONS)
            )
        else:
            writer = _build_parquet_writer(df)
        self._overwrite_partitions(name, writer, by)

    def replace_days(self, name: str, df: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite a table's TSV files for each store and date in ``df`` or ``partitions_df``.

        A partition with no rows gets a header-only file, so that its old rows are cleared too.
        """
        flags_df = df.selectExpr(*STORE_DAY_KEY, "true AS filled").union(
            partitions_df.selectExpr(*STORE_DAY_KEY, "false")
        )
        empty_keys_df = (
            flags_df.groupBy(*STORE_DAY_KEY)
            .agg(bool_or("filled").alias("filled"))
            .where("NOT filled")
        )
        empty_partitions, _ = run_concurrently(
            self.spark,
            lambda: broadcast_summary(empty_keys_df),
            lambda: self.replace(name, df, STORE_DAY_KEY, as_tsv=True),
        )
        if not empty_partitions.isEmpty():
            header = [
                lit(column).alias(column) for column in df.drop(*STORE_DAY_KEY).columns
            ]
            writer = (
                empty_partitions.select(*STORE_DAY_KEY, *header)
                .write.format("csv")
                .options(sep=tsv.DIALECT["sep"])
            )
            self._overwrite_partitions(name, writer, STORE_DAY_KEY)

    def read(
        self, name: str, schema: StructType | str, *, as_tsv: bool = False
    ) -> DataFrame:
        """Read all partitions of a table written with ``replace``, or return an empty DataFrame if it does not exist."""
        paths = (
            [self.path(name)] if filesystem.exists(self.spark, self.path(name)) else []
        )
        return (
            self._load(paths, schema, "csv", **tsv.DIALECT)
            if as_tsv
            else self._load(paths, schema)
        )

    def filed_days(self, name: str) -> DataFrame:
        """Return the store and date partitions that ``replace_days`` has written for a table, one row per file."""
        paths = (
            [self.path(name)] if filesystem.exists(self.spark, self.path(name)) else []
        )
        schema = "path string, modificationTime timestamp, length bigint, content binary, store string, run_date date"
        return self._load(paths, schema, "binaryFile").select(*STORE_DAY_KEY)

    def next_version(self, name: str) -> int:
        """Return the number after the table's highest version, including incomplete versions."""
        return max(self._versions(name), default=0) + 1

    def claim_version(self, name: str) -> int:
        """Atomically reserve the next version so that no other job can write to it. Fails if another job reserves it first."""
        version = self.next_version(name)
        filesystem.write_text_atomically(
            self.spark, f"{self.version_path(name, version)}/_claimed", ""
        )
        return version

    def version_path(self, name: str, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.path(name)}/{_VERSION_PREFIX}{version}"

    def _overwrite_partitions(
        self, name: str, writer: DataFrameWriter, by: Sequence[str]
    ) -> None:
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*by).save(self.path(name))

    def _versions(self, name: str) -> list[int]:
        return filesystem.list_child_numbers(
            self.spark, self.path(name), _VERSION_PREFIX
        )

    def _complete_versions(self, name: str, most: int | None = None) -> list[str]:
        """Return the directories of the versions that have a ``_SUCCESS`` marker, newest first."""
        version_dirs = (
            self.version_path(name, version)
            for version in reversed(self._versions(name))
        )
        return list(
            islice(
                (
                    path
                    for path in version_dirs
                    if filesystem.exists(self.spark, f"{path}/_SUCCESS")
                ),
                most,
            )
        )

    def _load(
        self,
        paths: list[str],
        schema: StructType | str,
        kind: str = "parquet",
        **options,
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols).where(lit(False))
        df = self.spark.read.load(paths, kind, schema, **options).selectExpr(
            *schema.names
        )
        # Spark writes an empty store code to the null partition. Store codes are never null, so restore the empty string.
        if filesystem.exists(
            self.spark, f"{paths[0]}/store=__HIVE_DEFAULT_PARTITION__"
        ):
            return df.fillna("", ["store"])
        return df


def _build_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Build a Parquet writer tuned for request body columns, which can hold megabytes of mostly repeated text.

    Small row groups limit the memory use of batch readers. Column statistics are disabled because the writer would
    hold two whole bodies per row group until it closes the file.
    """
    writer = df.write.format("parquet")
    for column in df.columns:
        if column.endswith("body"):
            options = {
                "compression": "zstd",
                "parquet.block.size": 1 << 20,
                "parquet.page.size.row.check.min": 1,
                f"parquet.enable.dictionary#{column}": False,
                f"parquet.column.statistics.enabled#{column}": False,
            }
            writer = writer.options(**options)
    return writer
