"""Utilities for cluster-wide scratch storage and concurrent Spark actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from shelfmark.sources.filesystem import TemporaryFolder, list_child_numbers

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a hidden directory in the warehouse."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark_context.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return f"{warehouse_dir}/_scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until its ``scratch_scope`` or the application ends."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Their tables cannot be read afterwards."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back, so it is computed only once.

    The table survives executor loss, and downstream queries get column pruning, filter pushdown and
    accurate size statistics for planning.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_by_step(frame: DataFrame, step: Column) -> dict[int, DataFrame]:
    """Materialize ``frame`` partitioned by ``step`` and return one DataFrame per step, in ascending order.

    Partitioning lets each step scan only its own rows.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.withColumn("step", step).write.partitionBy("step").parquet(path)
    step_ids = list_child_numbers(spark, path, "step=")
    return {
        step_id: spark.read.schema(frame.schema).parquet(f"{path}/step={step_id}")
        for step_id in step_ids
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left running.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
