"""Read corpus tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding, label),
    ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``labels`` (doc_id, quality).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
