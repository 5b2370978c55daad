"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next stage's ``docs``.
Every stage except the last preserves the input columns, including any extra ones. All stages process texts of any
length without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.corpus import read_table
from shelfmark.llm.minhash_dedup import MinHashConfig, drop_near_duplicates
from shelfmark.llm.packing import PackingConfig, pack_documents
from shelfmark.llm.quality_cascade import filter_documents
from shelfmark.llm.quality_rules import STANDARD_RULES
from shelfmark.llm.temperature_mixing import MixtureConfig, mix_documents
from shelfmark.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the standard quality rules.

    Null and empty texts are dropped as too short. Nulls in other columns are ignored, and duplicate rows get the same
    result.
    """
    return filter_documents(docs, STANDARD_RULES)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Duplicate rows are reduced to one. Documents with a null id or no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, in which the sources are nearly balanced.

    Sources that are already balanced enough are kept in full. So are the smallest sources, up to a combined 5% of the
    tokens, and no other source is downsampled to match them. Rebalancing stops before it drops more than 20% of the
    tokens.

    A null source is treated as its own source, and ties are broken by a hash of the id. Documents with no words are
    dropped. Rows that share an id within a source are kept or dropped together.
    """
    return mix_documents(
        docs,
        MixtureConfig(
            entropy=0.999, max_epochs=1, budget=0.8, fill_epochs=True, stray_share=0.05
        ),
    )


def pack_into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens, returning the document chunks and their token ids.

    Documents are ordered by id, nulls first, with ties broken by content. Duplicate rows are packed separately, and
    null text is treated as empty.
    """
    return pack_documents(docs, PackingConfig(window=1024))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("temperature_mixing", even_out_sources),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
