"""Temperature-based source mixing: each source is weighted by its token share raised to a common exponent.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. The exponent is found by
bisection to meet a target entropy, subject to an epoch limit. Each source then fills its share of the token
budget with blocks of its documents, reshuffled every epoch. Only built-in Spark functions are used, and the
result is deterministic given the input rows and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, struct, when, xxhash64

from shelfmark.llm.expressions import count_words
from shelfmark.llm.prefix_sums import exclusive_prefix_sum, with_exclusive_prefix_sum
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps the number of passes over any source and takes precedence over ``entropy``. ``budget`` is the mixture size as
    a multiple of the corpus size. With ``fill_epochs`` it is only a lower bound: the mixture is as large as the weights
    allow within ``max_epochs``. Each block contains about ``block_docs`` documents from one source.

    The smallest sources, together holding at most ``stray_share`` of all tokens, are treated as *tiny*. They are
    neither downsampled nor upsampled, and are excluded when weighting the other sources. Otherwise a handful of
    documents would determine the exponent and shrink the whole mixture to stay within the epoch limit.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_docs: int = 128
    seed: int = 0
    fill_epochs: bool = False
    stray_share: float = 0.0

    def __post_init__(self):
        if not (
            0 <= self.entropy <= 1
            and 0 < self.budget <= self.max_epochs
            and self.block_docs > 0
        ):
            raise ValueError(
                "Expected entropy in [0, 1], 0 < budget <= max_epochs and block_docs > 0."
            )
        if not 0 <= self.stray_share < 1:
            raise ValueError("Expected stray_share in [0, 1).")


def schedule_mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    Columns: ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``block``, ``source_offset`` (tokens sampled
    from the source before this row), ``progress`` (that offset as a fraction of the source's budget; sorting by it
    interleaves the sources by weight), the source's ``weight`` and the ``exponent``. Each source meets its budget to
    within half a document. ``tokens`` is the token count per document and defaults to the word count of ``text``.

    Null is a valid source or key. Documents with no tokens are never sampled, and long documents are never truncated.
    Sources of equal size get equal weights, and hash ties are broken by key. Rows with duplicate keys within a source
    are treated as one document, with their token counts summed. Other columns are ignored, and empty input produces
    empty output.
    """
    tokens = count_words(col("text")) if tokens is None else tokens.cast("long")
    doc_sizes = docs.select(
        col(key).alias("doc_id"), col(source).alias("source"), tokens.alias("n_tokens")
    )
    doc_sizes = doc_sizes.groupBy("doc_id", "source").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes.where("n_tokens > 0"))
    source_weights = _compute_source_weights(doc_sizes, config)

    doc_hash = xxhash64("doc_id", lit(config.seed))
    doc_blocks = skew_join(
        doc_sizes,
        source_weights.select("source", "blocks"),
        ["source"],
        nulls_match=True,
    ).select(
        *doc_sizes.columns,
        doc_hash.alias("draw"),
        pmod(doc_hash, col("blocks")).alias("block"),
    )
    doc_offsets = doc_blocks.withColumn(
        "inside",
        exclusive_prefix_sum("n_tokens", ["source", "block"], ["draw", "doc_id"]),
    )
    schedule = skew_join(
        doc_offsets,
        _permute_blocks(doc_blocks, source_weights, config.seed),
        ["source", "block"],
        nulls_match=True,
    )
    return schedule.where("block_offset + inside + n_tokens / 2 <= budget").selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "block_offset + inside AS source_offset",
        "(block_offset + inside) / budget AS progress",
        "weight",
        "exponent",
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, once for each time ``schedule_mix`` samples them."""
    schedule = schedule_mix(docs, config, tokens=tokens, source=source, key=key).select(
        "doc_id", "source"
    )
    keyed_docs = docs.select(
        col(key).alias("doc_id"), col(source).alias("source"), struct("*").alias("row")
    )
    # Use a shuffle hash join to avoid sorting the wide rows.
    sampled = skew_join(
        keyed_docs,
        materialize(schedule).hint("shuffle_hash"),
        ["doc_id", "source"],
        nulls_match=True,
    )
    return sampled.select("row.*")


def choose_exponent(sources_by_size: Mapping[int, int], config: MixtureConfig) -> float:
    """Return the highest exponent that meets the target entropy, raised if necessary to respect ``max_epochs``.

    ``sources_by_size`` maps each token count to the number of sources of that size.
    """
    if len(sources_by_size) <= 1:
        return 1.0
    total_tokens = _normalization_constant(sources_by_size, 1)
    min_size = min(sources_by_size)

    def is_below_target_entropy(exponent: float) -> bool:
        normalizer = _normalization_constant(sources_by_size, exponent)
        weights = (
            (size**exponent / normalizer, count)
            for size, count in sources_by_size.items()
        )
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy < config.entropy * math.log(sum(sources_by_size.values()))

    def is_within_max_epochs(exponent: float) -> bool:
        sampled_tokens = (
            config.budget
            * total_tokens
            * min_size**exponent
            / _normalization_constant(sources_by_size, exponent)
        )
        return sampled_tokens <= config.max_epochs * min_size

    return max(
        _bisect_min_exponent(is_below_target_entropy),
        _bisect_min_exponent(is_within_max_epochs),
    )


def _normalization_constant(
    sources_by_size: Mapping[int, int], exponent: float
) -> float:
    return math.fsum(count * size**exponent for size, count in sources_by_size.items())


def _drop_tiny_sources(
    sources_by_size: Mapping[int, int], max_share: float
) -> dict[int, int]:
    sizes = sorted(sources_by_size)
    threshold = max_share * _normalization_constant(sources_by_size, 1)
    cumulative_tokens = accumulate(size * sources_by_size[size] for size in sizes)
    return {
        size: sources_by_size[size]
        for size, tokens in zip(sizes, cumulative_tokens)
        if tokens > threshold
    }


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the lowest exponent that satisfies the monotonic ``predicate``. Return 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_weights(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``weight``, token ``budget``, and number of ``epochs`` and ``blocks``.

    Only the distinct source sizes are collected to the driver. A corpus of ``t`` tokens has fewer than ``sqrt(2t)``
    of them, regardless of the number of sources.
    """
    totals = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("size"), F.count("*").alias("docs")
        )
    )
    sources_by_size = dict(totals.groupBy("size").count().collect())
    eligible_by_size = _drop_tiny_sources(sources_by_size, config.stray_share)
    exponent = choose_exponent(eligible_by_size, config)
    min_size = min(eligible_by_size, default=1)
    scale = (
        config.budget
        * _normalization_constant(eligible_by_size, 1)
        / (_normalization_constant(eligible_by_size, exponent) or 1)
    )
    tiny_source_epochs = config.max_epochs if config.fill_epochs else config.budget

    def compute_budget(size: Column | int) -> Column | float:
        if config.fill_epochs:
            # The smallest source reaches max_epochs first. This form keeps its budget numerically exact, and
            # every budget exact when the exponent is 1.
            return (min_size / size) ** (1 - exponent) * size * config.max_epochs
        return size**exponent * scale

    budget = when(col("size") < min_size, col("size") * tiny_source_epochs).otherwise(
        compute_budget(col("size"))
    )
    tiny_source_tokens = _normalization_constant(
        sources_by_size, 1
    ) - _normalization_constant(eligible_by_size, 1)
    weight = budget / (
        tiny_source_tokens * tiny_source_epochs
        + math.fsum(
            compute_budget(size) * eligible_by_size[size] for size in eligible_by_size
        )
    )
    return broadcast_if_small(
        totals.select(
            "source",
            lit(exponent).alias("exponent"),
            weight.alias("weight"),
            budget.alias("budget"),
            ceil(budget / col("size")).cast("int").alias("epochs"),
            ceil(col("docs") / config.block_docs).alias("blocks"),
        )
    )


def _permute_blocks(
    doc_blocks: DataFrame, source_weights: DataFrame, seed: int
) -> DataFrame:
    """Permute each source's blocks per epoch and keep those whose ``block_offset`` is within the source's budget."""
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epoch_blocks = skew_join(
        blocks, source_weights, ["source"], nulls_match=True
    ).selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
    sort_keys = ["epoch", xxhash64("source", "block", "epoch", lit(seed)), "block"]
    return with_exclusive_prefix_sum(
        epoch_blocks, ["source"], sort_keys, "block_tokens", "block_offset"
    ).where("block_offset < budget")
