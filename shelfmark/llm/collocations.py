"""Mine collocations: frequent phrases whose parts rarely occur separately, such as names and fixed terms.

Collocations are candidates for merged tokens and help identify boilerplate in a corpus. Counts come from
``frequent_phrases``; scoring and ranking use joins over those counts and exact arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, row_number, struct, xxhash64

from shelfmark.llm.frequent_phrases import CountingConfig, count_frequent_phrases
from shelfmark.workspace import materialize

SCORE_SCALE = 1_000_000

_TOP_K_FAN_IN = 16


@dataclass(frozen=True)
class RankingConfig:
    """Settings for selecting the ``top`` phrases per language with at least ``min_words`` words.

    A phrase is dropped as a fragment if a longer phrase containing it accounts for at least ``fragment_percent``
    percent of its occurrences.
    """

    top: int = 2_000
    min_words: int = 2
    fragment_percent: int = 50

    def __post_init__(self):
        if self.top < 1 or self.min_words < 2:
            raise ValueError(
                "Expected a positive top, and phrases of at least two words."
            )


def mine_collocations(
    docs_df: DataFrame,
    counting: CountingConfig = CountingConfig(),
    ranking: RankingConfig = RankingConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the top collocations per ``lang`` with a 1-based ``rank``.

    Each two-way split of a ``phrase`` is scored as ``SCORE_SCALE * occurrences**2 / (left * right)``, rounded down,
    where left and right are the parts' ``left_occurrences`` and ``right_occurrences``. The phrase's ``score`` is the
    minimum over its splits, with ties going to the earliest split. Phrases are ranked by score descending, occurrences
    descending, then UTF-8 byte order. ``corpus_words`` is the total word count for the language.

    A null language is treated as 'und'. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored. Empty input returns no rows, and languages with no
    frequent phrases are omitted.
    """
    counts_df = materialize(
        count_frequent_phrases(docs_df, counting, text=text, lang=lang)
    )
    candidates_df = counts_df.where(col("n_words") >= ranking.min_words)
    subphrases_df = counts_df.where(col("n_words").between(1, counting.max_words - 1))
    scored_df = _find_weakest_splits(candidates_df, subphrases_df).join(
        _count_enclosing_phrases(candidates_df, ranking), ["lang", "phrase"], "left"
    )
    is_not_fragment = (
        f"enclosed IS NULL OR 100 * enclosed < {ranking.fragment_percent} * occurrences"
    )
    top_df = _top_k_per_language(scored_df.where(is_not_fragment), ranking.top)
    corpus_sizes_df = counts_df.where("n_words = 0").selectExpr(
        "lang", "occurrences AS corpus_words"
    )
    return top_df.join(corpus_sizes_df, "lang").select(
        "lang",
        "rank",
        "phrase",
        "occurrences",
        "left_occurrences",
        "right_occurrences",
        "corpus_words",
        "score",
    )


def _count_enclosing_phrases(
    candidates_df: DataFrame, ranking: RankingConfig
) -> DataFrame:
    """Return ``enclosed`` for each phrase: the highest occurrence count of any longer candidate containing it.

    Only one-word extensions need checking, since extending a phrase further cannot increase its count.
    """
    subphrase_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    enclosing_df = candidates_df.where(col("n_words") > ranking.min_words)
    by_subphrase = enclosing_df.selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "occurrences"
    ).groupBy("lang", "phrase")
    return by_subphrase.agg(F.max("occurrences").alias("enclosed"))


def _find_weakest_splits(
    candidates_df: DataFrame, subphrases_df: DataFrame
) -> DataFrame:
    """Return the lowest-scoring split of each candidate phrase.

    Every subphrase of a frequent phrase is also frequent, so the inner joins drop no rows.
    """
    splits_df = candidates_df.withColumn(
        "cut", expr("explode(sequence(1, n_words - 1))")
    )
    for side, word_count_expr in (("left", "cut"), ("right", "cut - n_words")):
        side_counts_df = subphrases_df.selectExpr(
            "lang", "phrase AS part", f"occurrences AS {side}_occurrences"
        )
        splits_df = splits_df.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {word_count_expr})")
        ).join(side_counts_df, ["lang", "part"])
    phrase_count, left_count, right_count = (
        f"CAST({prefix}occurrences AS decimal(19))"
        for prefix in ("", "left_", "right_")
    )
    scored_df = splits_df.withColumn(
        "score",
        expr(
            f"({phrase_count} * {phrase_count} * {SCORE_SCALE}) div ({left_count} * {right_count})"
        ),
    )
    weakest_split = F.min(
        struct("score", "cut", "occurrences", "left_occurrences", "right_occurrences")
    ).alias("weakest")
    return (
        scored_df.groupBy("lang", "phrase")
        .agg(weakest_split)
        .select("lang", "phrase", "weakest.*")
    )


def _top_k_per_language(phrases_df: DataFrame, top: int) -> DataFrame:
    """Select the ``top`` phrases per language.

    Ranking runs in rounds over progressively fewer hash buckets, so no task has to sort all of a language's phrases.
    """
    sort_keys = desc("score"), desc("occurrences"), "phrase"
    num_buckets = int(phrases_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), num_buckets)
        ).orderBy(*sort_keys)
        phrases_df = phrases_df.withColumn(
            "rank", row_number().over(window).cast("long")
        ).where(col("rank") <= top)
        if num_buckets == 1:
            return phrases_df
        num_buckets = math.ceil(num_buckets / _TOP_K_FAN_IN)
