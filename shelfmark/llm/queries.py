"""Queries that apply each corpus operator to a full table and return results that can be audited row by row."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, log, replace, when

from shelfmark.llm import quality_rules, training_shards, warc_bundles
from shelfmark.llm.chat_format import (
    decode_conversations,
    digest_conversations,
    format_conversations,
)
from shelfmark.llm.collocations import RankingConfig, mine_collocations
from shelfmark.llm.compression_classifier import TrainingConfig, train_classifier
from shelfmark.llm.corpus import read_table
from shelfmark.llm.embedding_dedup import (
    SimilaritySearchConfig,
    find_similar_embeddings,
)
from shelfmark.llm.frequent_phrases import CountingConfig
from shelfmark.llm.kd_sharding import assign_shards
from shelfmark.llm.license_scan import scan_licenses
from shelfmark.llm.license_templates import LICENSE_NAMES, STANDARD_TEMPLATES
from shelfmark.llm.merkle_manifest import build_manifest, leaf_digest
from shelfmark.llm.merkle_proofs import (
    compute_root_from_proof,
    proof_digest,
    build_inclusion_proofs,
)
from shelfmark.llm.minhash_dedup import MinHashConfig, find_near_duplicates
from shelfmark.llm.packing import PackingConfig, pack_documents
from shelfmark.llm.quality_cascade import evaluate_documents
from shelfmark.llm.temperature_mixing import MixtureConfig, schedule_mix
from shelfmark.sources.outputs import Outputs

ROW_OVERHEAD_BYTES = 16

# DuckDB reference query for ``evaluate_quality``.
QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, first, array_to_string(words[first:first + 7], ' ') AS wording
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS first FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(string_split(body, chr(10))) AS n_lines,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded,
           len(worded) - len(list_distinct(worded)) AS n_dup_lines,
           len([place FOR place IN range(1, len(words)) IF words[place] = words[place + 1]]) AS n_echoes,
           coalesce(covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed OR 2 * n_dup_lines > n_lines OR 2 * n_echoes > n_words OR 10 * n_symbols > n_words
            OR 2 * greatest(n_capitals, n_digits) > word_chars
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words) AS kept
FROM measured
"""

# DuckDB reference query for ``rank_collocations``. It counts every phrase exhaustively.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
                 )) AS piece
          FROM documents)
), counts AS (
    SELECT lang, array_to_string(words[first:first + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM pieces), range(1, 4) AS sizes(size)
    WHERE first + size - 1 <= len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts WHERE f >= 10)
), scored AS (
    SELECT lang, phrase, a, l, r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, phrase AS head, f AS l FROM counts) USING (lang, head)
    JOIN (SELECT lang, phrase AS rest, f AS r FROM counts) USING (lang, rest)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, part AS phrase, max(a) AS longer FROM (SELECT lang, a, unnest([head, rest]) AS part FROM cuts)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
LEFT JOIN enclosed USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE longer IS NULL OR 100 * longer < 50 * a
QUALIFY rank <= 2000
"""


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes and split on language, source and length."""
    doc_sizes = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        f"nvl(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
    )
    return assign_shards(
        doc_sizes, ["lang", "source", log("size")], "size", shards=shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def group_similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    config: SimilaritySearchConfig = SimilaritySearchConfig(cosine=0.93),
) -> DataFrame:
    """Return each embedding's group and its number of near-duplicates with the same label."""
    return find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), config, label="label"
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    rules = quality_rules
    metrics = [
        rules.N_WORDS,
        rules.WORD_CHARS,
        rules.N_SYMBOLS,
        rules.N_DUP_LINES,
        rules.N_REPEAT_WORDS,
    ]
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents"), rules.STANDARD_RULES, report=metrics
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return evaluated.select(
        "doc_id",
        *(metric.name for metric in metrics),
        (
            rules.TOO_SHORT.rejects(n_words)
            | rules.REPETITIVE.rejects(n_repeated, n_words)
        ).alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write the pages to the WARC archive ``pages_archive``, then read it back and return the record metadata."""
    archive_dir = Outputs(spark, out_dir).path("pages_archive")
    pages = read_table(spark, data_dir, "pages")
    index = warc_bundles.write_archive(
        pages, archive_dir, captured_at=captured_at or datetime.now(UTC)
    )
    return warc_bundles.read_records(index, archive_dir, with_payload=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    config: MinHashConfig = MinHashConfig(shingle_words=3, threshold=0.85),
) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config)


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations with loss on assistant text only, then decode the token ids and hash the result."""
    return digest_conversations(
        decode_conversations(format_conversations(turns, loss_on_turn_end=False))
    )


def store_training_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shuffle_key: str = "epoch-0",
) -> DataFrame:
    """Write the documents to ``training_shards``, then read them back and return each slot with its CRC-32."""
    shards_dir = Outputs(spark, out_dir).path("training_shards")
    docs = read_table(spark, data_dir, "documents")
    index = training_shards.write_training_shards(
        docs, shards_dir, shuffle_key=shuffle_key
    )
    stored = training_shards.read_training_shards(spark, shards_dir)
    return index.join(stored.selectExpr("slot", "crc32(ids) AS ids_crc32"), "slot")


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    config: MixtureConfig = MixtureConfig(entropy=0.999),
) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mixture with source weights as uniform as four epochs allow."""
    return schedule_mix(read_table(spark, data_dir, "documents"), config)


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score. The ``base`` columns cover only mentions of a license name."""
    name_template_ids = [
        STANDARD_TEMPLATES.index(template) for template in LICENSE_NAMES
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), STANDARD_TEMPLATES
    )
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(name_template_ids)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def pack_corpus(
    spark: SparkSession,
    data_dir: str,
    config: PackingConfig = PackingConfig(window=1024, end_id=0),
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), config, with_ids=False
    )


def rank_collocations(
    spark: SparkSession,
    data_dir: str,
    counting_config: CountingConfig = CountingConfig(),
    ranking_config: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Return the top collocations per language, with counts of the phrase (``a``), its parts and all words (``n``)."""
    column_mapping = {
        "occurrences": "a",
        "left_occurrences": "l",
        "right_occurrences": "r",
        "corpus_words": "n",
    }
    return mine_collocations(
        read_table(spark, data_dir, "documents"), counting_config, ranking_config
    ).withColumnsRenamed(column_mapping)


def score_quality(
    spark: SparkSession, data_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Predict each document's probability of being high quality. A third are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 3 = 1")
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out), config
    )
    return classifier.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def audit_manifest(spark: SparkSession, data_dir: str, arity: int = 3) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies.

    To demonstrate tamper detection, documents whose id has an even CRC-32 (about half) are verified with their line
    feeds removed.
    """
    metadata_cols = ["doc_id", "source", "lang", "n_chars"]
    text = col("text")
    altered_leaf = when(
        expr("crc32(string(doc_id)) % 2 = 0"),
        leaf_digest(*metadata_cols, replace(text, lit("\n"))),
    )
    docs = read_table(spark, data_dir, "documents")
    proofs = build_inclusion_proofs(
        build_manifest(
            docs,
            [*metadata_cols, text],
            arity=arity,
            keep=[altered_leaf.alias("altered_leaf")],
        )
    )
    return proofs.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(col("proof")).alias("proof_sha256"),
        compute_root_from_proof(
            coalesce("row.altered_leaf", "leaf"), col("proof")
        ).alias("folded_root"),
    ).withColumn("verified", expr("folded_root = root"))
