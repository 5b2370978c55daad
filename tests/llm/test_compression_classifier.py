"""Tests for the compression classifier: held-out accuracy, calibration and score invariance."""

import math
import zlib
from random import Random
from statistics import fmean

import pytest
import zstandard

from shelfmark.llm.compression_classifier import (
    CompressionClassifier,
    TrainingConfig,
    fit_logistic_curve,
    train_classifier,
)
from shelfmark.llm.queries import score_quality
from tests.llm.support import (
    make_edge_case_documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import LARGE_DATA_CONF, bag, get_executed_plan, settings

LABEL_SCHEMA = "doc_id long, quality int"


def spam(seed: int, words: int) -> str:
    """Generate synthetic spam text."""
    return " ".join(
        Random(seed).choices(
            "BUY NOW!!! CHEAP $$$ CLICK HERE WINNER FREE >>> 100%".split(), k=words
        )
    )


EXAMPLE_DOCS = [
    (doc_id, (prose if doc_id % 4 else spam)(doc_id, 200)) for doc_id in range(120)
]
QUALITY_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        table(spark, EXAMPLE_DOCS), table(spark, QUALITY_LABELS, LABEL_SCHEMA)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = score_quality(spark, data_dir).collect()
    assert sorted((row.doc_id,) for row in scored_rows) == sorted(
        read_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    test_set = [
        (row, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    for target_class in (0, 1):
        assert (
            fmean(
                row.predicted == target_class
                for row, label in test_set
                if label == target_class
            )
            > 0.9
        )
    assert fmean((row.score - label) ** 2 for row, label in test_set) < 0.02
    assert fmean(row.score - label for row, label in test_set) == pytest.approx(
        0, abs=0.02
    )


def test_scores_ignore_held_out_labels_and_metadata(spark, tmp_path_factory):
    def compute_scores(docs, labels):
        data_dir = tmp_path_factory.mktemp("corpus")
        write_table(data_dir, "labels", labels, LABEL_SCHEMA)
        return bag(score_quality(spark, write_table(data_dir, "documents", docs)))

    flipped_labels = [
        (doc_id, 1 - label if zlib.crc32(b"%d" % doc_id) % 3 == 1 else label)
        for doc_id, label in QUALITY_LABELS
    ]
    assert compute_scores(EXAMPLE_DOCS, QUALITY_LABELS) == compute_scores(
        [(*row, "fr", f"site {row[0] % 4}") for row in EXAMPLE_DOCS], flipped_labels
    )


def test_advantage_equals_bytes_saved_per_input_byte(spark, classifier):
    def get_compressed_size(dictionary: bytes, text: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(
                classifier.level, zstd_dict, write_dict_id=False
            ).compress(text.encode())
        )

    for row in classifier.score(
        table(spark, [(1, prose(500, 200)), (2, spam(501, 200))])
    ).collect():
        bytes_saved = get_compressed_size(
            classifier.bad, row.text
        ) - get_compressed_size(classifier.good, row.text)
        assert row.advantage == pytest.approx(bytes_saved / len(row.text), abs=0.02)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-classifier.slope * row.advantage - classifier.intercept))
        )
        assert (row.score > 0.5) == (row.doc_id == 1)


def test_scores_full_text_regardless_of_length(spark, classifier):
    texts = [
        prose(1_000, 300),
        prose(1_001, 60_000),
        f"{prose(1_002, 1_000)} {spam(1_003, 60_000)}",
    ]
    scored_df = classifier.score(table(spark, enumerate(texts)))
    short_doc, long_doc, mostly_spam_doc = sorted(scored_df.collect())
    assert long_doc.advantage == pytest.approx(short_doc.advantage, rel=0.3)
    assert mostly_spam_doc.score < 0.5 < long_doc.score
    plan = get_executed_plan(scored_df.where("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_preserves_edge_case_rows_and_scores_identical_texts_equally(spark, classifier):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *make_edge_case_documents(),
                *make_edge_case_documents()[:3],
                (None, "no key"),
            ],
        )
    )
    scored_df = classifier.score(docs_df)
    assert bag(scored_df.drop("score", "advantage")) == bag(
        docs_df.drop("score", "advantage")
    )
    scores = dict(bag(scored_df, "text", "score").keys())
    assert len(scores) == len(bag(scored_df, "text", "score")) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None]
        == scores[""]
        == pytest.approx(1 / (1 + math.exp(-classifier.intercept)))
    )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, classifier):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [*EXAMPLE_DOCS, *EXAMPLE_DOCS[:9], (200, "x"), (201, "y"), (None, "z")],
        )
    )
    invalid_labels = [(200, 0), (200, 1), (201, None), (201, 7), (None, 1), (999, 0)]
    labels_df = with_conflicting_columns(
        table(spark, QUALITY_LABELS * 2 + invalid_labels, LABEL_SCHEMA)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            train_classifier(docs_df.repartition(5), labels_df.repartition(4))
            == classifier
        )


def test_training_respects_sample_and_dictionary_size_limits(spark):
    docs_df = table(spark, EXAMPLE_DOCS)
    labels_df = table(spark, QUALITY_LABELS, LABEL_SCHEMA)
    small_sample_model = train_classifier(
        docs_df, labels_df, TrainingConfig(sample_docs=6)
    )
    assert (
        0
        < sum(text[:60].encode() in small_sample_model.good for _, text in EXAMPLE_DOCS)
        <= 6
    )
    assert (
        len(
            train_classifier(
                docs_df, labels_df, TrainingConfig(dictionary_bytes=2_000)
            ).good
        )
        <= 2_000
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), (QUALITY_LABELS[1:4], 0.8), ([(500, 0), (501, 1), (502, 1)], 0.6)],
)
def test_scores_fall_back_to_class_prior_without_training_signal(spark, labels, score):
    docs_df = table(spark, [*EXAMPLE_DOCS[:8], (500, None), (501, ""), (502, None)])
    model = train_classifier(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 11
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        train_classifier(table(spark, []), table(spark, [], LABEL_SCHEMA))
        .score(table(spark, []))
        .collect()
        == []
    )


def test_logistic_fit_corrects_for_class_sampling_bias():
    rng = Random(0)
    values = [rng.gauss(0, 0.1) for _ in range(40_000)]
    points = [
        (value, int(rng.random() < 1 / (1 + math.exp(-20 * value - 2))))
        for value in values
    ]
    negatives, positives = (
        [point for point in points if point[1] == label] for label in (0, 1)
    )
    assert fit_logistic_curve(
        negatives + positives[: len(negatives)], {0: len(negatives), 1: len(positives)}
    ) == pytest.approx((20, 2), rel=0.05)
    assert 0 < fit_logistic_curve([(-1.0, 0), (1.0, 1)], {0: 1, 1: 1})[0] < 1


def test_save_and_load_round_trip(spark, classifier, out_dir):
    classifier.save(spark, out_dir)
    assert CompressionClassifier.load(spark, out_dir) == classifier
