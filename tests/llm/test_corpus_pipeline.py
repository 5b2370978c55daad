"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.workspace import materialize
from tests.llm.support import (
    replace_random_words,
    prose,
    table,
    encode_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import bag


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (i, prose(i, 150), "en", "web" if i < 60 else "books", 0) for i in range(80)
    ]
    duplicates = [
        (100, clean[0][1], None, None, None),
        (101, replace_random_words(clean[1][1], 1, 2), "en", "web", 0),
    ]
    low_quality = [(200, None), (201, "too short"), (202, "buy now " * 50)]
    data_dir = write_table(tmp_path, "documents", clean + duplicates + low_quality)

    docs, ids_by_stage = table(spark, clean + duplicates + low_quality), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        docs = materialize(result)
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in bag(docs, "doc_id").elements())
        )
    filtered_ids, deduplicated_ids, mixed_ids = ids_by_stage
    assert filtered_ids == [*range(80), 100, 101] and deduplicated_ids == list(
        range(80)
    )
    assert len(set(mixed_ids)) == len(mixed_ids) == 64 and set(range(60, 80)) < set(
        mixed_ids
    )

    packed = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    assert bag(packed) == {
        (doc_id, len(encode_text(clean[doc_id][1])) + 1): 1 for doc_id in mixed_ids
    }


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ({"web": 102, "books": 100}, {"web": 102, "books": 100}),
        # Weights of 0.5186 and 0.4814 have an entropy of 0.999.
        ({"web": 130, "books": 100}, {"web": 108, "books": 100}),
        ({"web": 199, None: 1}, {"web": 199, None: 1}),
        (
            dict.fromkeys("abcd", 1_000) | {None: 1},
            dict.fromkeys("abcd", 1_000) | {None: 1},
        ),
        (
            {"web": 130, "books": 100, "typo": 2, None: 1},
            {"web": 108, "books": 100, "typo": 2, None: 1},
        ),
    ],
)
def test_mixing_downsamples_only_as_much_as_weights_require(spark, sizes, kept):
    rows = [
        (i, prose(i, 10), "en", source)
        for i, source in enumerate(Counter(sizes).elements())
    ]
    mixed = corpus_pipeline.even_out_sources(spark, table(spark, rows), "").collect()
    assert Counter(row.source for row in mixed) == kept
    assert len({row.doc_id for row in mixed}) == len(mixed)


@pytest.mark.parametrize(
    ("name", "possible"),
    [
        ("quality_rules", [[None, 1, 1, 2]]),
        ("minhash_near_dedup", [[None, 1, 2, 3, 4]]),
        ("temperature_mixing", [[2], [None, 2], [1, 1, 2], [None, 1, 1, 2]]),
        ("packing", [[None, 1, 1, 2, 3, 4]]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, name, possible
):
    rows = [
        (None, prose(0, 30)),
        (1, prose(1, 30)),
        (1, prose(1, 30)),
        (2, prose(2, 30_000)),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        result = result.where("start = 0")
    else:
        assert result.columns == docs.columns
    assert bag(result, "doc_id") in [
        Counter((doc_id,) for doc_id in expected_ids) for expected_ids in possible
    ]


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", [(1, None), (2, "")])
        ).collect()
        == []
    )
