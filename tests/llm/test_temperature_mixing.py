"""Tests for temperature mixing: exponent selection and per-source token budgets."""

import math
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate, groupby
from struct import pack, unpack

import pytest
import xxhash
from pyspark.sql.functions import col

from shelfmark.llm.queries import mix_sources
from shelfmark.llm.temperature_mixing import (
    MixtureConfig,
    choose_exponent,
    mix_documents,
    schedule_mix,
)
from tests.llm.support import (
    make_edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_DATA_CONF, bag, get_executed_plan, settings


def test_exponent_matches_hand_computed_values():
    # With sizes 100 and 900, an exponent of 1/2 gives weights of 1/4 and 3/4, and 2.5 epochs of the small source.
    sources = {100: 1, 900: 1}
    entropy = -(math.log2(0.25) / 4 + 3 * math.log2(0.75) / 4)
    assert choose_exponent(sources, MixtureConfig(entropy=entropy)) == pytest.approx(
        0.5
    )
    assert choose_exponent(
        sources, MixtureConfig(entropy=1, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        sources, MixtureConfig(entropy=1, max_epochs=9)
    ) == pytest.approx(0, abs=1e-6)
    assert choose_exponent(sources, MixtureConfig(entropy=0.1)) == 1
    assert choose_exponent(
        sources, MixtureConfig(entropy=1, max_epochs=1)
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)


@pytest.fixture(scope="module")
def lopsided(spark):
    source_expr = (
        "CASE WHEN id < 2400 THEN 'web' WHEN id < 2850 THEN 'books' END AS source"
    )
    return spark.range(3_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 50 AS length"
    )


def test_every_source_fills_its_budget_with_permuted_blocks(spark, lopsided):
    config = MixtureConfig(entropy=0.9, max_epochs=4, block_docs=16)
    schedule = schedule_mix(lopsided, config, tokens=col("length"))
    assert not any(
        node in get_executed_plan(schedule) for node in ("Python", "Arrow", "Pandas")
    )
    rows_by_source = defaultdict(list)
    for row in sorted(schedule.collect(), key=lambda row: row.source_offset):
        rows_by_source[row.source].append(row)
    sizes = dict(bag(lopsided.groupBy("source").sum("length")).elements())
    weights = {
        source: size ** rows_by_source["web"][0].exponent
        for source, size in sizes.items()
    }
    weights = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.9)

    for source, rows in rows_by_source.items():
        *offsets, sampled_tokens = accumulate((row.n_tokens for row in rows), initial=0)
        assert [row.source_offset for row in rows] == offsets
        assert sampled_tokens == pytest.approx(
            weights[source] * sum(sizes.values()), abs=25
        )
        sample_counts = Counter(row.doc_id for row in rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4
        blocks = [block for block, _ in groupby((row.epoch, row.block) for row in rows)]
        assert len(blocks) == len(set(blocks))
    first_epoch, second_epoch = (
        [row.doc_id for row in rows_by_source[None] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_schedule_matches_reference_implementation(spark):
    def xxhash64(*values: bytes) -> int:
        digest = reduce(
            lambda seed, value: xxhash.xxh64_intdigest(value, seed),
            [*values, pack("<i", 0)],
            42,
        )
        return unpack("<q", pack("<Q", digest))[0]

    # An exponent of 1/2 weights the 900- and 100-token sources 3/4 and 1/4. The source below stray_share keeps its 2 tokens.
    sources = {"web": range(450), "books": range(450, 500), "stray": [500]}
    budgets = [750, 250, 2]
    entropy = -(math.log2(0.25) / 4 + 3 * math.log2(0.75) / 4)
    expected = Counter()
    for (source, keys), budget in zip(sources.items(), budgets):
        blocks = {
            key: xxhash64(pack("<q", key)) % math.ceil(len(keys) / 8) for key in keys
        }
        sampling_order = sorted(
            (
                epoch,
                xxhash64(source.encode(), pack("<q", blocks[key]), pack("<i", epoch)),
                xxhash64(pack("<q", key)),
                key,
            )
            for epoch in range(4)
            for key in keys
        )
        expected.update(
            (key, epoch, 2 * position)
            for position, (epoch, *_, key) in enumerate(sampling_order[: budget // 2])
        )
    docs = table(
        spark,
        [
            (key, "two words", "en", source)
            for source, keys in sources.items()
            for key in keys
        ],
    )
    schedule = schedule_mix(
        docs, MixtureConfig(entropy=entropy, block_docs=8, stray_share=0.01)
    )
    assert bag(schedule, "doc_id", "epoch", "source_offset") == expected
    assert sorted(
        weight * 1_002 for (weight,) in bag(schedule, "weight")
    ) == pytest.approx(budgets[::-1])


def test_mix_depends_on_seed_but_not_partitioning(spark, lopsided):
    def collect_schedule(docs, seed):
        return bag(schedule_mix(docs, MixtureConfig(seed=seed), tokens=col("length")))

    baseline = collect_schedule(lopsided, 0)
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_schedule(lopsided.repartition(5), 0)
            == baseline
            != collect_schedule(lopsided, 1)
        )


def test_sample_mix_matches_corpus_token_count(spark, sample_dir):
    token_counts = {
        doc_id: len(words(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    schedule = mix_sources(spark, sample_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in schedule)
    assert sum(row.n_tokens for row in schedule) == pytest.approx(
        sum(token_counts.values()), rel=0.03
    )


def test_samples_edge_case_rows_with_all_columns_and_drops_zero_token_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (None, "no key"),
        (77, "said twice"),
        (77, "said twice"),
        (78, "", "en", "hollow"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed = mix_documents(docs, MixtureConfig(entropy=0, budget=2))
    assert mixed.columns == docs.columns
    assert bag(mixed, "doc_id", "epoch") == Counter(
        (row[0], "mine") for row in rows * 2 if words(row[1])
    )


def test_empty_table_produces_empty_mix(spark):
    assert mix_documents(table(spark, [])).collect() == []
