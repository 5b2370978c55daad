"""Tests for tokenization, prefix sums, Bloom filters and shared file I/O."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm import bloom_filter
from shelfmark.llm.prefix_sums import with_exclusive_prefix_sum
from shelfmark.llm.tokenization import Encoder
from shelfmark.sources.shared_files import create_file, open_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    plain_tokenizer,
    read_rows,
    encode_text,
    get_vocabulary_path,
)
from tests.support import LARGE_DATA_CONF, bag
from tests.support import settings as spark_settings


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "\xa0", "\x85", "the", "12", "<|endoftext|>"]
        )
    )
)
def test_fast_encoder_matches_tokenizers_on_arbitrary_text(encoder, fragments):
    text = "".join(fragments)
    expected = plain_tokenizer().encode(text, add_special_tokens=False)
    ids, offsets = encoder.encode_with_offsets(text)
    assert (ids.tolist(), list(map(tuple, offsets))) == (expected.ids, expected.offsets)
    assert encoder.decode(ids) == text


def test_fast_encoder_matches_tokenizers_on_sample_and_long_repetitive_text(
    encoder, sample_root
):
    texts = [
        text for (text,) in read_rows(str(sample_root / "sf0.001"), "documents", "text")
    ]
    for text in [*texts, *EDGE_CASE_TEXTS, " " * 1_200_000 + "x", "ab" * 50_000]:
        assert encoder.encode_document(text, 0).tolist() == [*encode_text(text), 0]


def test_other_vocabulary_types_fall_back_to_tokenizers():
    vocabulary_path = get_vocabulary_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(vocabulary_path))
        .encode("Some  WORDS here", add_special_tokens=False)
        .ids
    )
    assert Encoder(str(vocabulary_path)).encode_document(
        "Some  WORDS here", 7
    ).tolist() == [*expected, 7]


def test_prefix_sums_span_range_partitions_and_treat_null_as_a_group(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 'few', NULL) AS kind", "id % 7 AS amount"
    )
    with spark_settings(spark, LARGE_DATA_CONF):
        sums = dict(
            bag(
                with_exclusive_prefix_sum(df, ["kind"], ["id"], "amount", "before"),
                "id",
                "before",
            ).elements()
        )
    for group_ids in (range(0, 600, 3), [i for i in range(600) if i % 3]):
        assert [sums[i] for i in group_ids] == [
            *accumulate((n % 7 for n in group_ids[:-1]), initial=0)
        ]


@pytest.mark.parametrize(("max_words", "most_suspects"), [(1_000, 600), (2, 5_001)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(bloom_filter, "MAX_WORDS", max_words)
    df = spark.range(5_001).selectExpr("int(nullif(id, 5000)) AS word")
    candidates, non_matches = map(
        bag, bloom_filter.split_by_bloom_filter(df, "word", spark.range(0, 5_000, 10))
    )
    assert candidates + non_matches == bag(df)
    assert (
        all((key,) in candidates for key in range(0, 5_000, 10))
        and len(candidates) <= most_suspects
    )


def test_create_file_is_atomic(tmp_path):
    uri = f"file:{tmp_path}/a folder/data.zst"
    with pytest.raises(OSError, match="executor lost"), create_file(uri) as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "a folder" / "data.zst").exists()
    with create_file(uri) as file:
        file.write(b"whole")
    assert open_file(uri).read() == b"whole"
