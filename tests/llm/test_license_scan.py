"""Tests for token automata and license scanning. All copyright holders named here are fictional."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.llm.license_scan import scan_licenses
from shelfmark.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from shelfmark.llm.queries import label_licenses
from shelfmark.llm.token_automata import TokenAutomaton, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import bag

LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

NESTED_TEMPLATE = "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>> <<var;words=2>> d"


def compute_expected_mentions(docs: list[tuple]) -> dict[tuple, int]:
    expected = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        mentions = {
            start: label
            for label, name in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        span = (min(mentions, default=None), max(mentions, default=None))
        expected[
            doc_id,
            len(words),
            len(mentions),
            *span,
            ",".join(sorted(set(mentions.values()))),
        ] = 1
    return expected


@given(st.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    expected, last_end = [], 0
    for start in range(len(letters)):
        ends = [
            end
            for end in range(len(letters) + 1)
            if re.fullmatch("a(bc?b)?.{1,2}d", letters[start:end])
        ]
        if ends and ends[-1] > last_end:
            last_end = ends[-1]
            expected.append((start, last_end - start))
    assert (
        list(TokenAutomaton(NESTED_TEMPLATE).matches(split_words(" ".join(letters))))
        == expected
    )


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>> b", "a <<endOptional>>", "<<var>>", "a <<other>>"]
)
def test_rejects_malformed_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton(markup)


def test_every_template_matches_its_own_text_but_not_altered_text(spark):
    def render_template(markup: str, optional_repl: str) -> str:
        return re.sub(
            "<<var.*?>>",
            "Exampleton",
            re.sub("(?s)<<beginOptional>>(.*?)<<endOptional>>", optional_repl, markup),
        )

    docs, expected = [], {}
    for template_id, template in enumerate(STANDARD_TEMPLATES):
        longest, shortest = render_template(template.markup, r" \1 "), render_template(
            template.markup, " "
        )
        words = [word.decode() for word in split_words(shortest)]
        altered = " ".join([words[0], "not", *words[1:]])
        for text, should_match in (
            (longest.upper(), True),
            ("\n * ".join(words), True),
            (altered, False),
        ):
            expected[len(docs)] = (template_id, should_match)
            docs.append(
                (len(docs), f"{prose(template_id, 20)} {text} {prose(template_id, 9)}")
            )
    for row in scan_licenses(table(spark, docs)).collect():
        template_id, should_match = expected[row.doc_id]
        assert [
            match.first_word for match in row.matches if match.template == template_id
        ] == [20] * should_match


@pytest.mark.parametrize("length", [13, 2_000])
def test_consecutive_licenses_match_separately_for_any_holder_length(spark, length):
    holder = " ".join(["Exampleton"] * length)
    texts = {
        template_id: re.sub(
            "<<.*?>>",
            " ",
            re.sub(
                "<<var.*?>>", "work", re.sub('<<var;name="holders?">>', holder, markup)
            ),
        )
        for template_id, (_, _, markup) in enumerate(STANDARD_TEMPLATES)
        if "holder" in markup
    }
    rows = scan_licenses(
        table(
            spark,
            [(template_id, f"{text} {text}") for template_id, text in texts.items()],
        )
    ).collect()
    assert sorted(label for row in rows for label in row.labels) == [
        "bsd-2-clause",
        "bsd-3-clause",
        "isc",
        "mit",
    ]
    for row in rows:
        n_words = len(split_words(texts[row.doc_id]))
        assert [(match.first_word, match.n_words) for match in row.matches] == [
            (0, n_words),
            (n_words, n_words),
        ]


@given(st.text("abcd", min_size=30, max_size=120))
def test_unbounded_variable_matches_lazily_up_to_next_literal(letters):
    expected, last_end = [], 0
    for start in range(len(letters)):
        if (
            match := re.match("ab.+?c.+?da", letters[start:])
        ) and start + match.end() > last_end:
            last_end = start + match.end()
            expected.append((start, match.end()))
    assert (
        list(
            TokenAutomaton("a b <<var>> c <<var>> d a").matches(
                split_words(" ".join(letters))
            )
        )
        == expected
    )


def test_match_does_not_span_two_altered_licenses():
    (markup,) = (
        markup
        for label, _, markup in STANDARD_TEMPLATES
        if label == "mit" and "holder" in markup
    )
    work = 'this software and associated documentation files (the "Software")'
    text = re.sub(
        "<<.*?>>",
        " ",
        re.sub("<<var.*?>>", "Software", markup.replace('<<var;name="work">>', work)),
    )
    altered = text.replace("WITHOUT WARRANTY", "WITH WARRANTY"), text.replace(
        "and/or sell", "but never sell"
    )
    words = split_words(f" {prose(1, 5_000)} ".join(altered))
    automaton = TokenAutomaton(markup)
    assert list(automaton.matches(words)) == []
    assert list(automaton.matches(words + split_words(text))) == [
        (len(words), len(split_words(text)))
    ]


def test_repeated_prefixes_do_not_cause_quadratic_scan():
    automaton = TokenAutomaton("a b <<var>> c")
    prefixes = [b"a", b"b"] * 20_000
    assert list(automaton.matches(prefixes)) == []
    assert list(automaton.matches([*prefixes, b"c"])) == [(0, 40_001)]


def test_sample_license_mentions_match_naive_search(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    assert bag(
        label_licenses(spark, sample_dir), *BASE_COLUMNS
    ) == compute_expected_mentions(docs)


def test_labels_known_examples_and_edge_case_documents(spark, tmp_path):
    texts = [
        "MIT_License; mit\nlicense. Apache-License. Licensed under CC BY-NC 4.0.",
        "Released under the terms of the GNU Lesser General Public License",
        "commit license, mit licensed, MİT license, mit\N{NO-BREAK SPACE}license",
        f"{prose(1, 50_000)} the MIT License",
        *EDGE_CASE_TEXTS,
    ]
    result = label_licenses(spark, write_table(tmp_path, "documents", enumerate(texts)))
    assert bag(result, *BASE_COLUMNS) == compute_expected_mentions(
        list(enumerate(texts))
    )
    assert [row[1:] for row in sorted(bag(result, "doc_id", "labels", "score"))] == [
        ("apache,cc-by-nc,mit", 0.8),
        ("gpl,lgpl", 0.8),
        ("", 0),
        ("mit", 0.5),
        *[("", 0)] * len(EDGE_CASE_TEXTS),
    ]


def test_handles_custom_templates_null_keys_duplicate_rows_and_conflicting_columns(
    spark,
):
    templates = [LicenseTemplate("own", 1.0, 'Свободно для <<var;name="whom">> всегда')]
    docs = with_conflicting_columns(
        table(spark, [(None, "Свободно для всех нас всегда")] * 2)
    )
    assert bag(scan_licenses(docs, templates), "doc_id", "labels", "score") == {
        (None, ("own",), 1.0): 2
    }


def test_empty_table_has_no_licenses(spark):
    assert scan_licenses(table(spark, [])).collect() == []
