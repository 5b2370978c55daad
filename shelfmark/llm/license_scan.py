"""Detect license texts, notices and names in documents by matching marked-up templates.

A template matches when all of its mandatory text appears exactly. Its variable regions may contain any words, and its
optional regions may be absent. Spark first prefilters on a small set of keywords, at least one of which is required by
each template, so only the few texts that contain one are passed to the automata. No shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    exists,
    lit,
    lower,
    regexp_count,
    when,
)

from shelfmark.llm.batches import map_rows
from shelfmark.llm.expressions import let_bind
from shelfmark.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from shelfmark.llm.token_automata import WORD, TokenAutomaton, split_words

_MATCHES_SCHEMA = "array<struct<template int, label string, confidence double, first_word long, n_words long>>"
_MIN_KEYWORD_LENGTH = 7


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``matches``, sorted distinct ``labels`` and ``score``.

    Each match contains the ``template`` index in ``templates``, its ``label`` and ``confidence``, the zero-based
    ``first_word`` and ``n_words``. The score is the highest confidence, or 0 if nothing matches.

    Null text is treated as empty, and long texts are scanned in full. Rows with null keys and duplicate rows are
    preserved. Other columns are ignored. Empty input returns no rows.
    """
    automata = [TokenAutomaton(template.markup) for template in templates]

    def match_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, n_words, candidate_text in rows:
            yield doc_id, n_words, (
                list(_find_matches(candidate_text, templates, automata))
                if candidate_text
                else []
            )

    content = coalesce(text, lit(""))
    keywords = lit(_select_prefilter_keywords(automata)).cast("array<string>")
    has_keyword = let_bind(
        lower(content),
        lambda lowercased: exists(
            keywords, lambda keyword: contains(lowercased, keyword)
        ),
    )
    prefiltered = docs.select(
        col(key).alias("doc_id"),
        regexp_count(content, lit(WORD)).alias("n_words"),
        when(has_keyword, content).alias("suspect"),
    )
    return map_rows(
        prefiltered,
        match_rows,
        f"doc_id {prefiltered.dtypes[0][1]}, n_words long, matches {_MATCHES_SCHEMA}",
    ).selectExpr(
        "*",
        "array_sort(array_distinct(matches.label)) AS labels",
        "nvl(array_max(matches.confidence), 0D) AS score",
    )


def _find_matches(
    text: str, templates: Sequence[LicenseTemplate], automata: Sequence[TokenAutomaton]
) -> Iterator[tuple]:
    words = split_words(text)
    unique_words = set(words)
    for template_index, (template, automaton) in enumerate(zip(templates, automata)):
        if automaton.mandatory_words <= unique_words:
            for span in automaton.matches(words):
                yield template_index, template.label, template.confidence, *span


def _select_prefilter_keywords(automata: Sequence[TokenAutomaton]) -> list[str]:
    """Select a few long ASCII keywords by greedy set cover, so that every template requires at least one.

    A template with no mandatory ASCII word contributes the empty string, which matches every text.
    """
    uncovered, keywords = [], []
    for automaton in automata:
        words = {
            "",
            *(word.decode() for word in automaton.mandatory_words if word.isascii()),
        }
        uncovered.append(
            {
                word
                for word in words
                if len(word) >= min(_MIN_KEYWORD_LENGTH, max(map(len, words)))
            }
        )
    while uncovered:
        counts = Counter(word for words in uncovered for word in words)
        keywords.append(max(counts, key=lambda word: (counts[word] * len(word), word)))
        uncovered = [
            words
            for words in uncovered
            if not any(keywords[-1] in word for word in words)
        ]
    return keywords
