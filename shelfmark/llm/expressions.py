"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    lit,
    replace,
    split,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Split text on ASCII whitespace. Equivalent to extracting all ``WORD`` matches, but much faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def count_words(text: Column) -> Column:
    """Count the ``WORD`` matches in a text, returning 0 for null."""
    return coalesce(array_size(words_of(text)), lit(0)).cast("long")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` exactly once and only if the result is needed.

    A named column guarantees neither, because the optimizer may inline its expression into a filter or a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]
