"""ISBN-10 and ISBN-13 conversion and validation (ISO 2108).

``isbn10`` and ``isbn13`` evaluate their argument once per digit, so pass a named column rather than an expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    substring,
    when,
)

ISBN13_PREFIX = "978"


def isbn_body(barcode: Column) -> Column:
    """Extract the nine digits shared by an ISBN-10 and its ISBN-13, or null if the barcode has no ISBN-10 form.

    Hyphens are ignored and the check character is not validated.
    """
    pattern = rf"\A(?:{ISBN13_PREFIX}(?=[0-9]{{10}}\z))?([0-9]{{9}})[0-9Xx]\z"
    return get(regexp_extract_all(replace(barcode, lit("-")), lit(pattern)), 0)


def isbn10(body: Column) -> Column:
    """Build an ISBN-10 by appending the modulo-11 check character to the body."""
    check_digit = _weighted_sum(body, range(1, 10)) % 11
    return concat(body, substring(lit("0123456789X"), check_digit + 1, 1))


def isbn13(body: Column) -> Column:
    """Build an ISBN-13 from the 978 prefix, the body and their modulo-10 check digit."""
    weights = [1, 3] * 6
    prefix_sum = sum(
        int(digit) * weight
        for digit, weight in zip(ISBN13_PREFIX, weights, strict=False)
    )
    check_digit = pmod(
        -prefix_sum - _weighted_sum(body, weights[len(ISBN13_PREFIX) :]), 10
    )
    return concat(lit(ISBN13_PREFIX), body, check_digit.cast("string"))


def is_isbn10(text: Column) -> Column:
    """Check whether the string is exactly nine digits followed by the correct check character."""
    return when(
        text.rlike(r"\A[0-9]{9}[0-9X]\z"), isbn10(substring(text, 1, 9)) == text
    ).otherwise(False)


def _weighted_sum(digits: Column, weights: Iterable[int]) -> Column:
    terms = [
        substring(digits, pos, 1).try_cast("int") * weight
        for pos, weight in enumerate(weights, start=1)
    ]
    return sum(terms[1:], terms[0])
