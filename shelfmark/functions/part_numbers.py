"""SKU parsing, and encoding and decoding of the part numbers embedded in SKUs.

A part number lets a store identify its own book without exposing the ISBN to competitors. It consists of a format
flag ('0' for ISBN-10, '1' for ISBN-13), a condition flag ('0' used, '1' new), a filler digit and the
ISBN's last ten characters, obfuscated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    forall,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from shelfmark.functions import isbn
from shelfmark.functions.draws import draw

CURRENT, OLD_STYLE, FOREIGN = 1, 0, -1

# Digits are rotated by five, and any letter in X_LETTERS encodes the check character X.
DIGITS = "0123456789"
SHIFTED_DIGITS = "5678901234"
X_LETTERS = "ABCDEFG"


def last_segment(sku: Column) -> Column:
    """Return the substring after the last hyphen, or the whole SKU if it has no hyphen."""
    return substring_index(sku, "-", -1)


def sku_stem(sku: Column) -> Column:
    """Return the SKU up to and including its third hyphen, or its last hyphen if it has fewer."""
    return regexp_extract(sku, r"\A(?:[^-]*-){0,3}", 0)


def sku_status(sku: Column, sku_check: Column, sku_prefix: Column) -> Column:
    """Classify a SKU as ``CURRENT``, ``OLD_STYLE`` or ``FOREIGN``; always ``CURRENT`` if ``sku_check`` is false."""
    return (
        when(~sku_check, CURRENT)
        .when(~substring_index(sku, "-", 1).eqNullSafe(sku_prefix), FOREIGN)
        .when(substring(last_segment(sku), 1, 1).isin("0", "1"), CURRENT)
        .otherwise(OLD_STYLE)
    )


def part_number_condition(variant_title: Column) -> Column:
    """Return the condition to encode in a part number: 'used' if the variant title starts with 'U', else 'new'."""
    return when(variant_title.startswith("U"), "used").otherwise("new")


def encode(body: Column, condition: Column, variant_id: Column) -> Column:
    """Encode an ISBN body as a part number. The format flag, filler and X letter are hashed from the variant id."""
    format_flag = draw("form", variant_id, 2)
    tail = when(format_flag == 0, isbn.isbn10(body)).otherwise(
        substring(isbn.isbn13(body), 4, 10)
    )
    x_letter = substring(
        lit(X_LETTERS), draw("letter", variant_id, len(X_LETTERS)) + 1, 1
    )
    return concat(
        format_flag.cast("string"),
        when(condition == "used", "0").otherwise("1"),
        draw("filler", variant_id, 10).cast("string"),
        replace(_scramble(tail), lit("X"), x_letter),
    )


def extract_isbn_tail(part_number: Column) -> Column:
    """Decode the ten ISBN characters in a part number, or return null if it is malformed."""
    is_well_formed = part_number.rlike(rf"(?s)\A.{{3}}[0-9]{{9}}[0-9{X_LETTERS}]\z")
    return when(
        is_well_formed,
        _scramble(
            translate(substring(part_number, 4, 10), X_LETTERS, "X" * len(X_LETTERS))
        ),
    )


def decoded_isbn13(part_number: Column, tail: Column) -> Column:
    """Decode a part number to its ISBN-13. Pass the result of ``extract_isbn_tail`` as a named column in ``tail``."""
    from_isbn10 = isbn.isbn13(substring(tail, 1, 9))
    return when(part_number.startswith("0"), from_isbn10).otherwise(
        concat(lit(isbn.ISBN13_PREFIX), tail)
    )


def validate_variant_skus(variants: Column) -> Column:
    """Return the part number, decoded ISBN-13 and barcode validation result for each variant in an array."""

    def parse_variant(variant: Column) -> Column:
        code = last_segment(variant.sku)
        body = isbn.isbn_body(variant.barcode)
        return struct(
            variant.id.alias("id"),
            code.alias("code"),
            extract_isbn_tail(code).alias("tail"),
            body.alias("body"),
        )

    def add_isbn_fields(parsed: Column) -> Column:
        with_decoded = parsed.withField(
            "decoded", decoded_isbn13(parsed.code, parsed.tail)
        )
        return with_decoded.withField("expected", isbn.isbn13(parsed.body))

    def compare_isbns(record: Column) -> Column:
        status = (
            when(record.decoded.isNull(), "undecodable")
            .when(record.expected.isNull(), "no_isbn")
            .when(record.decoded == record.expected, "match")
            .otherwise("mismatch")
        )
        return struct(
            record.id.alias("variant_id"),
            record.code.alias("code"),
            record.decoded.alias("decoded_isbn13"),
            status.alias("verdict"),
        )

    return transform(
        transform(transform(variants, parse_variant), add_isbn_fields), compare_isbns
    )


def all_skus_match(validation_results: Column) -> Column:
    """Check whether every result from ``validate_variant_skus`` is a match."""
    return forall(validation_results, lambda result: result.verdict == "match")


def feed_mpn(
    sku: Column, is_verified: Column, sku_check: Column, mpn_prefix: Column
) -> Column:
    """Return the part number shown in the feed. ``is_verified`` is whether the SKU decodes to the variant's ISBN."""
    num_segments = array_size(split(sku, "-"))
    prefixed_mpn = concat(mpn_prefix, last_segment(sku))
    return (
        when(num_segments == 1, sku)
        .when(~sku_check, prefixed_mpn)
        .when(num_segments == 3, when(is_verified, prefixed_mpn).otherwise(sku))
        .otherwise(last_segment(sku))
    )


def _scramble(tail: Column) -> Column:
    """Rotate the digits and swap the characters in each of the four inner pairs. This function is its own inverse."""
    shifted = translate(tail, DIGITS, SHIFTED_DIGITS)
    return regexp_replace(shifted, r"(?!\A)(.)(.)", "$2$1")
