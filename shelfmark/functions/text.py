"""Cleaning and formatting of product handles, titles and the book metadata appended to titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

# Maximum lengths in characters: the final title, a title eligible for both date and author, and the author.
TITLE_LIMIT = 255
FULL_SUFFIX_TITLE_LIMIT = 190
AUTHOR_LIMIT = 50

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def is_filled(text: Column) -> Column:
    """Check whether the string is neither null nor empty."""
    return coalesce(text != "", lit(False))


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters. Null is treated as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[^\x00-\x7F]+", "")


def strip_handle(handle: Column) -> Column:
    """Strip a leading ISBN-10, ISBN-13 or one of each from a URL slug."""
    isbn13_re = "[0-9]{13}"
    isbn10_re = "[0-9]{9}[^-]"
    boundary_re = r"(?:-|\z)"
    return regexp_replace(
        handle,
        rf"\A(?:{isbn13_re}-(?:{isbn10_re}{boundary_re})?|{isbn10_re}-(?:{isbn13_re}{boundary_re})?)",
        "",
    )


def unquote_title(title: Column) -> Column:
    """Remove leftover CSV quoting from a title. A null or empty title becomes a single space."""

    def unescape_quotes(text: Column) -> Column:
        return replace(text, lit('""'), lit('"'))

    is_quoted = title.startswith('"') & title.endswith('"')
    unquoted = when(
        is_quoted, unescape_quotes(substring(title, 2, length(title) - 2))
    ).otherwise(title)
    return when(title != "", unescape_quotes(unquoted)).otherwise(" ")


def short_author(author: Column) -> Column:
    """Abbreviate a comma-separated author list for use in a title, or return null if no form is short enough."""
    num_authors = array_size(split(author, ","))
    first_author = substring_index(author, ",", 1)
    etc_suffix = lit(", etc.")
    return (
        when(num_authors >= 3, concat(substring_index(author, ",", 2), etc_suffix))
        .when(length(author).between(1, AUTHOR_LIMIT), author)
        .when(
            (num_authors == 2) & (length(first_author) <= AUTHOR_LIMIT),
            concat(first_author, etc_suffix),
        )
    )


def short_date(pubdate: Column) -> Column:
    """Return the last three space-separated parts of a publication date, or null if it has fewer."""
    return when(array_size(split(pubdate, " ")) >= 3, substring_index(pubdate, " ", -3))


def enrich_title(
    title: Column, binding: Column, author: Column, date: Column
) -> Column:
    """Append as much of the binding, date and author to the title as fits within ``TITLE_LIMIT``.

    The details are added in parentheses, or after a dash if the title already ends with a parenthesis. A title that
    already includes its binding is left unchanged.
    """
    ends_with_paren = title.endswith(")")
    opening = when(ends_with_paren, " - ").otherwise(" (")
    separator = when(ends_with_paren, " ").otherwise(" - ")
    closing = when(ends_with_paren, "").otherwise(")")
    suffixes = [
        when(
            length(title) <= FULL_SUFFIX_TITLE_LIMIT,
            concat(separator, date, separator, author),
        ),
        when(author.isNull(), concat(separator, date)),
        concat(lit(" By "), author),
        lit(""),
    ]
    candidates = [
        concat(title, opening, binding, suffix, closing) for suffix in suffixes
    ]
    enriched = coalesce(
        *(when(length(text) <= TITLE_LIMIT, text) for text in candidates), title
    )
    stripped = btrim(title, lit(ASCII_WHITE_SPACE))
    return (
        when(substring_index(title, "(", -1).rlike("Paperback|Hardcover"), title)
        .when(~is_filled(binding) | (stripped == ""), stripped)
        .otherwise(enriched)
    )


def offer_condition(variant_title: Column) -> Column:
    """Return the condition for the feed: 'used' if the variant title's last '/' segment is 'used', else 'new'."""
    return when(variant_title.rlike(r"(?i)(?:\A|/)\s*used\s*\z"), "used").otherwise(
        "new"
    )


def reporting_condition(variant_title: Column) -> Column:
    """Return the condition for reports: 'used' if the variant title contains 'used' anywhere, else 'new'."""
    return when(variant_title.rlike("(?i)used"), "used").otherwise("new")
