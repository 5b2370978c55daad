"""Status notes in run logs and classification of storefront error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

DONE, PROCESSING = "Done", "Processing"

# Patterns in storefront error messages, and retry delays in seconds for rate-limited calls.
RATE_LIMIT_TEXT = "Exceeded 2 calls per second for api client"
DAILY_LIMIT_TEXT = "Daily variant creation limit reached"
RETRY_AFTER_PATTERN = r"Retry-After': '([0-9]\.[0-9])"
DEFAULT_RETRY_AFTER = 2.0
RETRY_MARGIN = 1.0


def is_success_note(note: Column) -> Column:
    """Check whether a log note indicates success. A null note returns false."""
    return note.eqNullSafe(DONE)


def error_class(text: Column) -> Column:
    """Classify an error message as 'rate_limit', 'daily_limit' or 'other'."""
    return (
        when(text.contains(RATE_LIMIT_TEXT), "rate_limit")
        .when(text.contains(DAILY_LIMIT_TEXT), "daily_limit")
        .otherwise("other")
    )


def retry_seconds(text: Column) -> Column:
    """Return the retry delay in seconds for a rate-limited call, or null for non-retryable errors."""
    retry_after = regexp_extract(text, RETRY_AFTER_PATTERN, 1).try_cast("double")
    return when(
        text.contains(RATE_LIMIT_TEXT),
        coalesce(retry_after, lit(DEFAULT_RETRY_AFTER)) + RETRY_MARGIN,
    )
