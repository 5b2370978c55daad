"""Composite keys and order-independent checksums of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)


def fingerprint(*columns: str) -> Column:
    """Aggregate ``columns`` into a checksum that is sensitive to values and duplicates, but not to row order.

    The checksum is a sum of hashes, so the fingerprints of a table's partitions add up to that of the whole table.
    """
    digest = xxhash64(*columns, *map(isnull, columns))
    mask = (1 << 22) - 1
    # Summing wide decimals is slow, so split each hash into three integer chunks, leaving headroom for 2 ** 41 rows.
    chunks = {
        0: digest.bitwiseAND(mask),
        22: shiftright(digest, 22).bitwiseAND(mask),
        44: shiftright(digest, 44),
    }
    return sum(
        F.sum(chunk).cast("decimal(19)") * (1 << shift)
        for shift, chunk in chunks.items()
    ).cast("decimal(38)")


def build_composite_key(*parts: Column) -> Column:
    """Build a collision-free string key by length-prefixing and concatenating ``parts``; null if any part is null."""
    string_parts = [part.cast("string") for part in parts]
    return concat(
        *(concat(octet_length(text), lit(":"), text) for text in string_parts)
    )
