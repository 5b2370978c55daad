"""Deterministic pseudo-random values that are stable across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def draw(salt: str, key: Column, num_buckets: int) -> Column:
    """Hash ``salt`` and ``key`` to a deterministic pseudo-random integer from 0 to ``num_buckets - 1``."""
    digest = md5(concat(lit(f"{salt}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )
