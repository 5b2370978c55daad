"""Sort keys for selecting the first row per group by aggregation.

Unlike a window function, an aggregation reduces skewed groups before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct that contains ``columns`` and sorts by them in order, with nulls last."""
    fields = ", ".join(
        f"{column} IS NULL AS _no_{column}, {column}" for column in columns
    )
    return expr(f"struct({fields})")
