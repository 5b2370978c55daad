"""An append-only progress log that uses tiered compaction to keep appends and reads cheap as it grows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from shelfmark.operators import run_logs
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.sources.outputs import Outputs

FAN_IN = 8


def count_segments_to_merge(append_count: int, fan_in: int = FAN_IN) -> int:
    """Return how many of the most recent segments to compact with append number ``append_count``.

    Compaction is tiered: ``fan_in`` segments of one tier are merged into one segment of the next. Each row is therefore
    rewritten once per tier (one per base-``fan_in`` digit of ``append_count``), and each tier retains fewer than
    ``fan_in`` segments.
    """
    return (
        0
        if append_count % fan_in
        else fan_in - 1 + count_segments_to_merge(append_count // fan_in, fan_in)
    )


class RunLog:
    """A job's ``page_log`` or ``price_log``.

    Each append creates a table version. Its state records the maximum ``seq`` and ``run_id``, so the next append does
    not scan existing rows, and lists the few segments that make up the log, so reads need no directory discovery.
    Compacted segments are stored in hidden subdirectories, so a plain Parquet reader still sees each row exactly once.
    """

    def __init__(self, outputs: Outputs, name: str, fan_in: int = FAN_IN):
        self._outputs = outputs
        self._name = name
        self._fan_in = fan_in
        self._schema = StructType.fromDDL(TABLE_SCHEMAS[name])

    def read(self) -> DataFrame:
        """Read the full log."""
        return self._outputs.parts(self._name, self._state()["segments"], self._schema)

    def continuing(self, initial_df: DataFrame) -> DataFrame:
        """Read the full log, first seeding it with ``initial_df`` if nothing has been appended yet."""
        if not (state := self._state())["appends"]:
            self._add(initial_df, state)
        return self.read()

    def append(
        self, df: DataFrame, order_by: Sequence[str], *, few: bool = False
    ) -> None:
        """Append rows in ``order_by`` order, adding the log columns described in ``run_logs.as_log_rows``."""
        state = self._state()
        self._add(
            run_logs.as_log_rows(
                df, self._schema, order_by, state["seq"], state["run_id"], few=few
            ),
            state,
        )

    def _state(self) -> dict:
        return self._outputs.state(self._name) or {
            "appends": 0,
            "segments": [],
            "seq": 0,
            "run_id": 0,
        }

    def _add(self, df: DataFrame, state: Mapping) -> None:
        version = self._outputs.claim_version(self._name)
        append_count = state["appends"] + 1
        written_df = self._outputs.write(self._name, df, version=version)
        max_ids_df = written_df.agg(
            *(
                greatest(F.max(key), lit(state[key])).alias(key)
                for key in ("seq", "run_id")
            )
        )
        segments = [*state["segments"], f"version={version}"]
        if merge_count := count_segments_to_merge(append_count, self._fan_in):
            merged_df = self._outputs.parts(
                self._name, segments[-merge_count - 1 :], self._schema
            )
            segments[-merge_count - 1 :] = [f"version={version}/_merged/rows"]
            merged_df.hint("rebalance").write.parquet(
                self._outputs.path(f"{self._name}/{segments[-1]}")
            )
        self._outputs.seal(
            self._name,
            {"appends": append_count, "segments": segments}
            | max_ids_df.first().asDict(),
            version,
        )
