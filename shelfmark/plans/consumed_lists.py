"""Track the source files of each store's daily update list to detect late-arriving or corrected files."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shelfmark.functions.identities import fingerprint
from shelfmark.operators.planning import UPDATE_COLUMNS
from shelfmark.operators.stores import (
    matches_store_pairs,
    lookup_by_store,
    filter_stores_and_day,
)
from shelfmark.schemas import STORE_DAY_KEY
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import materialize

_FILE_SCHEMA = "store string, file_path string, line_count bigint, fingerprint decimal(38), run_date date, revision int"
_MAX_REPORTED_FILES = 20


class ChangedListError(ValueError):
    """Raised when a store's update list differs from the one already consumed."""


@dataclass
class Receipt:
    """Ingestion state of a store's update list as last read.

    ``catalog_version`` is the version of the catalog when the first ``revision`` (0) was read.
    """

    fingerprint: str
    catalog_version: int
    revision: int = 0
    applied: bool = False


class ConsumedLists:
    """Tracks the ``receipts`` for one day's update lists and the ``consumed_files`` manifest for each revision.

    A list's fingerprint covers its parseable lines. It ignores line order, how the lines are split across files, file
    names and headers, so redelivering the same list does not create a new revision.
    """

    def __init__(self, outputs: Outputs, day: date):
        self._outputs = outputs
        self._day = day
        self._table = f"receipts/{day}"
        self.receipts = {
            store: Receipt(**fields)
            for store, fields in outputs.state(self._table).items()
        }

    def take_up(
        self,
        lines: DataFrame,
        stores: Iterable[str],
        catalog_version: int,
        allow_revision: bool,
    ) -> dict[str, Receipt]:
        """Record the update lists in ``lines`` as consumed and return their receipts.

        Any of ``stores`` without lines is recorded as having an empty list.

        Raises:
            ChangedListError: a list differs from its receipt and ``allow_revision`` is false. Nothing is recorded.
        """
        aggregates = count("*").alias("line_count"), fingerprint(*UPDATE_COLUMNS).alias(
            "fingerprint"
        )
        files = materialize(
            lines.where("store IS NOT NULL")
            .groupBy("store", "file_path")
            .agg(*aggregates)
        )
        fingerprints = dict.fromkeys(stores, 0) | dict(
            files.groupBy("store").sum("fingerprint").collect()
        )
        new_stores = fingerprints.keys() - self.receipts.keys()
        changed_stores = {
            store
            for store in fingerprints.keys() - new_stores
            if self.receipts[store].fingerprint != str(fingerprints[store])
        }
        if changed_stores and not allow_revision:
            changed_paths = ", ".join(self._differing_files(files, changed_stores))
            raise ChangedListError(
                f"The list of {', '.join(sorted(changed_stores))} for {self._day} has changed in {changed_paths}"
            )

        for store in new_stores:
            self.receipts[store] = Receipt(str(fingerprints[store]), catalog_version)
        for store in changed_stores:
            previous = self.receipts[store]
            self.receipts[store] = Receipt(
                str(fingerprints[store]),
                previous.catalog_version,
                previous.revision + 1,
            )
        if revisions := {
            store: self.receipts[store].revision
            for store in new_stores | changed_stores
        }:
            partition_columns = {
                "run_date": lit(self._day),
                "revision": lookup_by_store(revisions, "int"),
            }
            consumed_files = filter_stores_and_day(files, revisions).withColumns(
                partition_columns
            )
            self._outputs.replace(
                "consumed_files", consumed_files, [*STORE_DAY_KEY, "revision"]
            )
            self._save()
        return {store: self.receipts[store] for store in fingerprints}

    def mark_applied(self, stores: Collection[str]) -> None:
        """Mark each store's latest revision as applied to the catalog."""
        for store in stores:
            self.receipts[store].applied = True
        if stores:
            self._save()

    def _differing_files(self, files: DataFrame, stores: Collection[str]) -> list[str]:
        """Return up to ``_MAX_REPORTED_FILES`` paths added, changed or removed since the stores' latest revisions."""
        revisions = [(store, self.receipts[store].revision) for store in stores]
        manifest = filter_stores_and_day(
            self._outputs.read("consumed_files", _FILE_SCHEMA), day=self._day
        )
        combined = (
            manifest.where(matches_store_pairs(revisions, "revision"))
            .select(files.columns)
            .union(filter_stores_and_day(files, stores))
        )
        paths = (
            combined.groupBy(files.columns)
            .count()
            .where("count = 1")
            .select("file_path")
            .distinct()
        )
        return [
            row.file_path
            for row in paths.orderBy("file_path").take(_MAX_REPORTED_FILES)
        ]

    def _save(self) -> None:
        self._outputs.seal(
            self._table,
            {store: asdict(receipt) for store, receipt in self.receipts.items()},
        )
