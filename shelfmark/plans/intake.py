"""Jobs that validate raw crawl and inventory lines, and the validated view shared by the pricing jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.operators import intake, pricing
from shelfmark.operators.constraints import Constraints, find_violations
from shelfmark.operators.joins import broadcast_summary, find_skewed_keys
from shelfmark.operators.stores import (
    get_latest_run_dates,
    on_days,
    filter_stores_and_day,
    run_date_filter,
)
from shelfmark.schemas import STORE_DAY_KEY
from shelfmark.sources.hand_offs import read_crawl_files, read_inventory_files
from shelfmark.sources.inputs import Inputs
from shelfmark.sources.outputs import Outputs
from shelfmark.workspace import run_concurrently, materialize

INVENTORY_CONSTRAINTS = Constraints(
    primary_key=["variantid"],
    unique=["asin_condition"],
    not_null=["productid", "variantid", "price"],
)


@dataclass(frozen=True)
class Intake:
    """A job's crawl and inventory lines with their validation results, plus the store profiles."""

    profiles: DataFrame
    checked_quotes: DataFrame
    checked_inventory: DataFrame

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        stores: Sequence[str] | None = None,
        day: date | None = None,
        landing_dir: str | None = None,
    ) -> Intake:
        """Validate the input tables, or the tab-separated files in ``landing_dir`` if provided."""
        if landing_dir:
            raw_quotes = read_crawl_files(inputs.spark, landing_dir, day)
            raw_inventory = read_inventory_files(inputs.spark, landing_dir, day)
        else:
            raw_quotes = inputs.table("crawl_quotes")
            raw_inventory = inputs.table("inventory_rows")
        quotes = intake.check_quotes(raw_quotes)
        inventory = intake.check_inventory(raw_inventory, inputs.profiles)
        return cls(
            inputs.profiles,
            filter_stores_and_day(quotes, stores, day),
            filter_stores_and_day(inventory, stores, day),
        )

    @property
    def quotes(self) -> DataFrame:
        """The quotes that passed validation."""
        return intake.accepted(self.checked_quotes)

    @property
    def inventory(self) -> DataFrame:
        """The inventory rows that passed validation."""
        return intake.accepted(self.checked_inventory)

    def validated(self) -> Intake:
        """Materialize the lines so that a job that reuses them reads and validates them only once."""
        tasks = (
            partial(materialize, intake.clear_accepted_raw_values(lines))
            for lines in self._lines
        )
        return Intake(
            self.profiles, *run_concurrently(self.profiles.sparkSession, *tasks)
        )

    def covered_days(
        self, stores: Sequence[str] | None = None, day: date | None = None
    ) -> DataFrame:
        """Return a run's (store, date) pairs: ``day`` for all ``stores`` if given, else those with inventory lines."""
        if day:
            return filter_stores_and_day(self.profiles, stores).select(
                "store", lit(day).alias("run_date")
            )
        return broadcast_summary(
            self.checked_inventory.select(*STORE_DAY_KEY).dropna().distinct()
        )

    def latest(self, day: date | None = None) -> tuple[Intake, dict[str, date]]:
        """Find each store's latest date with accepted inventory.

        Returns the ``validated`` lines of all dates read, and the latest date per store. Each store's newest date, or
        the ``day`` to which the lines are limited, is tried first. An older date is read only if all of the store's
        newer lines are rejected.
        """
        candidates, checked_dates = self.covered_days(day=day).collect(), set()
        while True:
            checked_dates.update(dict(sorted(candidates)).values())
            lines = self.where(col("run_date").isin(checked_dates)).validated()
            latest_dates = dict(get_latest_run_dates(lines.inventory).collect())
            newer_candidates = [
                (store, run_date)
                for store, run_date in candidates
                if run_date > latest_dates.get(store, date.min)
            ]
            if not (
                candidates := [
                    (store, run_date)
                    for store, run_date in newer_candidates
                    if run_date not in checked_dates
                ]
            ):
                return lines, latest_dates

    def where(self, condition: Column) -> Intake:
        """Filter the quotes and inventory by a condition on store and run date."""
        return Intake(self.profiles, *(lines.where(condition) for lines in self._lines))

    def crowded_books(self) -> DataFrame:
        """Find skewed keys: books with so many quotes for one store and day that they must be spread across tasks."""
        return find_skewed_keys(self.checked_quotes, pricing.QUOTE_KEY, intake.accepted)

    def distinct_costs(self) -> DataFrame:
        """Return the distinct costs of all stocked variants."""
        return pricing.distinct_costs(self.inventory, self.quotes, self.crowded_books())

    def prices(self) -> DataFrame:
        """Return ``distinct_costs`` with the markup applied."""
        return pricing.apply_markup(self.distinct_costs(), self.profiles)

    def on_days(self, store_days: DataFrame) -> Intake:
        """Filter the quotes and inventory to the given (store, date) pairs."""
        return Intake(
            self.profiles,
            *(
                on_days(lines, store_days)
                for lines in self.where(run_date_filter(store_days))._lines
            ),
        )

    def quarantine(self, outputs: Outputs) -> None:
        """Store the rejected lines as ``rejected_quotes`` and ``rejected_inventory``."""
        run_concurrently(
            outputs.spark,
            lambda: outputs.write(
                "rejected_quotes", intake.filter_rejected_lines(self.checked_quotes)
            ),
            lambda: outputs.write(
                "rejected_inventory",
                intake.filter_rejected_lines(self.checked_inventory),
            ),
        )

    @property
    def _lines(self) -> tuple[DataFrame, DataFrame]:
        return self.checked_quotes, self.checked_inventory


def read_accepted_quotes(inputs: Inputs) -> DataFrame:
    """Read the quotes that pass validation, for jobs that do not need inventory."""
    return intake.get_valid_quotes(inputs.table("crawl_quotes"))


def read_accepted_inventory(inputs: Inputs) -> DataFrame:
    """Read the inventory rows that pass validation, for jobs that do not need quotes."""
    return intake.accepted(
        intake.check_inventory(inputs.table("inventory_rows"), inputs.profiles)
    )


def select_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files and flag, based on the file name, whether each is included in its day's run."""
    inputs = Inputs(spark, data_dir)
    return intake.landed_files(
        inputs.table("crawl_quotes"), inputs.table("inventory_rows")
    )


def parse_crawl_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each crawl line into a typed quote or a reject reason. Writes ``rejected_quotes``."""
    checked_quotes = intake.check_quotes(Inputs(spark, data_dir).table("crawl_quotes"))
    Outputs(spark, out_dir).write(
        "rejected_quotes", intake.filter_rejected_lines(checked_quotes)
    )
    return intake.mask_rejected_values(checked_quotes)


def parse_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Turn every inventory line into a stocked variant or a reject reason. Stores ``rejected_inventory``."""
    inputs = Inputs(spark, data_dir)
    checked_inventory = filter_stores_and_day(
        intake.check_inventory(inputs.table("inventory_rows"), inputs.profiles), stores
    )
    Outputs(spark, out_dir).write(
        "rejected_inventory", intake.filter_rejected_lines(checked_inventory)
    )
    return intake.mask_rejected_values(checked_inventory)


def check_inventory_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    constraints: Constraints = INVENTORY_CONSTRAINTS,
) -> DataFrame:
    """Report duplicate keys and missing values in the raw inventory, per site and day."""
    return find_violations(
        Inputs(spark, data_dir).table("inventory_rows"),
        constraints,
        ["site", "run_date"],
    )
