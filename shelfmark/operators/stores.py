"""Look up store settings and filter job inputs by store and run date."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    create_map,
    lit,
    struct,
    try_element_at,
)

from shelfmark.functions.identities import fingerprint
from shelfmark.operators.joins import broadcast_summary
from shelfmark.schemas import STORE_DAY_KEY


def with_settings(
    df: DataFrame, profiles: DataFrame, *settings: str, how: str = "inner"
) -> DataFrame:
    """Add the named settings of each row's store. An inner join drops stores without a profile."""
    return df.join(profiles.selectExpr("store", *settings), "store", how)


def map_sites_to_stores(profiles: DataFrame) -> DataFrame:
    """Map each site code to its store, using the lowest store code if several stores list the site."""
    sites = profiles.selectExpr("store", "explode(sites) AS site")
    return broadcast_summary(sites.groupBy("site").agg(F.min("store").alias("store")))


def with_fallback_profiles(
    profiles: DataFrame, df: DataFrame, fallback_store: str | None
) -> DataFrame:
    """Add a copy of the ``fallback_store`` profile, if given, for every store in ``df`` that has no profile."""
    if fallback_store is None:
        return profiles
    unmatched_stores = (
        df.select("store").distinct().join(profiles, "store", "left_anti")
    )
    template = (
        profiles.where(col("store") == fallback_store).select(struct("*")).scalar()
    )
    fallbacks = unmatched_stores.select(
        template.withField("store", col("store")).alias("profile")
    )
    fallbacks = (
        fallbacks.where("profile IS NOT NULL")
        .select("profile.*")
        .withColumn("sites", array("store"))
    )
    return broadcast_summary(profiles.unionByName(fallbacks))


def filter_stores_and_day(
    df: DataFrame, stores: Iterable[str] | None = None, day: date | None = None
) -> DataFrame:
    """Filter to the given stores and day. Passing None disables the corresponding filter."""
    if stores is not None:
        df = df.where(col("store").isin(*stores))
    return df if day is None else df.where(col("run_date") == day)


def collect_store_codes(df: DataFrame) -> list[str]:
    """Return the distinct store codes in ``df``, sorted."""
    return sorted(df.agg(collect_set("store")).first()[0])


def collect_store_fingerprints(df: DataFrame) -> dict[str, str]:
    """Return the fingerprint of each store's rows."""
    return dict(
        df.groupBy("store")
        .agg(fingerprint(*sorted(df.columns)).cast("string"))
        .collect()
    )


def group_stores_by_value(pairs: Iterable[tuple]) -> dict[Any, list[str]]:
    """Group ``(store, value)`` pairs into a sorted list of stores per value."""
    stores_by_value = defaultdict(list)
    for store, value in sorted(pairs):
        stores_by_value[value].append(store)
    return dict(stores_by_value)


def matches_store_pairs(pairs: Iterable[tuple], column: str) -> Column:
    """Build a predicate that matches store and ``column`` against a small set of ``pairs`` and allows file pruning."""
    values_by_stores = defaultdict(list)
    for value, stores in group_stores_by_value(pairs).items():
        values_by_stores[tuple(stores)].append(value)
    conditions = (
        col(column).isin(values_by_stores[stores]) & col("store").isin(*stores)
        for stores in values_by_stores
    )
    return reduce(operator.or_, conditions, lit(False))


def lookup_by_store(values: Mapping[str, Any], data_type: str) -> Column:
    """Look up each row's store in ``values``, returning null if it is missing."""
    lookup_map = create_map(*map(lit, chain(*values.items()))).cast(
        f"map<string, {data_type}>"
    )
    return try_element_at(lookup_map, "store")


def get_latest_run_dates(df: DataFrame) -> DataFrame:
    """Return the latest ``run_date`` for each store."""
    return broadcast_summary(
        df.groupBy("store").agg(F.max("run_date").alias("run_date"))
    )


def on_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Return the rows whose store and ``run_date`` are listed in ``days``."""
    return df.join(days.select(*STORE_DAY_KEY), STORE_DAY_KEY, "left_semi")


def run_date_filter(days: DataFrame) -> Column:
    """Build a predicate for the dates in the small DataFrame ``days``. Unlike a join, it allows file pruning."""
    return col("run_date").isin(
        days.coalesce(1).agg(collect_set("run_date")).first()[0]
    )


def filter_latest_run_date(df: DataFrame) -> DataFrame:
    """Return each store's rows for its latest ``run_date``."""
    latest_dates = get_latest_run_dates(df)
    return on_days(df.where(run_date_filter(latest_dates)), latest_dates)
