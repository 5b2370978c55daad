"""Group listings of the same book by their shared ISBNs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    expr,
    transform,
)

from shelfmark.functions.isbn import isbn_body
from shelfmark.operators.components import connected_components
from shelfmark.operators.joins import skew_join
from shelfmark.workspace import materialize


def group_editions(catalog: DataFrame) -> DataFrame:
    """Return each product's group ID and group size, where a group is a connected component of shared ISBNs.

    The graph's nodes are ISBNs, and only products with at least two distinct ISBNs add edges. A bestseller
    is therefore a single node, regardless of how many stores list it.
    """
    isbns = array_compact(
        transform("variants.barcode", lambda barcode: isbn_body(barcode).cast("int"))
    )
    products = materialize(
        catalog.select(
            "store", expr("id AS product_id"), array_distinct(isbns).alias("books")
        )
    )
    components = connected_components(
        products.where("size(books) > 1").selectExpr(
            "books[0] AS a", "explode(books) AS b"
        )
    )

    product_nodes = products.selectExpr("store", "product_id", "get(books, 0) AS node")
    members = skew_join(product_nodes, components, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    per_store = (
        members.where("root IS NOT NULL")
        .groupBy("root", "store")
        .agg(expr("count(*) AS same_store"), expr("min(product_id) AS lowest"))
    )
    groups = per_store.selectExpr(
        "*",
        "min(lowest) OVER (PARTITION BY root) AS group_id",
        "sum(same_store) OVER (PARTITION BY root) AS group_size",
        "count(*) OVER (PARTITION BY root) AS store_count",
    )
    return skew_join(members, groups, ["root", "store"], "left").selectExpr(
        "store",
        "product_id",
        "coalesce(group_id, product_id) AS group_id",
        *(
            f"coalesce({count_col}, 1) AS {count_col}"
            for count_col in ("group_size", "store_count", "same_store")
        ),
    )
