"""Jobs that train models on labelled rows to predict missing values.

Each job holds out about 20% of the labelled rows and marks them 'test', so that prediction quality
can be evaluated from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfmark.functions.text import reporting_condition
from shelfmark.operators import feed_calls, models
from shelfmark.operators.history import STORE_BOOK_KEY
from shelfmark.operators.identifiers import with_isbns
from shelfmark.operators.joins import skew_join
from shelfmark.plans.intake import read_accepted_quotes
from shelfmark.schemas import OFFER_KEY, VARIANT_KEY
from shelfmark.sources.inputs import Inputs
from shelfmark.workspace import materialize


def predict_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the supplier cost of every variant with an ISBN, including those that were never crawled.

    The train/test split is by ISBN, so a test book cannot leak into the training set through another store.
    """
    inputs = Inputs(spark, data_dir)
    latest_cost = expr(
        "max_by(basic_price, struct(run_date, -basic_price)) AS known_cost"
    )
    costs = (
        read_accepted_quotes(inputs)
        .where("basic_price > 0")
        .groupBy(*STORE_BOOK_KEY)
        .agg(latest_cost)
    )
    catalog = inputs.table("catalog_products")
    variants = catalog.selectExpr(
        "store", "id AS product_id", "product_type", "explode(variants) AS v"
    ).selectExpr(
        "store",
        "product_id",
        "v.id AS variant_id",
        "product_type",
        "v.title",
        "v.barcode",
        "v.grams",
        "v.weight",
    )
    books = (
        with_isbns(variants)
        .where("converted")
        .withColumn("item_condition", reporting_condition(col("title")))
    )
    split_col = models.subset(col("known_cost"), expr("right(isbn13, 1) IN ('0', '5')"))
    dataset = materialize(
        skew_join(books, costs, STORE_BOOK_KEY, "left").withColumn("subset", split_col)
    )
    return models.estimate_costs(dataset).selectExpr(
        *VARIANT_KEY, "subset", "known_cost", "predicted_cost"
    )


def predict_disapproval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the feed disapproves each published offer."""
    inputs = Inputs(spark, data_dir)
    statuses = feed_calls.get_latest_statuses(
        feed_calls.parse_pages(inputs.table("feed_calls"), "offer_status")
    )
    label_expr = "CASE approval_status WHEN 'disapproved' THEN true WHEN 'approved' THEN false END AS disapproved"
    offers = (
        inputs.table("feed_offers")
        .select(*OFFER_KEY, models.build_offer_features().alias("measures"))
        .distinct()
    )
    split_col = models.subset(
        col("disapproved"), expr("right(feed_id, 1) IN ('0', '5')")
    )
    dataset = offers.join(
        statuses.selectExpr(*OFFER_KEY, label_expr), OFFER_KEY, "left"
    ).withColumn("subset", split_col)
    return models.estimate_disapproval(materialize(dataset)).selectExpr(
        *OFFER_KEY, "subset", "disapproved", "risk"
    )


def suggest_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product type for every product, for use in the feed when the catalog value is missing."""
    catalog = Inputs(spark, data_dir).table("catalog_products")
    products = catalog.withColumns(
        {"product_id": col("id"), "product_type": expr("nullif(product_type, '')")}
    )
    dataset = products.withColumn(
        "subset", models.subset(col("product_type"), expr("product_id % 5 = 0"))
    )
    return models.suggest_types(dataset).selectExpr(
        "store", "product_id", "subset", "product_type", "suggested_type"
    )
