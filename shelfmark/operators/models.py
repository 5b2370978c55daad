"""Lightweight ML models that impute missing values in the catalog and the feed.

Each model is fitted on the rows whose ``subset`` column is 'train', and scores all rows.
Missing attributes are encoded as features, so no row is dropped. Per-word and per-product-type
parameters are kept in DataFrames and joined back, so their cardinality is not limited.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    rint,
    size,
    struct,
    when,
)

from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.workspace import materialize

DEFAULT_WEIGHT_GRAMS = 450
GRAMS_PER_POUND = 453.59237

# Pseudo-counts for additive smoothing, which shrinks estimates for rare values towards the mean.
EFFECT_SMOOTHING = 1
WORD_SMOOTHING = 0.1

_OFFER_TEXT_COLUMNS = "title description brand link mpn gtin image_link product_type shipping_label".split()


def subset(label: Column, is_holdout: Column) -> Column:
    """Assign the dataset split: 'unlabelled' if the label is null, 'test' for holdout rows, otherwise 'train'."""
    return (
        when(label.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )


def estimate_costs(variants: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` by regressing the log of ``known_cost`` on weight and three target-encoded features.

    Each encoding (``effect``) is the smoothed deviation from the mean log cost: one for the product type, one for the
    condition, and one averaged over the title words. Requires a unique ``variant_id``, plus ``product_type``,
    ``title``, ``item_condition``, ``grams`` and ``weight``. Without training data, every prediction is 1.
    """
    labelled = variants.withColumn(
        "label", F.expr("if(subset = 'train', ln(known_cost), NULL)")
    )
    min_label, mean_label, max_label = labelled.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return variants.withColumn("predicted_cost", exp(lit(min_label or 0.0)))

    words = r"regexp_extract_all(lower(coalesce(title, '')), '\\p{L}+', 0)"
    categories = labelled.selectExpr(
        "variant_id",
        "label",
        f"posexplode(concat(array(product_type, item_condition), {words})) AS (place, trait)",
    ).selectExpr(
        "variant_id",
        "label",
        "least(place, 2) AS family",
        "coalesce(trait, '') AS trait",
    )
    effect = F.sum(col("label") - mean_label) / (count("*") + EFFECT_SMOOTHING)
    encodings = (
        categories.where("label IS NOT NULL")
        .groupBy("family", "trait")
        .agg(effect.alias("effect"))
    )
    avg_effects = (
        F.expr(f"coalesce(avg(if(family = {family}, effect, NULL)), 0)")
        for family in range(3)
    )
    effects = skew_join(
        categories, broadcast_if_small(encodings), ["family", "trait"], "left"
    )
    effects = effects.groupBy("variant_id").agg(array(*avg_effects).alias("effects"))

    grams = f"CASE WHEN grams > 0 THEN grams WHEN weight BETWEEN 0.01 AND 1000 THEN weight * {GRAMS_PER_POUND}D END"
    feature_array = array_append(
        "effects", F.expr(f"coalesce(ln({grams} / {DEFAULT_WEIGHT_GRAMS}), 0)")
    )
    features = materialize(labelled.join(effects, "variant_id")).withColumn(
        "features", array_to_vector(feature_array)
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        features.where("label IS NOT NULL")
    )
    cost = exp(greatest(lit(min_label), least(lit(max_label), col("prediction"))))
    return model.transform(features).select(
        *variants.columns, F.round(cost, 4).alias("predicted_cost")
    )


def estimate_disapproval(offers: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of ``disapproved`` predicted by a random forest from the offers' ``measures``.

    The relevant features and their thresholds are learned from the training rows.
    """
    features = offers.withColumn("features", array_to_vector(col("measures")))
    train_df = features.where("subset = 'train'").withColumn(
        "label", col("disapproved").cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        return offers.withColumn("risk", lit(0.5))
    classifier = RandomForestClassifier(
        maxDepth=7, minInstancesPerNode=10, featureSubsetStrategy="0.5", seed=0
    )
    scored = classifier.fit(train_df).transform(features)
    return scored.select(
        *offers.columns, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def build_offer_features() -> Column:
    """Build the feature array of a published offer: text lengths, amounts and boolean flags. Nulls become 0."""
    feature_exprs = [
        *(f"length(trim({column}))" for column in _OFFER_TEXT_COLUMNS),
        "price.amount",
        "shipping_weight.amount",
        "array_size(additional_image_links)",
        "availability = 'in stock'",
        "item_condition = 'new'",
        "link RLIKE '^[^?]*[?]variant=[0-9]+$'",
    ]
    return array(*(F.expr(f"coalesce(double({expr}), 0)") for expr in feature_exprs))


def suggest_types(products: DataFrame) -> DataFrame:
    """Add ``suggested_type``, the ``product_type`` predicted by naive Bayes from the words in the title and tags.

    The highest-scoring type wins, with ties going to the name that sorts last. A type is pruned only if an upper
    bound proves that it cannot win. Products with no in-vocabulary word get the most common type, or null if there is
    no training data. Requires a unique ``product_id``.
    """
    words = array_distinct(
        regexp_extract_all(
            lower(concat_ws(" ", "title", "tags")), lit(r"[\p{L}\d]+"), 0
        )
    )
    train_label = F.expr("if(subset = 'train', product_type, NULL) AS kind")
    texts = materialize(
        products.select("product_id", train_label, words.alias("words"))
    )
    kinds, pairs = _train_type_classifier(texts.where("kind IS NOT NULL"))
    predictions = _predict_best_types(
        texts.selectExpr("product_id", "words", "size(words) AS n_words"), kinds, pairs
    )

    most_common_type = lit(
        kinds.agg(F.expr("max_by(kind, struct(products, kind))")).first()[0]
    )
    joined = products.join(predictions, "product_id", "left")
    return joined.select(
        *products.columns, coalesce("best", most_common_type).alias("suggested_type")
    )


def _train_type_classifier(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the naive Bayes model and return its parameters per type and per observed (word, type) pair.

    A type's score is its ``prior``, plus ``unseen`` for every word, plus the ``gain`` of each word observed with it.
    Types are bucketed into a ``band`` by the log2 of their product count.
    """
    counts = materialize(
        train_df.selectExpr("kind", "explode(words) AS word")
        .groupBy("word", "kind")
        .count()
    )
    smoothing = WORD_SMOOTHING * max(counts.select("word").distinct().count(), 1)
    kinds = broadcast_if_small(
        train_df.groupBy("kind").agg(
            count("*").alias("products"),
            floor(log2(count("*"))).alias("band"),
            _fixed_point_log(count("*")).alias("prior"),
            _fixed_point_log(WORD_SMOOTHING / (F.sum(size("words")) + smoothing)).alias(
                "unseen"
            ),
        )
    )
    gain = _fixed_point_log(col("count") / WORD_SMOOTHING + 1)
    return kinds, skew_join(counts, kinds, ["kind"]).select(
        "word", "kind", "band", gain.alias("gain")
    )


def _predict_best_types(
    texts: DataFrame, kinds: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Predict the ``best`` type of each product that has an in-vocabulary word.

    Scoring a few seed candidates gives a lower bound on the best score. In each band, the words that occur with the
    most types are pruned as long as the sum of their maximum gains and the band's baseline stays below that bound.
    Every type observed with a remaining word is scored. Upper bounds are computed per band so that the gains of a
    large type do not loosen the bounds of small ones.
    """
    word_stats = pairs.groupBy("word", "band").agg(
        count("*").alias("spread"), F.expr("max(struct(gain, kind)) AS peak")
    )
    tokens = texts.selectExpr("product_id", "n_words", "explode(words) AS word")
    known_tokens = materialize(
        skew_join(tokens, broadcast_if_small(word_stats), ["word"])
    )
    known_tokens = skew_join(
        known_tokens, _compute_baseline_scores(texts, kinds), ["n_words", "band"]
    )

    # The type with the best baseline covers all types that share no word with the product, as none can outscore it.
    seed_types = F.expr(
        "min_by(array(peak.kind, baseline.kind), struct(spread, -peak.gain, word)) AS hunches"
    )
    seeds = known_tokens.groupBy("product_id", "band").agg(seed_types)
    seeds = seeds.selectExpr("product_id", "explode(array_distinct(hunches)) AS kind")
    seed_scores = materialize(_score_types(seeds, texts, kinds, pairs))
    lower_bounds = seed_scores.groupBy("product_id").agg(
        F.max(struct("score", "kind")).alias("to_beat")
    )

    frequency_window = Window.partitionBy("product_id", "band").orderBy(
        desc("spread"), "word"
    )
    # A type reaches the upper bound only by tying with the baseline and every peak, each of which holds the greatest
    # name among its ties. This also prunes types that could at best tie and would then lose the tie-break.
    upper_bound = struct(
        (col("baseline.score") + F.sum("peak.gain").over(frequency_window)).alias(
            "score"
        ),
        least("baseline.kind", F.min("peak.kind").over(frequency_window)).alias("kind"),
    )
    unpruned = (
        known_tokens.join(lower_bounds, "product_id")
        .withColumn("bound", upper_bound)
        .where("bound > to_beat")
    )
    candidates = (
        skew_join(unpruned, pairs, ["word", "band"])
        .select("product_id", "kind")
        .distinct()
    )
    scores = seed_scores.union(
        _score_types(
            candidates.join(seed_scores, candidates.columns, "left_anti"),
            texts,
            kinds,
            pairs,
        )
    )
    return scores.groupBy("product_id").agg(
        F.expr("max_by(kind, struct(score, kind)) AS best")
    )


def _compute_baseline_scores(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Compute the ``baseline`` per word count and band: the highest score excluding word gains, and its type."""
    top_types = kinds.groupBy("band", "prior").agg(
        F.expr("max(struct(unseen, kind)) AS leader")
    )
    baseline = F.expr(
        "max(struct(prior + n_words * leader.unseen AS score, leader.kind AS kind)) AS baseline"
    )
    # Safe to collect: each distinct length w requires a text of w words, so there are few distinct lengths.
    lengths = lit(texts.agg(collect_set("n_words")).first()[0]).cast("array<int>")
    by_length = top_types.withColumn("n_words", explode(lengths)).groupBy(
        "n_words", "band"
    )
    return broadcast_if_small(by_length.agg(baseline))


def _score_types(
    candidates: DataFrame, texts: DataFrame, kinds: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute the ``score`` of each distinct (``product_id``, ``kind``) candidate over all the product's words."""
    tokens = candidates.join(texts, "product_id").selectExpr(
        "product_id", "kind", "explode(words) AS word"
    )
    by_candidate = skew_join(tokens, pairs, ["word", "kind"], "left").groupBy(
        "product_id", "kind"
    )
    totals = by_candidate.agg(
        count("*").alias("n_words"), F.expr("nvl(sum(gain), 0) AS gains")
    )
    score = "prior + n_words * unseen + gains AS score"
    return skew_join(totals, kinds, ["kind"]).selectExpr("product_id", "kind", score)


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e9 and rounded to a long, so that sums do not depend on row order."""
    return rint(log(value) * 1e9).cast("long")
