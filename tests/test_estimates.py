"""Test approximate aggregations against exact results and evaluate models on held-out data."""

from collections import Counter
from math import isfinite, log
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col

from shelfmark import plain_sql
from shelfmark.operators import models
from shelfmark.plans import insights, predictions
from tests.support import bag, run_sql


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, large_dir):
    query = """SELECT coalesce(store, '(all)'), coalesce(run_date::VARCHAR, '(all)'), count(*), count(DISTINCT asin)
               FROM crawl_quotes WHERE asin != '' GROUP BY CUBE (store, run_date)"""
    expected = {row[:3]: row[3] for row in bag(run_sql(query, large_dir))}
    estimated = {
        row[:3]: row[3] for row in bag(insights.approx_crawl_coverage(spark, large_dir))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_gap_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, large_dir
):
    query = """-- uses: sale_prices
               SELECT store, run_date, list(gap) FROM sale_prices
               WHERE basic_price > 0 AND gap IS NOT NULL GROUP BY ALL"""
    gaps_by_store_date = {
        row[:2]: row[2] for row in bag(run_sql(plain_sql.expand_ctes(query), large_dir))
    }
    quantiles = bag(insights.approx_gap_quantiles(spark, large_dir))
    assert len(quantiles) == 5 * len(gaps_by_store_date)
    for store, run_date, pct, count, estimate in quantiles:
        gaps = gaps_by_store_date[store, run_date]
        rank = pct / 100 * count
        tolerance = 0.01 * count + 1
        assert count == len(gaps) and estimate in gaps
        assert sum(gap < estimate for gap in gaps) <= rank + tolerance
        assert sum(gap <= estimate for gap in gaps) >= rank - tolerance


def test_cost_model_outperforms_median_baseline(spark, large_dir):
    rows = predictions.predict_missing_costs(spark, large_dir).collect()
    median_cost = median(float(row.known_cost) for row in rows if row.subset == "train")
    test_rows = [row for row in rows if row.subset == "test"]
    error = median(
        abs(log(row.predicted_cost / float(row.known_cost))) for row in test_rows
    )
    assert len(test_rows) >= 300
    assert error <= 0.6 * median(
        abs(log(median_cost / float(row.known_cost))) for row in test_rows
    )


def test_known_cost_is_lowest_quote_on_latest_date(spark, awkward_dir):
    query = """-- uses: quotes, normalize_isbns
               SELECT variant_id,
                      (SELECT first(basic_price ORDER BY run_date DESC, basic_price) FROM quotes q
                       WHERE basic_price > 0 AND q.store = n.store AND q.isbn10 = n.isbn10
                         AND item_condition = if(title ILIKE '%used%', 'used', 'new'))
               FROM normalize_isbns n JOIN variants USING (variant_id) WHERE converted"""
    estimates = predictions.predict_missing_costs(spark, awkward_dir)
    assert bag(estimates, "variant_id", "known_cost") == bag(
        run_sql(plain_sql.expand_ctes(query), awkward_dir)
    )
    assert all(
        cost > 0 and isfinite(cost) for (cost,) in bag(estimates, "predicted_cost")
    )


def test_disapproval_model_meets_auc_threshold(spark, large_dir):
    test_rows = (
        predictions.predict_disapproval(spark, large_dir)
        .where("subset = 'test'")
        .collect()
    )
    positives, negatives = (
        [row.risk for row in test_rows if row.disapproved is label]
        for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert len(test_rows) >= 500
    assert auc >= 0.72


def test_every_offer_gets_a_risk_score(spark, awkward_dir):
    scored = predictions.predict_disapproval(spark, awkward_dir)
    published = run_sql("SELECT DISTINCT store, feed_id FROM feed_offers", awkward_dir)
    assert bag(scored, "store", "feed_id") == bag(published)
    assert all(0 <= risk <= 1 for (risk,) in bag(scored, "risk"))


def test_type_classifier_meets_accuracy_threshold(spark, sample_dir, large_dir):
    for data_dir in (sample_dir, large_dir):
        rows = predictions.suggest_product_types(spark, data_dir).collect()
        is_correct = [
            row.suggested_type == row.product_type
            for row in rows
            if row.subset == "test"
        ]
        assert len(is_correct) >= 200
        assert sum(is_correct) >= 0.75 * len(is_correct)
        assert {row.suggested_type for row in rows} <= {
            row.product_type for row in rows if row.subset == "train"
        }


def test_type_classifier_handles_high_cardinality_labels(spark):
    products = spark.range(15_000).selectExpr(
        "id AS product_id",
        "'type ' || id % 5000 AS product_type",
        "'a book on ' || translate(string(id % 5000), '0123456789', 'klmnopqrst') AS title",
        "'book, paper' AS tags",
        "if(id < 10000, 'train', 'test') AS subset",
    )
    assert (
        models.suggest_types(products)
        .where("subset = 'test' AND suggested_type = product_type")
        .count()
        >= 4_990
    )


def get_suggested_types(
    spark, train_rows: list[tuple[str, str]], titles: list[str]
) -> dict[str, str]:
    rows = [(*row, "train") for row in train_rows] + [
        (None, title, "unlabelled") for title in titles
    ]
    schema = (
        "product_id long, tags string, product_type string, title string, subset string"
    )
    products = spark.createDataFrame(
        [(product_id, None, *row) for product_id, row in enumerate(rows)], schema
    )
    return dict(
        bag(
            models.suggest_types(products).where("subset != 'train'"),
            "title",
            "suggested_type",
        ).elements()
    )


def test_type_without_token_overlap_can_score_highest(spark):
    train_rows = [
        ("Law", "torts " + " ".join(f"w{n}" for n in range(50))),
        ("Art", "oils"),
    ]
    assert get_suggested_types(spark, train_rows, ["torts", "torts x y z"]) == {
        "torts": "Law",
        "torts x y z": "Art",
    }


def test_tied_candidate_types_are_pruned_before_scoring(spark, monkeypatch):
    counts, original = [], models._score_types
    monkeypatch.setattr(
        models,
        "_score_types",
        lambda *dfs: counts.append(dfs[0].count()) or original(*dfs),
    )
    train_rows = [(f"type {n:03}", f"book w{n}") for n in range(500)]
    titles = [f"book x{n}" for n in range(1_000)]
    assert set(get_suggested_types(spark, train_rows, titles).values()) == {"type 499"}
    assert sum(counts) <= 2 * (len(train_rows) + len(titles))


def test_suggestions_maximize_score_with_skewed_classes_and_shared_vocabulary(spark):
    rng = Random(0)
    vocab = [f"w{n}" for n in range(30)]
    train_rows = [("hot", " ".join(rng.sample(vocab, 4))) for _ in range(600)]
    for n in range(40):
        class_vocab = rng.sample(vocab, 5)
        train_rows += [
            (f"small {n}", " ".join(rng.sample(class_vocab, 4)))
            for _ in range(rng.randint(1, 20))
        ]
    class_counts = Counter(label for label, _ in train_rows)
    word_counts = Counter(
        (label, word) for label, title in train_rows for word in title.split()
    )

    def score(label: str, title: str) -> float:
        smoothed_total = 4 * class_counts[label] + models.WORD_SMOOTHING * len(vocab)
        likelihoods = (
            (word_counts[label, word] + models.WORD_SMOOTHING) / smoothed_total
            for word in title.split()
        )
        return log(class_counts[label]) + sum(map(log, likelihoods))

    titles = [
        " ".join(rng.sample([*vocab, "unheard"], rng.randint(2, 6))) for _ in range(400)
    ]
    suggested = get_suggested_types(spark, train_rows, titles)
    best_scores = [
        max(score(label, title) for label in class_counts) for title in titles
    ]
    assert [score(suggested[title], title) for title in titles] == pytest.approx(
        best_scores, abs=1e-7
    )
    assert len(set(suggested.values())) > 10


def test_cost_model_handles_high_cardinality_product_types(spark):
    variants = spark.range(12_000).selectExpr(
        "id AS variant_id",
        "'type ' || id % 3000 AS product_type",
        "CAST(exp(1 + pmod(xxhash64(id % 3000), 100) / 25) AS decimal(12,2)) AS known_cost",
        "if(id < 9000, 'train', 'test') AS subset",
        *("'New' AS title", "'new' AS item_condition", "450 AS grams", "1D AS weight"),
    )
    test_rows = models.estimate_costs(variants).where("subset = 'test'").collect()
    median_cost = median(float(row.known_cost) for row in test_rows)
    error = median(
        abs(log(row.predicted_cost / float(row.known_cost))) for row in test_rows
    )
    assert error <= 0.05 * median(
        abs(log(median_cost / float(row.known_cost))) for row in test_rows
    )


def test_disapproval_threshold_is_learned_from_training_rows(spark):
    offers = spark.range(2_000).selectExpr(
        "array(double(id % 1000)) AS measures",
        "if(id < 1000, 'train', 'test') AS subset",
        "if(id < 1000, id > 700, id < 1300) AS disapproved",
    )
    risks = dict(
        bag(models.estimate_disapproval(offers), "measures", "risk").elements()
    )
    assert risks[650.0,] < 0.1 and risks[750.0,] > 0.9 and risks[100.0,] < 0.1


def test_held_out_labels_do_not_leak_into_training(spark):
    products = spark.sql(
        """SELECT *, CAST(NULL AS string) AS tags, xxhash64(title) AS product_id
           FROM VALUES ('oils', 'Art', false), ('torts', 'Law', false), ('soups', 'Food', true), (NULL, NULL, false)
                AS products(title, product_type, held_out)"""
    )
    labelled = products.withColumn(
        "subset", models.subset(col("product_type"), col("held_out"))
    )
    assert set(bag(models.suggest_types(labelled), "suggested_type")) == {
        ("Art",),
        ("Law",),
    }
