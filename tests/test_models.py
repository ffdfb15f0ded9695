"""Iterative and learned jobs against brute-force versions and a held-out baseline."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import clustering, graph
from txnrisk.operators import model as M
from txnrisk.plans import models
from txnrisk.plans.common import current_transactions, valid_transactions


def _lloyd(amounts: np.ndarray, weights: np.ndarray, centers: list[float]):
    centers = np.array(centers, dtype=float)
    previous = None
    while True:
        distance = np.abs(amounts[:, None] - centers[None, :])
        assign = distance.argmin(axis=1)
        if previous is not None and (assign == previous).all():
            return centers, assign
        previous = assign
        centers = np.array([
            (amounts[assign == k] * weights[assign == k]).sum() / weights[assign == k].sum()
            if weights[assign == k].sum() else centers[k] for k in range(len(centers))])


def test_kmeans_matches_brute_force(spark, data_dir):
    txns = valid_transactions(spark, f"{data_dir}/sf0.01")
    pdf = txns.groupBy("amount").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum("is_fraud").alias("f")).toPandas()
    centers, assign = _lloyd(pdf.amount.values, pdf.n.values, list(clustering.INITIAL_CENTERS))
    result = models.amount_kmeans_bands(spark, f"{data_dir}/sf0.01").collect()
    for row in result:
        members = pdf[assign == row.cluster - 1]
        assert row.transaction_count == members.n.sum()
        assert row.fraud_transactions == members.f.sum()
        assert row.min_amount == members.amount.min()
        assert row.max_amount == members.amount.max()
        assert row.center == pytest.approx(centers[row.cluster - 1], rel=1e-9)
    assert sum(r.transaction_count for r in result) == txns.count()


def test_kmeans_ties_go_to_lower_center(spark):
    hist = spark.createDataFrame([(15.0, 1, 0)], "amount double, rows long, frauds long")
    assigned = clustering.assign_clusters(hist, [10.0, 20.0]).first()
    assert assigned.cluster == 1


def _components(edges: pd.DataFrame) -> dict[int, int]:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, merchant in edges.itertuples(index=False):
        a, b = find(("c", card)), find(("m", merchant))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for card, merchant in edges.itertuples(index=False):
        groups.setdefault(find(("c", card)), set()).add(card)
    return {card: min(cards) for cards in groups.values() for card in cards}


def test_components_match_union_find(spark, data_dir):
    txns = valid_transactions(spark, f"{data_dir}/odd")
    edges = graph.fraud_edges(txns).toPandas()
    expected = _components(edges)
    rows = models.fraud_card_merchant_components(spark, f"{data_dir}/odd").collect()
    assert {r.cc_num: r.component_id for r in rows} == expected


def test_components_on_a_chain(spark):
    # Made-up chain: cards 5-4-3-2-1 linked through shared merchants, plus a lone pair.
    rows = [(5, 100), (4, 100), (4, 101), (3, 101), (3, 102), (2, 102), (2, 103), (1, 103),
            (9, 200)]
    txns = spark.createDataFrame([(c, m, 1) for c, m in rows],
                                 "cc_num long, merchant_id long, is_fraud int")
    out = {r.cc_num: (r.component_id, r.component_cards, r.component_merchants)
           for r in graph.fraud_card_merchant_components(txns).collect()}
    assert out == {5: (1, 5, 4), 4: (1, 5, 4), 3: (1, 5, 4), 2: (1, 5, 4), 1: (1, 5, 4),
                   9: (9, 1, 1)}


def test_classifier_beats_category_baseline(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scored = models.fraud_classifier_train_score(spark, tables).cache()
    curated = current_transactions(spark, tables)
    train, test = M.split_by_time(curated)
    assert scored.count() == test.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    per_category = train.groupBy("merchant_category").agg(
        F.avg((F.col("is_fraud") == 1).cast("double")).alias("rate"))
    overall = train.agg(F.avg((F.col("is_fraud") == 1).cast("double"))).first()[0]
    baseline = (test.join(per_category, "merchant_category", "left")
                .withColumn("score", F.coalesce("rate", F.lit(overall))))
    assert M.area_under_roc(scored) >= M.area_under_roc(baseline) - 0.01


def test_nothing_to_learn_from_scores_zero(spark, data_dir):
    late = current_transactions(spark, f"{data_dir}/sf0.001").where(F.col("unix_time") >= M.TRAIN_BEFORE_UNIX)
    scored = M.train_and_score(late).collect()
    assert len(scored) == late.count() and {row.score for row in scored} == {0.0}


def test_evaluation_bands_are_consistent(spark, data_dir):
    bands = models.fraud_model_evaluation(spark, f"{data_dir}/sf0.01").collect()
    assert [b.score_band for b in bands] == sorted(b.score_band for b in bands)
    recalls = [b.recall_at_threshold for b in bands]
    assert recalls == sorted(recalls, reverse=True)
    assert bands[0].recall_at_threshold == pytest.approx(1.0)


def test_payments_are_not_gathered_by_category(spark, capsys):
    train = spark.range(3_000_000).selectExpr("if(id % 4 < 2, 'shop', 'travel') AS merchant_category", "int(id % 2) AS is_fraud")
    rates, overall = M.category_rates(train)
    assert overall == 0.5 and {tuple(row) for row in rates.collect()} == {("shop", 0.5), ("travel", 0.5)}
    train.join(rates, "merchant_category", "left").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_training_rows_are_dealt_out_evenly(spark):
    rows = M.in_even_parts(spark.range(10_000, numPartitions=1), 10_000, rows_per_task=100)
    sizes = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 100 and max(sizes) <= 110


@pytest.mark.parametrize("learn", [M.train_and_score, M.review_scores])
def test_learning_computes_its_input_once(spark, learn):
    computed = spark.sparkContext.accumulator(0)

    def count(category):
        computed.add(1)
        return category

    # Made-up payments, half of them before the cutoff and reported.
    payments = spark.range(200).selectExpr(
        "concat('t', id) AS trans_num", "id AS cc_num", "if(id % 2 = 0, 'shop', 'travel') AS merchant_category",
        "double(id + 1) AS amount", f"{M.TRAIN_BEFORE_UNIX} - 100 + id AS unix_time", "'1980-01-01' AS dob",
        "40D AS latitude", "-75D AS longitude", "40.1D AS merch_lat", "-75.1D AS merch_long",
        "1000 AS city_population", "'F' AS gender", "int(id % 2) AS feed_is_fraud", "int(id % 3 = 0) AS is_fraud",
        "if(id < 100, 'report', 'feed') AS label_source")
    scored = learn(payments.withColumn("merchant_category", F.udf(count, "string")("merchant_category"))).collect()
    assert {row.trans_num for row in scored} == {f"t{i}" for i in range(100, 200)}
    assert computed.value == 200


def test_training_computes_its_features_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(hour):
        computed.add(1)
        return hour

    # Made-up features: frauds happen at even hours.
    rows = spark.range(200).select(*[(F.col("id") % 24).cast("double").alias(name) for name in M.FEATURES],
                                   (F.col("id") % 24 % 2 == 0).cast("int").alias("is_fraud"))
    rows = rows.withColumn("hour", F.udf(count, "double")("hour"))
    model = M.fit_classifier(M.in_even_parts(rows, 200))
    assert computed.value == 200
    assert len(model.stages[-1].trees) == 40 and not model.stages[-1].getCacheNodeIds()
