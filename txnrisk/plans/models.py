"""Model and iterative jobs over a tables folder: k-means amount bands, fraud-graph
components, fraud scoring with held-out evaluation, and review scores from fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import clustering, graph
from txnrisk.operators import model as M
from txnrisk.plans.common import current_transactions, valid_transactions
from txnrisk.plans.labels import corrected_labels


def amount_kmeans_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five data-driven amount bands by one-dimensional k-means, with their fraud rates."""
    return clustering.amount_kmeans_bands(valid_transactions(spark, tables_dir))


def fraud_card_merchant_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cards linked through merchants where they suffered fraud."""
    return graph.fraud_card_merchant_components(valid_transactions(spark, tables_dir))


def fraud_classifier_train_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on curated transactions before October 2025 and score the later ones."""
    return M.train_and_score(current_transactions(spark, tables_dir))


def fraud_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and calibration by score band on held-out months.

    The classifier trains on the months before the cutoff and scores the months after it;
    both sides use final labels, after later fraud reports have corrected the feed.
    """
    labelled = corrected_labels(spark, tables_dir)
    return M.evaluate_by_score_band(M.train_and_score(labelled))


def fraud_report_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreported transactions scored by how likely a report would overturn their label."""
    return M.review_scores(corrected_labels(spark, tables_dir))
