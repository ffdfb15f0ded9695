"""Ranking and selection over profile tables: top-k, per-group top-k, argmax and Pareto shares.

Ties are broken by the key ascending so every ranking is deterministic. Global top-k uses
``orderBy().limit(k)``, which Spark plans as a per-task top-k and a final merge of k rows per
task (``TakeOrderedAndProject``); the rank is numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.derive import HIGHLIGHT_HOURS, RISK_HIGH_ABOVE, RISK_MEDIUM_ABOVE, risk_level
from txnrisk.operators.profiles import HOUR_MIN_COUNT, rate_by

TOP_K = 10


def _rate_order(key: str) -> list[Column]:
    return [F.col("fraud_rate_percent").desc(), F.col(key).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based ``rank``."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_categories(by_category: DataFrame, k: int = TOP_K, high: float = RISK_HIGH_ABOVE,
                   medium: float = RISK_MEDIUM_ABOVE) -> DataFrame:
    """The ``k`` highest-rate categories of a category profile, ranked, with their risk tier."""
    ranked = top_k(by_category, _rate_order("merchant_category"), k)
    return ranked.select("rank", "merchant_category", "fraud_rate_percent",
                         "total_transactions",
                         risk_level("fraud_rate_percent", high, medium).alias("risk_level")).orderBy("rank")


def top_states(by_state: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-rate states of a state profile, ranked."""
    ranked = top_k(by_state, _rate_order("state"), k)
    return ranked.select("rank", "state", "fraud_rate_percent",
                         "total_transactions").orderBy("rank")


def supported_hours(by_hour: DataFrame, min_count: int = HOUR_MIN_COUNT) -> DataFrame:
    """Hourly rates of hours with at least ``min_count`` rows, in hour order."""
    return by_hour.where(F.col("total_transactions") >= min_count).orderBy("hour")


def hourly_series(by_hour: DataFrame, highlight: Sequence[int] = HIGHLIGHT_HOURS) -> DataFrame:
    """The rate of every observed hour, flagging the highlighted hours: the hour chart's data."""
    return (by_hour.select("hour", "fraud_rate_percent",
                           F.col("hour").isin(*highlight).alias("is_highlighted"))
            .orderBy("hour"))


def highest_risk(profile: DataFrame, key: str) -> DataFrame:
    """The profile row with the highest rate, ties to the smallest key; no row if empty."""
    return profile.orderBy(*_rate_order(key)).limit(1)


def highest_risk_category(by_category: DataFrame) -> DataFrame:
    """The highest-rate category of a category profile, even at rate 0; no row if empty."""
    return highest_risk(by_category, "merchant_category")


def highest_risk_state(by_state: DataFrame) -> DataFrame:
    """The highest-rate state of a state profile, even at rate 0; no row if empty."""
    return highest_risk(by_state, "state")


def peak_fraud_hour(by_hour: DataFrame, min_count: int = HOUR_MIN_COUNT) -> DataFrame:
    """The hour with the highest rate above 0 among hours with ``min_count`` rows; ties go to
    the earliest hour. No row when no hour qualifies."""
    qualifying = by_hour.where((F.col("total_transactions") >= min_count)
                               & (F.col("fraud_rate_percent") > 0))
    return qualifying.orderBy(F.col("fraud_rate_percent").desc(), F.col("hour")).limit(1)


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark limits each group inside every task before the shuffle, so only k rows per group
    and task are moved.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def category_rank_within_state(txns: DataFrame, min_count: int = 10, k: int = 3) -> DataFrame:
    """The ``k`` riskiest categories of each state, among categories with ``min_count`` rows
    in that state."""
    pairs = rate_by(txns, ["state", "merchant_category"], min_count)
    ranked = top_per_group(pairs, "state", _rate_order("merchant_category"), k)
    return ranked.select("state", "rank", "merchant_category", "total_transactions",
                         "fraud_transactions", "fraud_rate_percent").orderBy("state", "rank")


def peak_hour_by_category(by_category_hour: DataFrame,
                          min_count: int = HOUR_MIN_COUNT) -> DataFrame:
    """Per category, its hour with the highest rate above 0 among hours with ``min_count``
    rows, ties to the earliest hour."""
    qualifying = by_category_hour.where((F.col("total_transactions") >= min_count)
                                        & (F.col("fraud_rate_percent") > 0))
    best = top_per_group(qualifying, "merchant_category",
                         [F.col("fraud_rate_percent").desc(), F.col("hour")], 1, "_pick")
    return best.drop("_pick").orderBy("merchant_category")


def category_fraud_pareto(txns: DataFrame) -> DataFrame:
    """Categories from most to least fraud with the running share of all frauds they cover.

    The running sum is a window over the per-category aggregate, one row per category.
    """
    per_category = txns.groupBy("merchant_category").agg(
        F.sum("is_fraud").cast("bigint").alias("fraud_transactions"))
    order = [F.col("fraud_transactions").desc(), F.col("merchant_category").asc()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("fraud_transactions").over(everything)
    cumulative = F.sum("fraud_transactions").over(running)
    return (per_category
            .withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .withColumn("cumulative_frauds", cumulative.cast("bigint"))
            .withColumn("cumulative_share",
                        F.when(total > 0, F.col("cumulative_frauds") / total))
            .select("merchant_category", "position", "fraud_transactions",
                    "cumulative_frauds", "cumulative_share")
            .orderBy("position"))


def approx_top_fraud_merchants(txns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most frauds, with their fraud counts.

    Counts are exact: a partial aggregate per task folds even the largest merchant into one
    row before the shuffle, so an exact count costs no more than a sketch here.
    """
    per_merchant = (txns.groupBy("merchant_id")
                    .agg(F.sum("is_fraud").cast("bigint").alias("est_frauds"))
                    .where(F.col("est_frauds") > 0))
    return (per_merchant.orderBy(F.col("est_frauds").desc(), F.col("merchant_id")).limit(k))
