"""Data-driven amount bands: one-dimensional k-means (Lloyd's algorithm) over valid amounts.

The feed is first compacted into a histogram, one row per distinct amount with its row and
fraud counts, which every iteration then reads instead of the feed. Each iteration assigns
histogram rows to their nearest center and sums them per cluster in one Spark aggregate; only
the k per-cluster sums return to the driver, which moves the centers. In one dimension every
cluster is an interval of amounts, so an unchanged (count, min, max) per cluster means an
unchanged assignment, which is the stopping rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import ensure_checkpoint_dir

# Starting centers of the five amount clusters, in dollars, ascending.
INITIAL_CENTERS = (5.0, 30.0, 75.0, 300.0, 1000.0)


def amount_histogram(txns: DataFrame) -> DataFrame:
    """Rows and frauds per distinct amount.

    Written to the checkpoint folder, so every iteration, and a lost executor, reads it
    instead of rescanning the feed.
    """
    ensure_checkpoint_dir(txns.sparkSession)
    hist = txns.groupBy("amount").agg(F.count(F.lit(1)).alias("rows"),
                                      F.sum("is_fraud").alias("frauds"))
    return hist.checkpoint(eager=True)


def assign_clusters(hist: DataFrame, centers: Sequence[float]) -> DataFrame:
    """Adds ``cluster`` (1-based): the nearest center, exact ties to the lower center."""
    candidates = [F.struct(F.abs(F.col("amount") - F.lit(float(c))).alias("d"),
                           F.lit(float(c)).alias("c"), F.lit(i + 1).alias("k"))
                  for i, c in enumerate(centers)]
    return hist.withColumn("cluster", F.least(*candidates)["k"])


def _cluster_sums(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("amount") * F.col("rows")).alias("amount_sum"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.sum("frauds").alias("frauds"))


def fit_centers(hist: DataFrame, initial: Sequence[float] = INITIAL_CENTERS) -> list[float]:
    """Run Lloyd's iterations to convergence and return the final centers."""
    centers = [float(c) for c in initial]
    previous = None
    while True:
        sums = {r["cluster"]: r for r in _cluster_sums(assign_clusters(hist, centers)).collect()}
        signature = {k: (r["rows"], r["min_amount"], r["max_amount"]) for k, r in sums.items()}
        centers = [sums[i + 1]["amount_sum"] / sums[i + 1]["rows"] if (i + 1) in sums else c
                   for i, c in enumerate(centers)]
        if signature == previous:
            return centers
        previous = signature


def amount_kmeans_bands(txns: DataFrame, initial: Sequence[float] = INITIAL_CENTERS) -> DataFrame:
    """Per non-empty cluster: its center, row count, amount range and fraud rate measures."""
    hist = amount_histogram(txns)
    centers = fit_centers(hist, initial)
    sums = _cluster_sums(assign_clusters(hist, centers))
    return sums.select(
        F.col("cluster").cast("int").alias("cluster"),
        (F.col("amount_sum") / F.col("rows")).alias("center"),
        F.col("rows").cast("bigint").alias("transaction_count"),
        "min_amount", "max_amount",
        F.col("rows").cast("bigint").alias("total_transactions"),
        F.col("frauds").cast("bigint").alias("fraud_transactions"),
        (F.col("frauds") / F.col("rows") * 100).alias("fraud_rate_percent")).orderBy("cluster")
