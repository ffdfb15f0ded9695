"""Card activity over time: bursts of payments and what preceded a card's first fraud.

A fleet card can hold a large share of all payments, so nothing here partitions by card
alone. The burst count partitions by (card, ten-minute bucket) instead, and per-card
summaries are partial aggregates that fold a hot card inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURST_SECONDS = 600
BURST_MIN_TRANSACTIONS = 5


def burst_sizes(txns: DataFrame, span_seconds: int = BURST_SECONDS) -> DataFrame:
    """Each row of ``txns`` with ``burst``: rows of the same card whose ``unix_time`` lies in
    [its unix_time - span, its unix_time], itself and equal times included.

    Rows are placed in aligned buckets of ``span_seconds``; every row is also copied into the
    next bucket as a look-back row (one ``explode``, so the input is read once). A row's
    window then lies inside its own bucket and the look-back rows from the previous one, so
    the count is an exact range frame within (card, bucket) partitions, and even the busiest
    card is split by time.
    """
    shift = F.explode(F.array(F.lit(0), F.lit(1)))
    copies = (txns.withColumn("_shift", shift)
              .withColumn("_bucket", F.floor(F.col("unix_time") / span_seconds)
                          + F.col("_shift")))
    span = (Window.partitionBy("cc_num", "_bucket").orderBy("unix_time")
            .rangeBetween(-span_seconds, 0))
    return (copies.withColumn("burst", F.count(F.lit(1)).over(span))
            .where(F.col("_shift") == 0).drop("_bucket", "_shift"))


def card_velocity_bursts(txns: DataFrame, span_seconds: int = BURST_SECONDS,
                         min_transactions: int = BURST_MIN_TRANSACTIONS) -> DataFrame:
    """Cards whose largest burst within ``span_seconds`` reaches ``min_transactions``, with
    their rows and frauds."""
    sized = burst_sizes(txns.select("cc_num", "unix_time", "is_fraud"), span_seconds)
    return (sized.groupBy("cc_num")
            .agg(F.max("burst").cast("bigint").alias("max_burst"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.sum("is_fraud").cast("bigint").alias("frauds"))
            .where(F.col("max_burst") >= min_transactions))


def first_fraud_per_card(txns: DataFrame) -> DataFrame:
    """For each card with a fraud: its first fraud's time and id, and the count and amount of
    the card's payments strictly before it.

    The first fraud per card is a small aggregate (one row per defrauded card). Joining it
    back to the card's payments lets skew-join handling split a hot card's rows over tasks,
    and the prior activity is then a partial aggregate per card.
    """
    txns = txns.select("cc_num", "unix_time", "trans_num", "is_fraud", "amount")
    first = (txns.where(F.col("is_fraud") == 1)
             .groupBy("cc_num")
             .agg(F.min(F.struct("unix_time", "trans_num")).alias("_first"))
             .select("cc_num",
                     F.col("_first.unix_time").alias("first_fraud_unix_time"),
                     F.col("_first.trans_num").alias("first_fraud_trans_num")))
    prior = (txns.select("cc_num", "unix_time", "amount")
             .join(first.select("cc_num", "first_fraud_unix_time"), "cc_num", "inner")
             .where(F.col("unix_time") < F.col("first_fraud_unix_time"))
             .groupBy("cc_num")
             .agg(F.count(F.lit(1)).alias("prior_transactions"),
                  F.sum("amount").alias("prior_amount")))
    return (first.join(prior, "cc_num", "left")
            .select("cc_num", "first_fraud_unix_time", "first_fraud_trans_num",
                    F.coalesce("prior_transactions", F.lit(0)).cast("bigint")
                    .alias("prior_transactions"),
                    F.coalesce("prior_amount", F.lit(0.0)).alias("prior_amount")))
