"""Approximate aggregates: mergeable sketches whose state per group is bounded in size.

``percentile_approx`` keeps a quantile summary of at most about ``accuracy`` entries per
group and ``hll_sketch_agg`` an Apache DataSketches HyperLogLog sketch, so a group holding a
large share of the feed costs the same memory as a small one, and partial sketches merge
after the shuffle. The DataSketches sketch keeps exact hash coupons while a group is small
and switches to registers only as it grows, so small groups are counted without the register
collisions that make a plain HyperLogLog miscount a handful of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.profiles import CATEGORY_MIN_COUNT

PERCENTILES = (0.5, 0.9, 0.99)
# Log2 of the distinct-count sketch's register count: 2^12 registers give a relative
# standard error of about 1.6%.
DISTINCT_LG_K = 12


def approx_amount_percentiles(txns: DataFrame, min_count: int = CATEGORY_MIN_COUNT,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per category with ``min_count``
    rows; rank error at most n / ``accuracy``."""
    quantiles = F.percentile_approx("amount", list(PERCENTILES), accuracy)
    return (txns.groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("transaction_count"), quantiles.alias("_q"))
            .where(F.col("transaction_count") >= min_count)
            .select("merchant_category", "transaction_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_cards(txns: DataFrame, key: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact row count and estimated distinct cards per ``key``."""
    sketch = F.hll_sketch_agg("cc_num", lg_k)
    return (txns.groupBy(key)
            .agg(F.count(F.lit(1)).alias("transactions"), sketch.alias("_sketch"))
            .select(key, "transactions",
                    F.round(F.hll_sketch_estimate("_sketch")).cast("bigint")
                    .alias("distinct_cards")))
