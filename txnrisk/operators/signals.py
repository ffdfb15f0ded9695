"""Do the report's risk signals hold up: on later months, in combination, and across a region."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.operators.profiles import CATEGORY_MIN_COUNT, GRID_MIN_COUNT, fraud_hotspot_grid
from txnrisk.sources.storage import run_dir, write_table

#: Payments from here on (1 October 2025, UTC) test what earlier ones taught.
TEST_FROM = 1_759_276_800
LARGE_AMOUNT = 500
SEGMENT_MIN_COUNT = 10
_TRAITS = ("merchant_category", "state", "hour", "amount_range")
_Z = 1.96  # of a 95 percent interval


def signal_backtest(txns: DataFrame, test_from: int = TEST_FROM, min_count: int = CATEGORY_MIN_COUNT,
                    risky_above: float = derive.RISK_HIGH_ABOVE, large_amount: float = LARGE_AMOUNT) -> DataFrame:
    """Later payments and frauds per combination of three signals.

    The signals are a category that was risky in earlier payments, a late evening hour and a
    large amount. Earlier and later payments are counted in one pass, per category and signals;
    which categories were risky is decided on these few rows.
    """
    test = F.col("unix_time") >= test_from
    fraud = F.col("is_fraud") == 1
    counts = txns.groupBy("merchant_category", derive.utc_hour("unix_time").isin(*derive.HIGHLIGHT_HOURS).alias("late_evening"),
                          (F.col("amount") >= large_amount).alias("large_amount")).agg(
        F.count_if(~test).alias("learnt"), F.count_if(~test & fraud).alias("learnt_frauds"), F.count_if(test).alias("tested"),
        F.count_if(test & fraud).alias("tested_frauds"), F.sum(F.when(test & fraud, F.col("amount"))).alias("amount"))
    of_category = Window.partitionBy("merchant_category")
    learnt, frauds = F.sum("learnt").over(of_category), F.sum("learnt_frauds").over(of_category)
    risky = (learnt >= min_count) & (frauds * 100 > learnt * risky_above)
    total, found = F.sum("tested"), F.sum("tested_frauds")
    return (counts.withColumn("risky_category", risky).where("tested > 0")
            .groupBy("risky_category", "late_evening", "large_amount")
            .agg(total.alias("transactions"), found.alias("frauds"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("fraud_amount"),
                 (found / total * 100).alias("fraud_rate_percent")))


def regional_hotspots(txns: DataFrame, min_count: int = GRID_MIN_COUNT) -> DataFrame:
    """Getis-Ord Gi* score of every grid cell's fraud rate, weighed with its neighbours.

    The grid has one cell per degree, so at most 64,800; only they are spread to their
    neighbours, never payments. The score is null where all cells are neighbours or all rates
    are equal.
    """
    cells = write_table(fraud_hotspot_grid(txns, min_count).select("lat_cell", "long_cell", "fraud_rate_percent"),
                        run_dir(txns.sparkSession, "grid-cells"))
    rate = F.col("fraud_rate_percent")
    n, mean, deviation, least, most = cells.agg(F.count(rate), F.avg(rate), F.stddev_pop(rate), F.min(rate), F.max(rate)).first()
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    spread = (cells.select("lat_cell", "long_cell", rate.alias("rate"), F.explode(steps).alias("north"))
              .select("*", F.explode(steps).alias("east"))
              .groupBy((F.col("lat_cell") + F.col("north")).alias("lat_cell"), (F.col("long_cell") + F.col("east")).alias("long_cell"))
              .agg(F.count("rate").alias("neighbourhood_cells"), F.sum("rate").alias("rates")))
    k = F.col("neighbourhood_cells")
    score = F.lit(None).cast("double")
    if n > 1 and least < most:
        score = F.when(k < n, (F.col("rates") - k * mean) / (deviation * F.sqrt(k * (n - k) / (n - 1))))
    return cells.join(spread, ["lat_cell", "long_cell"]).select(
        "lat_cell", "long_cell", "fraud_rate_percent", "neighbourhood_cells", score.alias("hotspot_score"))


def risk_segments(txns: DataFrame, min_count: int = SEGMENT_MIN_COUNT) -> DataFrame:
    """Combinations of category, state, hour and amount band with more fraud than their parts explain.

    A combination stays if the lower end of its rate's 95 percent interval exceeds the rate of
    every combination with one trait fewer. Payments are counted once per full combination; all
    wider ones are sums of these counts.
    """
    traits = txns.select("merchant_category", "state", derive.utc_hour("unix_time").alias("hour"),
                         derive.amount_band("amount").alias("amount_range"), "is_fraud")
    full = traits.groupBy(*_TRAITS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("f"))
    segments = write_table(full.cube(*_TRAITS).agg(F.sum("n").alias("transactions"), F.sum("f").alias("frauds")),
                           run_dir(txns.sparkSession, "segments"))
    n, p = F.col("transactions"), F.col("frauds") / F.col("transactions")
    low = (p + _Z**2 / (2 * n) - _Z * F.sqrt(p * (1 - p) / n + _Z**2 / (4 * n * n))) / (1 + _Z**2 / n)
    able = segments.where((n >= min_count) & (F.col("frauds") > 0)).withColumn("low", low)
    wider = segments.select(*[F.col(name).alias(f"wide_{name}") for name in _TRAITS], p.alias("wide_rate"))
    without = F.explode(F.array(*[F.struct(*[(F.lit(None) if other == name else F.col(other)).cast(traits.schema[other].dataType).alias(f"of_{other}")
                                             for other in _TRAITS], F.col(name).isNotNull().alias("fixed")) for name in _TRAITS]))
    same = reduce(lambda a, b: a & b, [F.col(f"of_{name}").eqNullSafe(F.col(f"wide_{name}")) for name in _TRAITS])
    return (able.select("*", without.alias("parent")).where("parent.fixed").select(*able.columns, "parent.*").join(wider, same)
            .groupBy(*_TRAITS, "transactions", "frauds", "low").agg(F.max("wide_rate").alias("widest")).where("low > widest")
            .select(*_TRAITS, "transactions", "frauds", (p * 100).alias("fraud_rate_percent"), (F.col("low") * 100).alias("low_rate_percent")))
