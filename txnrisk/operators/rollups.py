"""Several groupings from one scan: grouping sets over the cleaned feed.

One ``groupingSets`` aggregate computes the rates of every dimension in a single pass and a
single shuffle of partial rows. Spark expands each row once per set inside the same
generated code as the partial aggregate, so the expansion never materializes.

Grouping sets yield no grand-total row on empty input, so the total is re-summed from a
finer set that covers every row. The grouped result, one row per group, is checkpointed to
the shared checkpoint folder first, so the levels and the total both read it and the feed
is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import hour_of_day
from txnrisk.operators.profiles import RATE_COLUMNS, rate_columns
from txnrisk.sources.storage import ensure_checkpoint_dir


def _stored(grouped: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(grouped.sparkSession)
    return grouped.checkpoint(eager=True)


def _total_from(levels: DataFrame, level_col: str, level: str) -> DataFrame:
    """One row of rate measures re-summed from the rows of one level; 0 when empty.

    The sums are conditional, so the aggregate reads the level rows as they are.
    """
    in_level = F.col(level_col) == level
    t = F.coalesce(F.sum(F.when(in_level, F.col("total_transactions"))), F.lit(0))
    f = F.coalesce(F.sum(F.when(in_level, F.col("fraud_transactions"))), F.lit(0))
    return (levels.agg(t.alias("_t"), f.alias("_f"))
            .select(F.col("_t").cast("bigint").alias("total_transactions"),
                    F.col("_f").cast("bigint").alias("fraud_transactions"),
                    F.coalesce(F.try_divide(F.col("_f"), F.col("_t")) * 100, F.lit(0.0))
                    .alias("fraud_rate_percent")))


def fraud_rates_all_dimensions(txns: DataFrame) -> DataFrame:
    """Rates by category, state, hour and amount band, plus an overall row, in one long table
    of (dimension, key, rate measures)."""
    dims = txns.select(
        "merchant_category", "state",
        hour_of_day("transaction_time").alias("hour"),
        derive.amount_band("amount").alias("band"),
        "is_fraud")
    sets = [["merchant_category"], ["state"], ["hour"], ["band"]]
    grouped = _stored(dims.groupingSets(sets, "merchant_category", "state", "hour", "band")
                      .agg(*rate_columns(), F.grouping_id().alias("_gid")))
    # grouping_id bits follow the grouping columns, first column highest: 0 marks the grouped one.
    dimension = (F.when(F.col("_gid") == 0b0111, "category")
                 .when(F.col("_gid") == 0b1011, "state")
                 .when(F.col("_gid") == 0b1101, "hour")
                 .otherwise("band"))
    key = F.coalesce(F.col("merchant_category"), F.col("state"),
                     F.col("hour").cast("string"), F.col("band"))
    # Rows without an hour form a NULL-key hour group, dropped here; every category key is
    # present, so the total re-summed from the category rows still counts every row.
    levels = (grouped.select(dimension.alias("dimension"), key.alias("key"), *RATE_COLUMNS)
              .where(F.col("key").isNotNull()))
    total = _total_from(levels, "dimension", "category") \
        .select(F.lit("total").alias("dimension"), F.lit("all").alias("key"), *RATE_COLUMNS)
    return levels.unionByName(total)


def fraud_by_category_state_rollup(txns: DataFrame) -> DataFrame:
    """Rates per (category, state), per category (state NULL) and overall, in one table."""
    grouped = _stored(txns.groupingSets([["merchant_category", "state"], ["merchant_category"]],
                                        "merchant_category", "state")
                      .agg(*rate_columns(), F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, "category_state").otherwise("category")
    levels = grouped.select(level.alias("level"), "merchant_category", "state", *RATE_COLUMNS)
    total = _total_from(levels, "level", "category").select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("merchant_category"),
        F.lit(None).cast("string").alias("state"), *RATE_COLUMNS)
    return levels.unionByName(total)

