"""Fraud profiles: rate measures per grouping key over cleaned transactions.

The rate measures are ``total_transactions = count(*)``, ``fraud_transactions = sum(is_fraud)``
and ``fraud_rate_percent = fraud_transactions / total_transactions * 100``, unrounded. Every
profile is a single hash aggregate with map-side partial aggregation, so a grouping key that
holds a large share of the rows (one marketplace merchant, one fleet card, one state) adds
one partial row per task to the shuffle rather than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import TIME_FORMATS, hour_of_day, parse_iso_date, with_columns_once

CATEGORY_MIN_COUNT = 10
STATE_MIN_COUNT = 20
HOUR_MIN_COUNT = 10
JOB_MIN_COUNT = 20
GRID_MIN_COUNT = 20

RATE_COLUMNS = ("total_transactions", "fraud_transactions", "fraud_rate_percent")


def rate_columns(label: str = "is_fraud") -> list[Column]:
    """Aggregate expressions of the three rate measures."""
    total = F.count(F.lit(1))
    frauds = F.sum(label)
    return [total.alias("total_transactions"),
            frauds.cast("bigint").alias("fraud_transactions"),
            (frauds / total * 100).alias("fraud_rate_percent")]


def rate_from_sums(total: Column | str, frauds: Column | str) -> list[Column]:
    """Rate measures re-derived from summed counts of a finer grouping."""
    t = F.col(total) if isinstance(total, str) else total
    f = F.col(frauds) if isinstance(frauds, str) else frauds
    return [t.cast("bigint").alias("total_transactions"),
            f.cast("bigint").alias("fraud_transactions"),
            (f / t * 100).alias("fraud_rate_percent")]


def rate_by(txns: DataFrame, keys: Sequence[str | Column], min_count: int | None = None,
            extra: Sequence[Column] = ()) -> DataFrame:
    """Rate measures, plus any ``extra`` aggregates, per group; groups below ``min_count`` rows
    are dropped."""
    out = txns.groupBy(*keys).agg(*rate_columns(), *extra)
    if min_count is not None:
        out = out.where(F.col("total_transactions") >= min_count)
    return out


def with_hour(txns: DataFrame, column: str = "transaction_time",
              formats: Sequence[str] = TIME_FORMATS) -> DataFrame:
    """Adds ``hour`` (0-23) of the wall-clock transaction time; rows without one keep NULL."""
    return with_columns_once(txns, {"hour": hour_of_day(column, formats)})


def with_amount_band(txns: DataFrame, edges: Sequence[float] = derive.AMOUNT_BAND_EDGES) -> DataFrame:
    """Adds ``amount_range`` and ``band_order`` (from 1) of the amount bands between ``edges``."""
    return (txns.withColumn("amount_range", derive.amount_band("amount", edges))
            .withColumn("band_order", derive.amount_band_order("amount", edges)))


def with_risk_level(rates: DataFrame, column: str = "fraud_rate_percent", high: float = derive.RISK_HIGH_ABOVE,
                    medium: float = derive.RISK_MEDIUM_ABOVE) -> DataFrame:
    """Adds ``risk_level`` HIGH, MEDIUM or LOW of a rate column."""
    return rates.withColumn("risk_level", derive.risk_level(column, high, medium))


def with_label_name(txns: DataFrame) -> DataFrame:
    """Adds ``label``: Fraudulent or Legitimate."""
    return txns.withColumn("label", derive.label_name("is_fraud"))


def dataset_summary(txns: DataFrame) -> DataFrame:
    """One row: valid rows, rows with label 1 and their percentage (0 when there are no rows)."""
    total = F.count(F.lit(1))
    frauds = F.count_if(F.col("is_fraud") == 1)
    return txns.agg(total.alias("total_transactions"),
                    frauds.cast("bigint").alias("fraud_transactions"),
                    F.coalesce(F.try_divide(frauds, total) * 100, F.lit(0.0))
                    .alias("fraud_rate_percent"))


def fraud_by_category(txns: DataFrame, min_count: int = CATEGORY_MIN_COUNT) -> DataFrame:
    """Rate measures and mean amount per merchant category with at least ``min_count`` rows,
    highest rate first."""
    return (rate_by(txns, ["merchant_category"], min_count,
                    [F.avg("amount").alias("avg_amount")])
            .orderBy(F.col("fraud_rate_percent").desc(), F.col("merchant_category")))


def category_risk_tiers(txns: DataFrame, min_count: int = CATEGORY_MIN_COUNT) -> DataFrame:
    """Every qualifying category with its rate measures and risk tier."""
    return with_risk_level(rate_by(txns, ["merchant_category"], min_count))


def exact_medians(txns: DataFrame) -> DataFrame:
    """The lower median amount per label: the ceil(n/2)-th smallest amount.

    Amounts are first counted per whole dollar. This tells in which dollar the median lies and
    at which place there, so only the amounts of that dollar are put in order.
    """
    dollar = F.floor("amount")
    upto = Window.partitionBy("is_fraud").orderBy("dollar")
    counts = txns.groupBy("is_fraud", dollar.alias("dollar")).agg(F.count("amount").alias("n"))
    before, half = F.sum("n").over(upto) - F.col("n"), F.ceil(F.sum("n").over(Window.partitionBy("is_fraud")) / 2)
    middle = (counts.withColumns({"before": before, "half": half}).where("before < half AND half <= before + n")
              .select("is_fraud", "dollar", (F.col("half") - F.col("before")).alias("place")))
    smaller = F.sum("n").over(Window.partitionBy("is_fraud").orderBy("amount")) - F.col("n")
    return (txns.select("is_fraud", "amount", dollar.alias("dollar")).join(middle, ["is_fraud", "dollar"])
            .groupBy("is_fraud", "amount", "place").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("smaller", smaller).where("smaller < place AND place <= smaller + n")
            .select("is_fraud", F.col("amount").alias("median_amount")))


def amount_stats(txns: DataFrame, exact: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Amount statistics per label: count, mean, median, min, max and sample deviation.

    The default median is ``percentile_approx``, a mergeable sketch whose rank error is at
    most n / ``accuracy``. With ``exact`` it is the lower median, at the cost of two more
    scans of the two columns.
    """
    median = [] if exact else [F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median_amount")]
    stats = txns.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("amount").alias("avg_amount"), *median,
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.stddev_samp("amount").alias("stddev_amount"))
    if exact:
        stats = stats.join(exact_medians(txns), "is_fraud", "left")
    return stats.select("is_fraud", "transaction_count", "avg_amount", "median_amount", "min_amount", "max_amount", "stddev_amount")


def amount_band_counts(txns: DataFrame) -> DataFrame:
    """Row count per (amount band, label), ordered by band then label; empty pairs absent."""
    return (with_amount_band(txns)
            .groupBy("amount_range", "band_order", "is_fraud")
            .agg(F.count(F.lit(1)).alias("transaction_count"))
            .orderBy("band_order", "is_fraud"))


def fraud_by_amount_band(txns: DataFrame) -> DataFrame:
    """Rate measures per amount band, in band order."""
    return (rate_by(with_amount_band(txns), ["amount_range", "band_order"])
            .orderBy("band_order"))


def fraud_by_state(txns: DataFrame, min_count: int = STATE_MIN_COUNT) -> DataFrame:
    """Rate measures and mean city population (per transaction, NULLs skipped) per state with
    at least ``min_count`` rows, highest rate first."""
    return (rate_by(txns, ["state"], min_count,
                    [F.avg("city_population").alias("avg_city_population")])
            .orderBy(F.col("fraud_rate_percent").desc(), F.col("state")))


def fraud_by_hour(txns: DataFrame) -> DataFrame:
    """Rate measures per hour of the wall-clock transaction time; rows with no hour left out."""
    hours = with_hour(txns).where(F.col("hour").isNotNull())
    return rate_by(hours, ["hour"]).orderBy("hour")


def amount_comparison(txns: DataFrame) -> DataFrame:
    """One row: mean amount of label-1 rows and of label-0 rows; a side with no rows is NULL."""
    label = F.col("is_fraud")
    return txns.agg(F.avg(F.when(label == 1, F.col("amount"))).alias("fraud_avg_amount"),
                    F.avg(F.when(label == 0, F.col("amount"))).alias("legit_avg_amount"))


def fraud_by_state_category(txns: DataFrame) -> DataFrame:
    """Rate measures per (state, category) pair, no minimum."""
    return rate_by(txns, ["state", "merchant_category"])


def fraud_by_category_hour(txns: DataFrame) -> DataFrame:
    """Rate measures per (category, hour) pair among rows with an hour."""
    hours = with_hour(txns).where(F.col("hour").isNotNull())
    return rate_by(hours, ["merchant_category", "hour"])


def fraud_by_merchant(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rate measures, total and mean amount per merchant, named from the registry.

    The feed is aggregated first and the registry joined to one row per merchant, so the
    merchant holding a tenth of the feed costs no more in the join than any other.
    """
    per_merchant = rate_by(txns, ["merchant_id"], None, [
        F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount")])
    names = merchants.select("merchant_id", "merchant_name")
    return (per_merchant.join(names, "merchant_id", "left")
            .select("merchant_id", "merchant_name", *RATE_COLUMNS, "total_amount", "avg_amount"))


def fraud_by_registered_category(txns: DataFrame, merchants: DataFrame,
                                 min_count: int = CATEGORY_MIN_COUNT) -> DataFrame:
    """Rate measures per category as registered for the merchant, for categories with at least
    ``min_count`` rows; rows of unregistered merchants are left out.

    Counts are summed per merchant before the registry join, then re-summed per category.
    """
    per_merchant = txns.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds"))
    registry = merchants.select("merchant_id", F.col("category").alias("registered_category"))
    return (per_merchant.join(registry, "merchant_id", "inner")
            .groupBy("registered_category")
            .agg(F.sum("rows").alias("_t"), F.sum("frauds").alias("_f"))
            .select("registered_category", *rate_from_sums("_t", "_f"))
            .where(F.col("total_transactions") >= min_count))


def fraud_by_day(txns: DataFrame) -> DataFrame:
    """Daily series over the UTC date of ``unix_time``: rate measures, total and fraud amount."""
    daily = txns.withColumn("txn_date", derive.utc_date("unix_time"))
    return (rate_by(daily, ["txn_date"], None, [
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount"))), F.lit(0.0))
        .alias("fraud_amount")])
            .orderBy("txn_date"))


def fraud_by_weekday_hour(txns: DataFrame) -> DataFrame:
    """Rate measures per ISO weekday (1 = Monday) and UTC hour of ``unix_time``."""
    timed = (txns.withColumn("weekday", derive.iso_weekday(derive.utc_date("unix_time")))
             .withColumn("hour", derive.utc_hour("unix_time")))
    return rate_by(timed, ["weekday", "hour"]).orderBy("weekday", "hour")


def month_over_month_rates(txns: DataFrame, key: str) -> DataFrame:
    """Monthly rate per ``key``, with the previous calendar month's rate and the change.

    The previous rate is NULL when the key has no rows in the immediately preceding month.
    The window runs over the monthly aggregate, a few rows per key, so a key holding a large
    share of the feed is one small partition here.
    """
    monthly = rate_by(
        txns.withColumn("month", F.trunc(derive.utc_date("unix_time"), "month")),
        [key, "month"])
    by_month = Window.partitionBy(key).orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_rate = F.lag("fraud_rate_percent").over(by_month)
    consecutive = F.add_months(prev_month, 1) == F.col("month")
    return (monthly
            .withColumn("prev_rate_percent", F.when(consecutive, prev_rate))
            .withColumn("rate_change", F.col("fraud_rate_percent") - F.col("prev_rate_percent"))
            .orderBy(key, "month"))


def month_over_month_category_rates(txns: DataFrame) -> DataFrame:
    """Monthly rate per category with the previous calendar month's rate and the change."""
    return month_over_month_rates(txns, "merchant_category")


def fraud_by_merchant_month(txns: DataFrame) -> DataFrame:
    """Monthly rate per merchant with the previous calendar month's rate and the change, to
    watch merchants whose fraud rate jumps."""
    return month_over_month_rates(txns, "merchant_id")


def fraud_by_age_band(txns: DataFrame) -> DataFrame:
    """Rate measures per age band of the holder on the UTC date of the payment."""
    dob = parse_iso_date("dob")
    age = derive.whole_years_between(dob, derive.utc_date("unix_time"))
    return rate_by(txns.withColumn("age_band", derive.age_band(age)), ["age_band"])


def fraud_by_gender(txns: DataFrame) -> DataFrame:
    """Rate measures per gender text as recorded on the transaction; NULL is its own group."""
    return rate_by(txns, ["gender"])


def fraud_by_job(txns: DataFrame, min_count: int = JOB_MIN_COUNT) -> DataFrame:
    """Rate measures per occupation with at least ``min_count`` rows, highest rate first."""
    return (rate_by(txns.where(F.col("job").isNotNull()), ["job"], min_count)
            .orderBy(F.col("fraud_rate_percent").desc(), F.col("job")))


def fraud_by_city_population_band(txns: DataFrame) -> DataFrame:
    """Rate measures and mean population per city-size band of the holder's city."""
    banded = txns.withColumn("population_band", derive.population_band("city_population"))
    return rate_by(banded, ["population_band"], None,
                   [F.avg("city_population").alias("avg_city_population")])


def fraud_by_card_tenure(txns: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Rate measures per band of customer tenure on the UTC date of the payment.

    Rows are first summed per (card, date), which is all the tenure depends on, so the join
    to the card profiles moves one row per active card-day instead of one per payment.
    """
    per_card_day = (txns.withColumn("txn_date", derive.utc_date("unix_time"))
                    .groupBy("cc_num", "txn_date")
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds")))
    since = cardholders.select("cc_num", "customer_since")
    tenure = F.datediff(F.col("txn_date"), F.col("customer_since"))
    return (per_card_day.join(since, "cc_num", "inner")
            .withColumn("tenure_band", derive.tenure_band(tenure))
            .groupBy("tenure_band")
            .agg(F.sum("rows").alias("_t"), F.sum("frauds").alias("_f"))
            .select("tenure_band", *rate_from_sums("_t", "_f")))


def fraud_hotspot_grid(txns: DataFrame, min_count: int = GRID_MIN_COUNT) -> DataFrame:
    """Rate measures per one-degree cell of the holder's home, cells with ``min_count`` rows."""
    located = (txns.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .withColumn("lat_cell", F.floor("latitude").cast("int"))
               .withColumn("long_cell", F.floor("longitude").cast("int")))
    return rate_by(located, ["lat_cell", "long_cell"], min_count)


def merchant_distance_by_label(txns: DataFrame) -> DataFrame:
    """Count, mean and maximum great-circle distance from home to merchant, per label."""
    located = txns.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
    dist = derive.haversine_km("latitude", "longitude", "merch_lat", "merch_long")
    return (located.withColumn("distance_km", dist).groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.max("distance_km").alias("max_distance_km")))


def cardholder_fraud_profile(txns: DataFrame) -> DataFrame:
    """Per card: rows, frauds, spend, first and last payment time and distinct merchants.

    Distinct merchants are counted in two steps, by (card, merchant) and then by card, so a
    fleet card with a large share of the rows is spread over its merchants before it meets
    a single task.
    """
    per_merchant = txns.groupBy("cc_num", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds"),
        F.sum("amount").alias("amount"), F.min("unix_time").alias("first_t"),
        F.max("unix_time").alias("last_t"))
    return per_merchant.groupBy("cc_num").agg(
        F.sum("rows").cast("bigint").alias("transactions"),
        F.sum("frauds").cast("bigint").alias("frauds"),
        F.sum("amount").alias("total_amount"),
        F.min("first_t").alias("first_unix_time"),
        F.max("last_t").alias("last_unix_time"),
        F.count(F.lit(1)).alias("distinct_merchants"))


def rolling_fraud_rate(txns: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC date with rows, rows and frauds over that date and the ``days - 1`` before it.

    The frame is a range over the day number, so calendar days without rows add nothing. The
    window runs over the daily aggregate, one row per day.
    """
    daily = (txns.withColumn("txn_date", derive.utc_date("unix_time"))
             .groupBy("txn_date")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds"))
             .withColumn("_day", F.unix_date("txn_date")))
    span = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    window_rows = F.sum("rows").over(span)
    window_frauds = F.sum("frauds").over(span)
    return (daily.select(
        "txn_date",
        window_rows.cast("bigint").alias("window_transactions"),
        window_frauds.cast("bigint").alias("window_frauds"),
        (window_frauds / window_rows * 100).alias("rolling_rate_percent"))
        .orderBy("txn_date"))


def amount_outliers_by_category(txns: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows whose amount exceeds their category's mean by more than ``sigmas`` sample standard
    deviations, with the category statistics and the z-score; copies give several rows.

    Statistics are a per-category aggregate joined back to the rows. The aggregate has one
    row per category, so adaptive execution broadcasts it at run time and a category holding
    a large share of the rows is never gathered in one task, as a window per category would.
    The price is a second columnar scan of the few columns involved, well below the cost of
    shuffling every row by category.
    """
    stats = (txns.groupBy("merchant_category")
             .agg(F.avg("amount").alias("category_mean"),
                  F.stddev_samp("amount").alias("category_stddev"))
             .where(F.col("category_stddev").isNotNull() & (F.col("category_stddev") != 0)))
    return (txns.select("trans_num", "merchant_category", "amount", "is_fraud")
            .join(stats, "merchant_category", "inner")
            .where(F.col("amount") > F.col("category_mean") + sigmas * F.col("category_stddev"))
            .select("trans_num", "merchant_category", "amount", "is_fraud", "category_mean",
                    "category_stddev",
                    ((F.col("amount") - F.col("category_mean")) / F.col("category_stddev"))
                    .alias("z_score")))
