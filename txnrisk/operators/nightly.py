"""The fraud report brought up to date night by night, with a log of every figure that changed.

A run reads only the records and reports that arrived since the last one, and what is stored
of the payments that they concern. It works out how each payment's part in the report changed
from night to night, and adds these changes up. So one run can take in a single night or years
of them. Every run writes into a folder of its own, which counts only once it is listed in
``progress``: a run that broke off leaves nothing behind that is read, and the next one does
its nights again.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import hour_of_day
from txnrisk.operators.clean import canonicalize, valid_condition
from txnrisk.operators.profiles import RATE_COLUMNS
from txnrisk.sources.storage import write_table

_ONE_DAY = datetime.timedelta(days=1)
_GROUP = ["dimension", "key"]


def _finished(spark: SparkSession, store_dir: str) -> list:
    """The runs that count, as rows of their last ``day`` and ``run``, in order."""
    try:
        return spark.read.parquet(f"{store_dir}/progress").orderBy("day").collect()
    except AnalysisException:  # no run yet
        return []


def _arrived(rows: DataFrame, at: str, after: datetime.date | None, until: datetime.date) -> DataFrame:
    """Rows of the days past ``after``, up to and with ``until``, in UTC; the scan skips the others."""
    midnight = datetime.time(tzinfo=datetime.timezone.utc)
    rows = rows.where(F.col(at) < F.lit(datetime.datetime.combine(until + _ONE_DAY, midnight)))
    return rows if after is None else rows.where(F.col(at) >= F.lit(datetime.datetime.combine(after + _ONE_DAY, midnight)))


def _events(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """What became known of a payment, and on which day: a ``record`` (without ``payment`` if invalid) or a ``report``."""
    payment = F.struct(F.col("merchant_category").alias("category"), "state", hour_of_day("transaction_time").cast("string").alias("hour"),
                       derive.amount_band("amount").alias("band"), F.col("is_fraud").cast("long").alias("is_fraud"))
    records = canonicalize(feed, ["ingest_ts"]).select(
        "trans_num", derive.utc_date(F.unix_seconds("ingest_ts")).alias("day"),
        F.struct("ingest_ts", F.when(valid_condition(), payment).alias("payment")).alias("record"))
    filed = reports.where("label IS NOT NULL").select(
        "trans_num", derive.utc_date(F.unix_seconds("reported_ts")).alias("day"), F.struct("reported_ts", "report_id", "label").alias("report"))
    return records.unionByName(filed, allowMissingColumns=True)


def _changes_by_group(nights: DataFrame) -> DataFrame:
    """Per day and group of the report, by how much its figures changed."""

    def side(name: str, count: int) -> Column:
        return F.struct(F.col(name).alias("payment"), F.lit(count).cast("long").alias("transactions"))

    names = {"category": "payment.category", "state": "payment.state", "hour": "payment.hour", "band": "payment.band"}
    groups = [F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key")) for name, key in names.items()]
    groups.append(F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("key")))
    return (nights.select("day", F.inline(F.array(side("now", 1), side("before", -1)))).where("payment IS NOT NULL")
            .select("day", "transactions", (F.col("transactions") * F.col("payment.is_fraud")).alias("frauds"), F.inline(F.array(*groups)))
            .where("key IS NOT NULL").groupBy("day", *_GROUP)
            .agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"))
            .where("transactions <> 0 OR frauds <> 0"))


def refresh_report(feed: DataFrame, reports: DataFrame, store_dir: str, until: datetime.date) -> None:
    """Take in all nights since the last run, up to the one that ends the UTC day ``until``.

    All that arrived on these days must be there, as later runs don't look at them again. Adds
    to the store the report of each night (``report``), the changed figures (``changes``) and
    the payments concerned (``payments``). Repeated records and reports change nothing.
    """
    spark = feed.sparkSession
    runs = _finished(spark, store_dir)
    after = runs[-1].day if runs else None
    if after is not None and until <= after:
        return
    run = f"{until}-{uuid.uuid4().hex[:12]}"
    events = _events(_arrived(feed, "ingest_ts", after, until), _arrived(reports, "reported_ts", after, until))
    if runs:
        known = spark.read.parquet(*[f"{store_dir}/{row.run}/payments" for row in runs]).join(events.select("trans_num"), "trans_num", "left_semi")
        events = events.unionByName(known.select("trans_num", F.lit(after).alias("day"), "record", "report"))
    # Records and reports only ever grow in their order, so the greatest so far is the one that counts.
    so_far = Window.partitionBy("trans_num").orderBy("day")
    latest = {name: F.max(name) for name in ("record", "report")}
    label = F.coalesce("report.label", "record.payment.is_fraud")
    nights = (events.repartition("trans_num").groupBy("trans_num", "day").agg(*[value.alias(name) for name, value in latest.items()])
              .withColumns({name: value.over(so_far) for name, value in latest.items()})
              .withColumn("now", F.when(F.col("record.payment").isNotNull(), F.col("record.payment").withField("is_fraud", label)))
              .withColumn("before", F.lag("now").over(so_far)))
    if after is not None:
        nights = nights.where(F.col("day") > F.lit(after))
    steps = _changes_by_group(write_table(nights, f"{store_dir}/{run}/payments"))
    if runs:
        last = spark.read.parquet(f"{store_dir}/{runs[-1].run}/report").where(F.col("day") == F.lit(after))
        steps = steps.unionByName(last.select("day", *_GROUP, F.col("total_transactions").alias("transactions"), F.col("fraud_transactions").alias("frauds")))
    in_order = Window.partitionBy(*_GROUP).orderBy("day")
    total, frauds = (F.sum(name).over(in_order) for name in ("transactions", "frauds"))
    figures = steps.select("day", *_GROUP, total.alias("total_transactions"), frauds.alias("fraud_transactions"),
                           F.date_sub(F.coalesce(F.lead("day").over(in_order), F.lit(until + _ONE_DAY)), 1).alias("last_day"))
    rate = F.coalesce(F.try_divide("fraud_transactions", "total_transactions") * 100, F.lit(0.0))
    figures = write_table(figures.withColumn("fraud_rate_percent", rate).coalesce(1), f"{store_dir}/{run}/figures")
    changed, first_day = figures, F.col("day")
    if after is not None:
        changed, first_day = figures.where(F.col("day") > F.lit(after)), F.greatest("day", F.lit(after + _ONE_DAY))
    write_table(changed.drop("last_day"), f"{store_dir}/{run}/changes")
    shown = figures.where((first_day <= F.col("last_day")) & ((F.col("total_transactions") > 0) | (F.col("dimension") == "total")))
    write_table(shown.select(F.explode(F.sequence(first_day, F.col("last_day"))).alias("day"), *_GROUP, *RATE_COLUMNS), f"{store_dir}/{run}/report")
    write_table(spark.createDataFrame([(until, run)], "day date, run string").coalesce(1), f"{store_dir}/progress", mode="append")


def read_nightly(spark: SparkSession, store_dir: str, table: str = "changes") -> DataFrame:
    """The ``changes`` of all nights, or the whole ``report`` of each."""
    return spark.read.parquet(*[f"{store_dir}/{row.run}/{table}" for row in _finished(spark, store_dir)])
