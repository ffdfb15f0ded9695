"""Daily figures as they were known when published, beside what is known today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.operators.clean import canonicalize, valid_condition

#: A day's figures are published so many days after it begins, a day after it ends.
PUBLISHED_AFTER_DAYS = 2


def restated_daily_fraud(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Transactions and frauds per UTC day: as published, and as all records and reports have them now.

    Every version of a transaction knows when the next one landed. It is the published one of
    its day if it had landed by then and the next one hadn't; the last one is the current one.
    Reports count for a day's published figures only if they were filed by then, so nothing
    that arrives later changes them. All steps partition by ``trans_num``.
    """
    rows = canonicalize(feed, ["unix_time", "ingest_ts"])
    next_landing = F.min("ingest_ts").over(Window.partitionBy("trans_num").orderBy("micros").rangeBetween(1, Window.unboundedFollowing))
    published_at = F.timestamp_seconds((F.floor(F.col("unix_time") / derive.SECONDS_PER_DAY) + PUBLISHED_AFTER_DAYS) * derive.SECONDS_PER_DAY)
    versions = (rows.withColumn("micros", F.unix_micros("ingest_ts")).withColumn("next_landing", next_landing)
                .where(valid_condition())
                .select("trans_num", "ingest_ts", "is_fraud", "unix_time", published_at.alias("published_at"), "next_landing")
                .withColumns({
                    "published": (F.col("ingest_ts") < F.col("published_at"))
                    & (F.col("next_landing").isNull() | (F.col("next_landing") >= F.col("published_at"))),
                    "current": F.col("next_landing").isNull()})
                .where("published OR current"))
    decided = F.struct("reported_ts", "report_id", "label")
    known = reports.where("label IS NOT NULL").select("trans_num", "reported_ts", decided.alias("report"))
    labelled = (versions.join(known, "trans_num", "left").groupBy("trans_num", "ingest_ts").agg(
        *[F.first(name).alias(name) for name in ("unix_time", "is_fraud", "published", "current")],
        F.max(F.when(F.col("reported_ts") < F.col("published_at"), F.col("report"))).alias("early"), F.max("report").alias("last")))
    figures = []
    for name, report in (("published", "early"), ("current", "last")):
        fraud = F.coalesce(F.col(f"{report}.label"), F.col("is_fraud")) == 1
        figures += [F.count_if(name).alias(f"{name}_transactions"), F.count_if(F.col(name) & fraud).alias(f"{name}_frauds")]
    return labelled.groupBy(derive.utc_date("unix_time").alias("day")).agg(*figures)
