"""Curation: one current record per transaction id, and final labels from later fraud reports.

The feed re-delivers records: identical copies share ``(trans_num, ingest_ts)``, and
corrections arrive later under the same ``trans_num`` with a greater ``ingest_ts``. The
current record of a transaction is its latest landed version.

Every step here partitions by ``trans_num``. The id is close to unique, so no partition is
hot, and the curated rows and the deciding reports come out hash-partitioned and sorted on
the same key: the join that applies the reports needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.clean import canonicalize, valid_condition


def latest_records(feed: DataFrame) -> DataFrame:
    """Per ``trans_num``, the feed record with the greatest ``ingest_ts``.

    Records equal in both are identical copies, so the choice is unique. The filter on the
    row number lets Spark cut each group to one row before the shuffle as well as after it.
    """
    latest_first = Window.partitionBy("trans_num").orderBy(F.col("ingest_ts").desc())
    return (feed.withColumn("_version", F.row_number().over(latest_first))
            .where(F.col("_version") == 1).drop("_version"))


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Latest version of every transaction, all feed columns unchanged, plus ``copies`` (rows
    delivered) and ``versions`` (distinct landing times). No validation is applied."""
    by_id = Window.partitionBy("trans_num")
    latest_first = by_id.orderBy(F.col("ingest_ts").desc())
    whole = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (feed
            .withColumn("_version", F.row_number().over(latest_first))
            .withColumn("_landing", F.dense_rank().over(latest_first))
            .withColumn("copies", F.count(F.lit(1)).over(whole))
            .withColumn("versions", F.max("_landing").over(whole).cast("bigint"))
            .where(F.col("_version") == 1).drop("_version", "_landing"))


def curated_transactions(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The current record of each transaction, kept only when that record is valid.

    A later invalid version removes an earlier valid one. Columns are the canonical cleaned
    columns plus any feed columns named in ``keep``. Text is parsed before the shuffle, so
    the rows come out of the window still sorted by ``trans_num``, ready for a merge join.
    """
    columns = (*keep, "ingest_ts") if "ingest_ts" not in keep else tuple(keep)
    current = latest_records(canonicalize(feed, columns)).where(valid_condition())
    return current if "ingest_ts" in keep else current.drop("ingest_ts")


def deciding_reports(reports: DataFrame) -> DataFrame:
    """Per ``trans_num``, the report that decides its final label.

    Pending reports (NULL label) are ignored. The latest ``reported_ts`` wins and ties go to
    the greatest ``report_id``; repeated deliveries of a report are identical, so they never
    change the choice.
    """
    latest_first = Window.partitionBy("trans_num").orderBy(
        F.col("reported_ts").desc(), F.col("report_id").desc())
    return (reports.where(F.col("label").isNotNull())
            .select("trans_num", "report_id", "reported_ts", "label")
            .withColumn("_rank", F.row_number().over(latest_first))
            .where(F.col("_rank") == 1)
            .select("trans_num", "report_id", F.col("label").cast("int").alias("report_label")))


def apply_reports(curated: DataFrame, reports: DataFrame) -> DataFrame:
    """Curated rows with their final label.

    ``feed_is_fraud`` keeps the feed's label; ``is_fraud`` becomes the deciding report's label
    when one exists, with ``label_source`` 'report' and its ``report_id``, else stays the feed's
    with ``label_source`` 'feed'. Reports naming no curated transaction change nothing.
    """
    decided = deciding_reports(reports)
    joined = curated.withColumnRenamed("is_fraud", "feed_is_fraud").join(
        decided, "trans_num", "left")
    has_report = F.col("report_id").isNotNull()
    return (joined
            .withColumn("is_fraud", F.when(has_report, F.col("report_label"))
                        .otherwise(F.col("feed_is_fraud")))
            .withColumn("label_source", F.when(has_report, "report").otherwise("feed"))
            .drop("report_label"))


def orphan_reports(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Reports naming a ``trans_num`` that appears in no feed row, one row per ``report_id``."""
    return (reports.join(feed.select("trans_num"), "trans_num", "left_anti")
            .select("report_id", "trans_num", "reported_ts", "label", "reason")
            .dropDuplicates(["report_id"]))
