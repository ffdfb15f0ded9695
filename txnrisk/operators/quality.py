"""Data-quality checks of the landed feed: time formats, spellings, re-deliveries, lateness,
and disagreements with the card-holder and merchant registries.

Checks against a registry first sum the feed per (id, compared value), so the join moves one
row per distinct combination rather than one per payment, and a hot merchant or card is
folded by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.parse import normalize_text, parse_label, time_format_class
from txnrisk.operators.curate import latest_records
from txnrisk.sources.storage import run_dir, write_table
from txnrisk.sources.tables import FEED_COLUMNS

# Lateness buckets of a landing: upper edges (exclusive) in hours and their labels.
LATENESS_EDGES_HOURS = (1, 24, 240)
LATENESS_LABELS = ("under_1h", "1h_1d", "1d_10d", "over_10d")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_format_audit(feed: DataFrame) -> DataFrame:
    """Feed rows per shape of their transaction-time text, with the smallest example text."""
    classified = feed.select(time_format_class("trans_date_trans_time").alias("format_class"),
                             "trans_date_trans_time")
    return classified.groupBy("format_class").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("trans_date_trans_time").alias("example"))


def category_spelling_variants(feed: DataFrame) -> DataFrame:
    """Normalized categories (trimmed, lower-cased) spelled more than one way in the feed.

    Spellings are counted per (normalized, raw) pair first, so the list gathered per
    normalized value holds distinct spellings only, never rows.
    """
    spellings = (feed.where(F.col("category").isNotNull())
                 .groupBy(normalize_text("category").alias("normalized_category"), "category")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (spellings.groupBy("normalized_category")
            .agg(F.array_sort(F.collect_list("category")).alias("variants"),
                 F.sum("rows").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("_spellings"))
            .where(F.col("_spellings") > 1).drop("_spellings"))


def duplicate_transaction_report(feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, landing times, and whether copies
    disagree in any column other than ``ingest_ts`` and ``source_file`` (NULL equals NULL).

    Only ids are counted over the whole feed. Contents are read and compared for the few ids
    with several rows, exactly and with no hashing shortcut.
    """
    repeated = write_table(feed.groupBy("trans_num").count().where("count > 1").select("trans_num"),
                           run_dir(feed.sparkSession, "repeated-ids"))
    content = [c for c in FEED_COLUMNS if c not in ("trans_num", "ingest_ts", "source_file")]
    per_content = (feed.join(repeated, "trans_num", "left_semi")
                   .groupBy("trans_num", *content)
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("ingest_ts").alias("landings"),
                        F.min("ingest_ts").alias("first_ts"),
                        F.max("ingest_ts").alias("last_ts")))
    return (per_content.groupBy("trans_num")
            .agg(F.sum("rows").cast("bigint").alias("copies"),
                 F.sum("landings").cast("bigint").alias("versions"),
                 (F.count(F.lit(1)) > 1).alias("conflicting"),
                 F.min("first_ts").alias("first_ingest_ts"),
                 F.max("last_ts").alias("last_ingest_ts"))
            .where(F.col("copies") > 1))


def lateness_micros(unix_time: str = "unix_time", landed: str = "ingest_ts") -> Column:
    """Microseconds from the transaction instant to its landing."""
    return F.unix_micros(F.col(landed)) - F.col(unix_time) * MICROS_PER_SECOND


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Feed rows per lateness bucket, with their share of all rows."""
    late = lateness_micros()
    bucket = F.when(late < 0, "before_event")
    for edge, label in zip(LATENESS_EDGES_HOURS, LATENESS_LABELS):
        bucket = bucket.when(late < edge * MICROS_PER_HOUR, label)
    bucket = bucket.otherwise(LATENESS_LABELS[-1])
    counts = feed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))
    all_rows = F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("row_count") / all_rows)


def demographic_mismatch(feed: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Cards with feed rows whose non-NULL city or state differs from the current profile."""
    per_place = feed.groupBy("cc_num", "city", "state").agg(F.count(F.lit(1)).alias("rows"))
    profile = cardholders.select("cc_num", F.col("city").alias("p_city"),
                                 F.col("state").alias("p_state"))
    differs = ((F.col("city").isNotNull() & (F.col("city") != F.col("p_city")))
               | (F.col("state").isNotNull() & (F.col("state") != F.col("p_state"))))
    return (per_place.join(profile, "cc_num", "inner")
            .groupBy("cc_num")
            .agg(F.sum("rows").cast("bigint").alias("feed_rows"),
                 F.sum(F.when(differs, F.col("rows")).otherwise(0)).cast("bigint")
                 .alias("mismatched_rows"),
                 F.max("p_state").alias("profile_state"))
            .where(F.col("mismatched_rows") > 0))


def merchant_category_mismatch(feed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Registered merchants whose feed rows report another category, ignoring case and outer
    white space."""
    per_spelling = (feed.where(F.col("category").isNotNull())
                    .groupBy("merchant_id", "category").agg(F.count(F.lit(1)).alias("rows")))
    registry = merchants.select("merchant_id", F.col("category").alias("registered_category"))
    differs = normalize_text("category") != F.col("registered_category")
    return (per_spelling.join(registry, "merchant_id", "inner")
            .groupBy("merchant_id", "registered_category")
            .agg(F.sum("rows").cast("bigint").alias("feed_rows"),
                 F.sum(F.when(differs, F.col("rows")).otherwise(0)).cast("bigint")
                 .alias("mismatched_rows"))
            .where(F.col("mismatched_rows") > 0))


def report_latency(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Days from each transaction to its fraud reports, summarised per report reason.

    Reports count once per ``report_id`` and match the transaction's latest landed record;
    reports of unknown transactions are left out.
    """
    latest_time = feed.groupBy("trans_num").agg(
        F.max_by("unix_time", "ingest_ts").alias("unix_time"))
    distinct_reports = reports.select("report_id", "trans_num", "reported_ts", "reason") \
        .dropDuplicates(["report_id"])
    latency = ((F.unix_micros("reported_ts") - F.col("unix_time") * MICROS_PER_SECOND)
               / F.lit(float(MICROS_PER_DAY)))
    return (distinct_reports.join(latest_time, "trans_num", "inner")
            .withColumn("latency_days", latency)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.avg("latency_days").alias("avg_latency_days"),
                 F.min("latency_days").alias("min_latency_days"),
                 F.max("latency_days").alias("max_latency_days")))


def report_overturn_rates(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Per report channel and reason: decided reports, those contradicting the feed's label,
    and their share in percent.

    Reports count once per ``report_id``, pending ones (NULL label) are left out, and each is
    compared with the label of its transaction's latest landed record; reports of unknown
    transactions or of records with an unreadable label are left out.
    """
    feed_labels = (latest_records(feed.select("trans_num", "ingest_ts", "is_fraud"))
                   .select("trans_num", parse_label("is_fraud").alias("feed_label"))
                   .where(F.col("feed_label").isNotNull()))
    decided = (reports.where(F.col("label").isNotNull())
               .select("report_id", "trans_num", "label", "reason", "channel")
               .dropDuplicates(["report_id"]))
    contradicts = F.col("label") != F.col("feed_label")
    return (decided.join(feed_labels, "trans_num", "inner")
            .groupBy("channel", "reason")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(contradicts).alias("contradicting"))
            .withColumn("overturn_rate_percent",
                        F.col("contradicting") / F.col("reports") * 100))
