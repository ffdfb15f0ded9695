"""Label jobs: apply later fraud reports to the curated feed and measure what they change.

Curated rows are the latest landed version of each transaction, when valid. A transaction's
final label comes from its latest non-pending report (ties to the greatest ``report_id``),
else from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import curate as U
from txnrisk.operators import quality as Q
from txnrisk.operators.profiles import CATEGORY_MIN_COUNT, rate_columns
from txnrisk.plans.common import CURATED_ROWS_SQL, SQL_LABEL, current_transactions
from txnrisk.sources.storage import run_dir, write_table
from txnrisk.sources.tables import read_feed, read_reports


def corrected_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated transactions with ``feed_is_fraud``, final ``is_fraud``, ``label_source`` and
    the deciding ``report_id``."""
    return U.apply_reports(current_transactions(spark, tables_dir),
                           read_reports(spark, tables_dir))


def merge_fraud_reports(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Write the corrected-label transactions, and the reports naming unknown transactions
    beside them; return the corrected labels."""
    out = output_dir or run_dir(spark, "merge_fraud_reports")
    write_table(U.orphan_reports(read_reports(spark, tables_dir), read_feed(spark, tables_dir)),
                f"{out}/orphan_reports")
    merged = corrected_labels(spark, tables_dir).select(
        "trans_num", "feed_is_fraud", "is_fraud", "label_source", "report_id")
    return write_table(merged, f"{out}/transactions")


# CTE ``decided``: the deciding report of each reported transaction.
_DECIDED_SQL = """decided AS (
  SELECT trans_num, report_id, CAST(label AS INTEGER) AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num
                                 ORDER BY reported_ts DESC, report_id DESC) AS _r
    FROM fraud_reports WHERE label IS NOT NULL) AS r
  WHERE _r = 1)"""

# CTE ``merged``: curated transactions with their final label.
MERGED_ROWS_SQL = CURATED_ROWS_SQL + f""", {_DECIDED_SQL},
merged AS (
  SELECT c.*, c.is_fraud AS feed_is_fraud, coalesce(d.label, c.is_fraud) AS final_is_fraud,
         CASE WHEN d.report_id IS NULL THEN 'feed' ELSE 'report' END AS label_source,
         d.report_id, d.label AS report_label
  FROM curated AS c LEFT JOIN decided AS d ON c.trans_num = d.trans_num)"""

MERGE_FRAUD_REPORTS_SQL = MERGED_ROWS_SQL + """
SELECT trans_num, feed_is_fraud, final_is_fraud AS is_fraud, label_source, report_id FROM merged"""


def corrected_fraud_by_category(spark: SparkSession, tables_dir: str,
                                min_count: int = CATEGORY_MIN_COUNT) -> DataFrame:
    """Fraud rate per category after deduplication and fraud reports, with the feed's count
    of frauds for the same rows."""
    return (corrected_labels(spark, tables_dir)
            .groupBy("merchant_category")
            .agg(*rate_columns(),
                 F.sum("feed_is_fraud").cast("bigint").alias("feed_fraud_transactions"))
            .where(F.col("total_transactions") >= min_count))


CORRECTED_FRAUD_BY_CATEGORY_SQL = MERGED_ROWS_SQL + """
SELECT merchant_category, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(final_is_fraud) AS BIGINT) AS fraud_transactions,
       sum(final_is_fraud) / count(*) * 100 AS fraud_rate_percent,
       CAST(sum(feed_is_fraud) AS BIGINT) AS feed_fraud_transactions
FROM merged GROUP BY merchant_category HAVING count(*) >= 10"""


def label_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, labels that reports turned to fraud or to legitimate, confirmed, or left
    unreported."""
    merged = corrected_labels(spark, tables_dir)
    feed, final = F.col("feed_is_fraud"), F.col("is_fraud")
    reported = F.col("label_source") == "report"
    return merged.groupBy("merchant_category").agg(
        F.count_if(reported & (feed == 0) & (final == 1)).alias("to_fraud"),
        F.count_if(reported & (feed == 1) & (final == 0)).alias("to_legit"),
        F.count_if(reported & (feed == final)).alias("confirmed"),
        F.count_if(~reported).alias("unreported"))


LABEL_CHANGE_SUMMARY_SQL = MERGED_ROWS_SQL + """
SELECT merchant_category,
  CAST(count(*) FILTER (WHERE report_id IS NOT NULL AND feed_is_fraud = 0 AND report_label = 1)
       AS BIGINT) AS to_fraud,
  CAST(count(*) FILTER (WHERE report_id IS NOT NULL AND feed_is_fraud = 1 AND report_label = 0)
       AS BIGINT) AS to_legit,
  CAST(count(*) FILTER (WHERE report_id IS NOT NULL AND feed_is_fraud = report_label)
       AS BIGINT) AS confirmed,
  CAST(count(*) FILTER (WHERE report_id IS NULL) AS BIGINT) AS unreported
FROM merged GROUP BY merchant_category"""


def orphan_fraud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud reports naming a transaction that never appears in the feed."""
    return U.orphan_reports(read_reports(spark, tables_dir), read_feed(spark, tables_dir))


ORPHAN_FRAUD_REPORTS_SQL = """
SELECT DISTINCT report_id, trans_num, reported_ts, label, reason FROM fraud_reports AS r
WHERE NOT EXISTS (SELECT 1 FROM card_txns AS t WHERE t.trans_num = r.trans_num)"""


def fraud_report_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from transaction to fraud report, per report reason."""
    return Q.report_latency(read_reports(spark, tables_dir), read_feed(spark, tables_dir))


FRAUD_REPORT_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT report_id, trans_num, reported_ts, reason FROM fraud_reports),
l AS (SELECT trans_num, arg_max(unix_time, ingest_ts) AS unix_time FROM card_txns
      GROUP BY trans_num),
j AS (SELECT r.reason, (epoch_us(r.reported_ts) - l.unix_time * 1000000) / 86400000000.0 AS d
      FROM r JOIN l ON r.trans_num = l.trans_num)
SELECT reason, CAST(count(*) AS BIGINT) AS report_count, avg(d) AS avg_latency_days,
       min(d) AS min_latency_days, max(d) AS max_latency_days
FROM j GROUP BY reason"""


def report_overturn_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of fraud reports per channel and reason that contradict the feed's label."""
    return Q.report_overturn_rates(read_reports(spark, tables_dir), read_feed(spark, tables_dir))


REPORT_OVERTURN_RATE_BY_CHANNEL_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, trans_num, label, reason, channel FROM fraud_reports
           WHERE label IS NOT NULL),
l AS (SELECT trans_num, {SQL_LABEL} AS feed_label FROM (
        SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY ingest_ts DESC) AS _v
        FROM card_txns) AS x WHERE _v = 1)
SELECT channel, reason, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE label <> feed_label) AS BIGINT) AS contradicting,
       count(*) FILTER (WHERE label <> feed_label) / count(*) * 100 AS overturn_rate_percent
FROM r JOIN l ON r.trans_num = l.trans_num WHERE feed_label IS NOT NULL
GROUP BY channel, reason"""
