"""Chargeback jobs over a tables folder: reconcile cases with payments, losses per category and per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import chargebacks as B
from txnrisk.plans.common import CURATED_ROWS_SQL, current_transactions
from txnrisk.plans.labels import MERGED_ROWS_SQL, corrected_labels
from txnrisk.sources.storage import run_dir, write_table
from txnrisk.sources.tables import read_chargebacks, read_feed, read_reports


def chargeback_reconciliation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every case beside the payment it disputes, and those that don't match to a table of their own."""
    out = output_dir or run_dir(spark, "chargeback_reconciliation")
    cases = write_table(B.reconcile(read_chargebacks(spark, tables_dir), read_feed(spark, tables_dir)), f"{out}/cases")
    write_table(cases.where("status <> 'matched'"), f"{out}/exceptions")
    return cases


# CTE ``cases``: the latest message of each case.
_CASES_SQL = """cases AS (
  SELECT chargeback_id, trans_num, stage, amount_cents FROM (
    SELECT *, row_number() OVER (PARTITION BY chargeback_id ORDER BY stage_ts DESC, message_id DESC) AS _m FROM chargebacks)
  WHERE _m = 1)"""

CHARGEBACK_RECONCILIATION_SQL = CURATED_ROWS_SQL + f""", {_CASES_SQL},
claims AS (SELECT trans_num, sum(amount_cents) AS claimed FROM cases WHERE stage IN ('opened', 'amended', 'upheld') GROUP BY trans_num)
SELECT chargeback_id, c.trans_num, stage, amount_cents, amount AS transaction_amount,
  CAST(coalesce(claimed, 0) AS BIGINT) AS claimed_cents,
  CASE WHEN c.trans_num NOT IN (SELECT trans_num FROM card_txns) THEN 'unknown_transaction'
    WHEN amount IS NULL THEN 'invalid_transaction' WHEN amount_cents IS NULL THEN 'amount_missing'
    WHEN claimed / 100.0 > amount THEN 'over_claimed' ELSE 'matched' END AS status
FROM cases AS c LEFT JOIN curated AS p ON c.trans_num = p.trans_num LEFT JOIN claims AS k ON c.trans_num = k.trans_num"""


def chargeback_losses_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money lost and still at stake in chargebacks per merchant category, against its sales."""
    return B.losses_by_category(read_chargebacks(spark, tables_dir), current_transactions(spark, tables_dir))


CHARGEBACK_LOSSES_BY_CATEGORY_SQL = CURATED_ROWS_SQL + f""", {_CASES_SQL},
s AS (SELECT merchant_category, sum(amount) AS sales FROM curated GROUP BY merchant_category),
l AS (
  SELECT merchant_category, count(*) AS cases, coalesce(sum(amount_cents) FILTER (WHERE stage = 'upheld'), 0) AS lost,
    coalesce(sum(amount_cents) FILTER (WHERE stage IN ('opened', 'amended')), 0) AS open
  FROM cases AS c LEFT JOIN curated AS p ON c.trans_num = p.trans_num GROUP BY merchant_category)
SELECT coalesce(s.merchant_category, l.merchant_category) AS merchant_category, coalesce(sales, 0.0) AS sales_amount,
  coalesce(cases, 0) AS cases, CAST(coalesce(lost, 0) AS BIGINT) AS lost_cents, CAST(coalesce(open, 0) AS BIGINT) AS open_cents,
  coalesce(lost, 0) / 100.0 / sales * 100 AS loss_percent
FROM s FULL JOIN l ON s.merchant_category = l.merchant_category"""


def fraud_incident_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each incident, a card's frauds in close succession, cost and how much was refunded."""
    return B.fraud_incidents(corrected_labels(spark, tables_dir), read_reports(spark, tables_dir), read_chargebacks(spark, tables_dir))


FRAUD_INCIDENT_LOSSES_SQL = MERGED_ROWS_SQL + f""", {_CASES_SQL},
f AS (
  SELECT *, unix_time - lag(unix_time) OVER w > 86400 AS apart FROM merged WHERE final_is_fraud = 1
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time, trans_num)),
i AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS incident FROM f),
r AS (SELECT trans_num, min(reported_ts) AS reported_ts FROM fraud_reports WHERE label = 1 GROUP BY trans_num),
u AS (SELECT trans_num, sum(amount_cents) AS cents FROM cases WHERE stage = 'upheld' GROUP BY trans_num)
SELECT cc_num, min(unix_time) AS first_unix_time, max(unix_time) AS last_unix_time, count(*) AS frauds,
  count(DISTINCT merchant_id) AS merchants, sum(amount) AS loss_amount, min(reported_ts) AS first_reported_ts,
  CAST(coalesce(sum(cents), 0) AS BIGINT) AS refunded_cents
FROM i LEFT JOIN r ON i.trans_num = r.trans_num LEFT JOIN u ON i.trans_num = u.trans_num GROUP BY cc_num, incident"""
