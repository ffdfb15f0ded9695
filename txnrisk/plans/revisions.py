"""Jobs over a tables folder that compare published figures with what is known now."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.operators import nightly as N
from txnrisk.operators import revisions as V
from txnrisk.plans.common import SQL_CANONICAL_SELECT, SQL_VALID_FILTER, sql_hour
from txnrisk.sources.storage import run_dir
from txnrisk.sources.tables import read_feed, read_reports


def restated_daily_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records, corrections and fraud reports changed each day's published figures."""
    return V.restated_daily_fraud(read_feed(spark, tables_dir), read_reports(spark, tables_dir))


def _figures_sql(name: str, landed: str, reported: str) -> str:
    """Daily figures from the records and reports known at each day's instant ``d.at``."""
    return f"""{name} AS (
  SELECT d.day, count(*) AS transactions, count(*) FILTER (WHERE coalesce(r.label, c.is_fraud) = 1) AS frauds
  FROM days AS d, LATERAL (
    SELECT * FROM (SELECT {SQL_CANONICAL_SELECT} FROM (
      SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY ingest_ts DESC) AS _v FROM card_txns WHERE {landed}) WHERE _v = 1)
    WHERE {SQL_VALID_FILTER} AND unix_time // 86400 = d.number) AS c
  LEFT JOIN LATERAL (
    SELECT label FROM fraud_reports AS f WHERE f.trans_num = c.trans_num AND label IS NOT NULL AND {reported}
    ORDER BY reported_ts DESC, report_id DESC LIMIT 1) AS r ON true
  GROUP BY d.day)"""


RESTATED_DAILY_FRAUD_SQL = f"""WITH days AS (
  SELECT DISTINCT unix_time // 86400 AS number, CAST(to_timestamp((unix_time // 86400) * 86400) AS DATE) AS day,
    to_timestamp((unix_time // 86400 + 2) * 86400) AS at FROM card_txns),
{_figures_sql('published', 'ingest_ts < d.at', 'reported_ts < d.at')},
{_figures_sql('latest', 'true', 'true')}
SELECT coalesce(p.day, c.day) AS day, coalesce(p.transactions, 0) AS published_transactions, coalesce(p.frauds, 0) AS published_frauds,
  coalesce(c.transactions, 0) AS current_transactions, coalesce(c.frauds, 0) AS current_frauds
FROM published AS p FULL JOIN latest AS c ON p.day = c.day"""


def nightly_report_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           until: datetime.date | None = None) -> DataFrame:
    """Bring the report in ``output_dir`` up to the end of day ``until``; returns every change of its figures.

    Each call takes in only what arrived after the day on which the last one ended. Without
    ``until`` it goes on to the last day with arrivals, which must be complete by then.
    """
    feed, reports = read_feed(spark, tables_dir), read_reports(spark, tables_dir)
    store = output_dir or run_dir(spark, "nightly_report_refresh")
    if until is None:
        arrivals = feed.agg(F.max("ingest_ts").alias("at")).union(reports.agg(F.max("reported_ts")))
        until = arrivals.agg(derive.utc_date(F.unix_seconds(F.max("at")))).first()[0] or datetime.date(1970, 1, 1)
    N.refresh_report(feed, reports, store, until)
    return N.read_nightly(spark, store)


NIGHTLY_REPORT_REFRESH_SQL = f"""WITH versions AS (
  SELECT {SQL_CANONICAL_SELECT}, CAST(ingest_ts AS DATE) AS landed,
    lead(CAST(ingest_ts AS DATE), 1, DATE '9999-01-01') OVER (PARTITION BY trans_num ORDER BY ingest_ts) AS replaced
  FROM (SELECT DISTINCT * FROM card_txns)),
filed AS (
  SELECT trans_num, label, CAST(reported_ts AS DATE) AS filed,
    lead(CAST(reported_ts AS DATE), 1, DATE '9999-01-01') OVER (PARTITION BY trans_num ORDER BY reported_ts, report_id) AS replaced
  FROM (SELECT DISTINCT trans_num, report_id, reported_ts, label FROM fraud_reports WHERE label IS NOT NULL)),
nights AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT CAST(ingest_ts AS DATE) AS d FROM card_txns UNION ALL SELECT CAST(reported_ts AS DATE) FROM fraud_reports)),
known AS (
  SELECT day, merchant_category AS category, state, CAST({sql_hour('transaction_time')} AS VARCHAR) AS hour,
    CASE WHEN amount < 10 THEN 'Under $10' WHEN amount < 50 THEN '$10-$50' WHEN amount < 100 THEN '$50-$100'
      WHEN amount < 500 THEN '$100-$500' ELSE 'Over $500' END AS band, coalesce(label, is_fraud) AS is_fraud
  FROM nights JOIN versions AS v ON day >= landed AND day < v.replaced
  LEFT JOIN filed AS f ON f.trans_num = v.trans_num AND day >= filed AND day < f.replaced
  WHERE {SQL_VALID_FILTER.replace('is_fraud', 'v.is_fraud')}),
figures AS (
  {" UNION ALL ".join(f"SELECT day, '{name}' AS dimension, {key} AS key, count(*) AS n, sum(is_fraud) AS f FROM known GROUP BY day, {key}"
                      for name, key in (("category", "category"), ("state", "state"), ("hour", "hour"), ("band", "band")))}
  UNION ALL SELECT day, 'total', 'all', count(*), sum(is_fraud) FROM known GROUP BY day),
every_night AS (
  SELECT day, dimension, key, coalesce(n, 0) AS n, coalesce(f, 0) AS f
  FROM nights CROSS JOIN (SELECT DISTINCT dimension, key FROM figures WHERE key IS NOT NULL) LEFT JOIN figures USING (day, dimension, key)),
compared AS (SELECT *, lag(n, 1, 0) OVER w AS n_before, lag(f, 1, 0) OVER w AS f_before FROM every_night
  WINDOW w AS (PARTITION BY dimension, key ORDER BY day))
SELECT day, dimension, key, CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
  CASE WHEN n = 0 THEN 0.0 ELSE f / n * 100 END AS fraud_rate_percent
FROM compared WHERE n <> n_before OR f <> f_before"""
