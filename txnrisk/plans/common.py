"""Shared inputs of the jobs: the cleaned and curated feed of a tables folder, and the
DuckDB statement of the same cleaning used as a reference in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.clean import clean_transactions
from txnrisk.operators.curate import curated_transactions
from txnrisk.sources.tables import read_feed

# Feed columns kept next to the canonical ones; jobs that do not read them never scan them.
EXTRA_FEED_COLUMNS = ("unix_time", "cc_num", "merchant_id", "dob", "merch_lat", "merch_long",
                      "ingest_ts")


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed rows, every copy, under canonical names plus the extra feed columns."""
    return clean_transactions(read_feed(spark, tables_dir), keep=EXTRA_FEED_COLUMNS)


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each transaction, when valid, plus the extra feed columns."""
    return curated_transactions(read_feed(spark, tables_dir), keep=EXTRA_FEED_COLUMNS)


# DuckDB text of the cleaning, for reference queries over views named like the tables.
_NUMBER = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"


def sql_number(column: str) -> str:
    """DuckDB expression: finite double from numeric text, else NULL."""
    text = f"TRY_CAST(NULLIF(regexp_extract({column}, '{_NUMBER}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({text}) THEN {text} END)"


def sql_hour(column: str) -> str:
    """DuckDB expression: hour of day-first or ISO wall-clock text naming a real time."""
    return (f"(CASE WHEN regexp_full_match({column}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')"
            f" THEN hour(try_strptime({column}, '%d/%m/%Y %H:%M'))"
            f" WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
            f" THEN hour(try_strptime({column}, '%Y-%m-%d %H:%M:%S')) END)")


SQL_LABEL = f"TRY_CAST(trunc({sql_number('is_fraud')}) AS INTEGER)"

SQL_CANONICAL_SELECT = f"""
    trans_num, trans_date_trans_time AS transaction_time, category AS merchant_category,
    {sql_number('amt')} AS amount, first AS first_name, last AS last_name, gender, city, state,
    lat AS latitude, long AS longitude, CAST(city_pop AS INTEGER) AS city_population, job,
    {SQL_LABEL} AS is_fraud, unix_time, cc_num, merchant_id, dob, merch_lat, merch_long,
    ingest_ts"""

SQL_VALID_FILTER = """amount > 0 AND amount < 10000 AND merchant_category IS NOT NULL
    AND state IS NOT NULL AND is_fraud IS NOT NULL"""

# CTE ``valid``: valid feed rows under canonical names, every copy.
VALID_ROWS_SQL = f"""WITH valid AS (
  SELECT * FROM (SELECT {SQL_CANONICAL_SELECT} FROM card_txns) AS c
  WHERE {SQL_VALID_FILTER}
)
"""

# CTE ``curated``: the latest version of each transaction, kept when valid.
CURATED_ROWS_SQL = f"""WITH curated AS (
  SELECT * FROM (
    SELECT {SQL_CANONICAL_SELECT} FROM (
      SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY ingest_ts DESC) AS _v
      FROM card_txns) AS l
    WHERE _v = 1) AS c
  WHERE {SQL_VALID_FILTER}
)
"""

# Rate measures as DuckDB select items.
SQL_RATES = """CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent"""
