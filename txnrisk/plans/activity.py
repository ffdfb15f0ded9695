"""Activity, rollup and sketch jobs over a tables folder: card bursts, first frauds, grouping
-set rollups and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import rollups as RU
from txnrisk.operators import sketches as S
from txnrisk.operators import velocity as V
from txnrisk.plans.common import CURATED_ROWS_SQL, SQL_RATES, VALID_ROWS_SQL, \
    current_transactions, sql_hour, valid_transactions


def card_velocity_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with five or more curated transactions within ten minutes."""
    return V.card_velocity_bursts(current_transactions(spark, tables_dir))


CARD_VELOCITY_BURSTS_SQL = CURATED_ROWS_SQL + """,
b AS (
  SELECT cc_num, is_fraud, count(*) OVER (PARTITION BY cc_num ORDER BY unix_time
                                          RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS burst
  FROM curated)
SELECT cc_num, CAST(max(burst) AS BIGINT) AS max_burst, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(is_fraud) AS BIGINT) AS frauds
FROM b GROUP BY cc_num HAVING max(burst) >= 5"""


def first_fraud_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each card with fraud, its first fraud and the activity before it."""
    return V.first_fraud_per_card(current_transactions(spark, tables_dir))


FIRST_FRAUD_PER_CARD_SQL = CURATED_ROWS_SQL + """,
f AS (SELECT cc_num, min(unix_time) AS t FROM curated WHERE is_fraud = 1 GROUP BY cc_num),
ft AS (SELECT c.cc_num, min(c.trans_num) AS trans_num FROM curated AS c
       JOIN f ON c.cc_num = f.cc_num AND c.unix_time = f.t WHERE c.is_fraud = 1 GROUP BY c.cc_num)
SELECT f.cc_num, f.t AS first_fraud_unix_time, ft.trans_num AS first_fraud_trans_num,
  CAST((SELECT count(*) FROM curated AS c WHERE c.cc_num = f.cc_num AND c.unix_time < f.t)
       AS BIGINT) AS prior_transactions,
  coalesce((SELECT sum(amount) FROM curated AS c WHERE c.cc_num = f.cc_num AND c.unix_time < f.t),
           0.0) AS prior_amount
FROM f JOIN ft ON f.cc_num = ft.cc_num"""


def fraud_rates_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report rates in one long table: category, state, hour, amount band and total."""
    return RU.fraud_rates_all_dimensions(valid_transactions(spark, tables_dir))


FRAUD_RATES_ALL_DIMENSIONS_SQL = VALID_ROWS_SQL + f""",
d AS (
  SELECT *, CAST({sql_hour('transaction_time')} AS INTEGER) AS hour,
    CASE WHEN amount < 10 THEN 'Under $10' WHEN amount < 50 THEN '$10-$50'
         WHEN amount < 100 THEN '$50-$100' WHEN amount < 500 THEN '$100-$500'
         ELSE 'Over $500' END AS band
  FROM valid)
SELECT 'category' AS dimension, merchant_category AS key, {SQL_RATES} FROM d GROUP BY 2
UNION ALL SELECT 'state', state, {SQL_RATES} FROM d GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), {SQL_RATES} FROM d WHERE hour IS NOT NULL
  GROUP BY 2
UNION ALL SELECT 'band', band, {SQL_RATES} FROM d GROUP BY 2
UNION ALL SELECT 'total', 'all', CAST(count(*) AS BIGINT), CAST(coalesce(sum(is_fraud), 0) AS BIGINT),
  coalesce(sum(is_fraud) / nullif(count(*), 0) * 100, 0.0) FROM d"""


def fraud_by_category_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates by category and state with category subtotals and a grand total."""
    return RU.fraud_by_category_state_rollup(valid_transactions(spark, tables_dir))


FRAUD_BY_CATEGORY_STATE_ROLLUP_SQL = VALID_ROWS_SQL + f"""
SELECT 'category_state' AS level, merchant_category, state, {SQL_RATES}
FROM valid GROUP BY merchant_category, state
UNION ALL SELECT 'category', merchant_category, NULL, {SQL_RATES} FROM valid GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT),
  CAST(coalesce(sum(is_fraud), 0) AS BIGINT),
  coalesce(sum(is_fraud) / nullif(count(*), 0) * 100, 0.0) FROM valid"""


def approx_amount_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per category."""
    return S.approx_amount_percentiles(valid_transactions(spark, tables_dir))


def approx_distinct_cards_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant."""
    return S.approx_distinct_cards(valid_transactions(spark, tables_dir), "merchant_id")


def approx_distinct_cards_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per state."""
    return S.approx_distinct_cards(valid_transactions(spark, tables_dir), "state")
