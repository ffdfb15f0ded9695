"""Jobs over a tables folder that test and refine the report's risk signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import signals as S
from txnrisk.plans.common import CURATED_ROWS_SQL, current_transactions, valid_transactions
from txnrisk.plans.profiles import FRAUD_HOTSPOT_GRID_SQL


def risk_signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether risk signals learnt on earlier months find the fraud of later ones, alone and combined."""
    return S.signal_backtest(current_transactions(spark, tables_dir))


RISK_SIGNAL_BACKTEST_SQL = CURATED_ROWS_SQL + """,
risky AS (SELECT merchant_category FROM curated WHERE unix_time < 1759276800
          GROUP BY merchant_category HAVING count(*) >= 10 AND count(*) FILTER (WHERE is_fraud = 1) / count(*) * 100 > 1.0)
SELECT merchant_category IN (SELECT merchant_category FROM risky) AS risky_category,
  unix_time % 86400 // 3600 IN (22, 23) AS late_evening, amount >= 500 AS large_amount, count(*) AS transactions,
  count(*) FILTER (WHERE is_fraud = 1) AS frauds, coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amount,
  frauds / transactions * 100 AS fraud_rate_percent
FROM curated WHERE unix_time >= 1759276800 GROUP BY 1, 2, 3"""


def regional_fraud_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions where fraud concentrates: every grid cell scored together with its neighbours."""
    return S.regional_hotspots(valid_transactions(spark, tables_dir))


REGIONAL_FRAUD_HOTSPOTS_SQL = f"""WITH cells AS ({FRAUD_HOTSPOT_GRID_SQL}),
whole AS (SELECT count(*) AS n, avg(fraud_rate_percent) AS m, stddev_pop(fraud_rate_percent) AS s FROM cells),
near AS (
  SELECT a.lat_cell, a.long_cell, count(*) AS k, sum(b.fraud_rate_percent) AS r
  FROM cells AS a JOIN cells AS b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.long_cell - b.long_cell) <= 1 GROUP BY 1, 2)
SELECT lat_cell, long_cell, fraud_rate_percent, k AS neighbourhood_cells,
  CASE WHEN k < n AND s > 1e-12 THEN (r - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END AS hotspot_score
FROM cells JOIN near USING (lat_cell, long_cell), whole"""


def fraud_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of category, state, hour and amount with more fraud than their parts explain."""
    return S.risk_segments(current_transactions(spark, tables_dir))


_TRAITS = ("merchant_category", "state", "hour", "amount_range")
_WIDER = " AND ".join(
    f"s.p_low > coalesce((SELECT w.f / w.n FROM segments AS w WHERE s.{trait} IS NOT NULL AND w.{trait} IS NULL AND "
    + " AND ".join(f"w.{other} IS NOT DISTINCT FROM s.{other}" for other in _TRAITS if other != trait) + "), -1)" for trait in _TRAITS)

FRAUD_RISK_SEGMENTS_SQL = CURATED_ROWS_SQL + f""",
t AS (
  SELECT merchant_category, state, CAST(unix_time % 86400 // 3600 AS INTEGER) AS hour, is_fraud,
    CASE WHEN amount < 10 THEN 'Under $10' WHEN amount < 50 THEN '$10-$50' WHEN amount < 100 THEN '$50-$100'
         WHEN amount < 500 THEN '$100-$500' ELSE 'Over $500' END AS amount_range
  FROM curated),
segments AS (
  SELECT {', '.join(_TRAITS)}, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f FROM t GROUP BY CUBE ({', '.join(_TRAITS)})),
s AS (
  SELECT *, f / n AS p, (p + 1.96 ** 2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n))) / (1 + 1.96 ** 2 / n) AS p_low
  FROM segments WHERE n >= 10 AND f > 0 AND coalesce(merchant_category, state, CAST(hour AS VARCHAR), amount_range) IS NOT NULL)
SELECT {', '.join(_TRAITS)}, n AS transactions, f AS frauds, p * 100 AS fraud_rate_percent, p_low * 100 AS low_rate_percent
FROM s WHERE {_WIDER}"""
