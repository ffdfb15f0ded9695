"""Card jobs over a tables folder: each payment against its card's past, and where cards were stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import history as H
from txnrisk.plans.common import CURATED_ROWS_SQL, current_transactions
from txnrisk.sources.storage import run_dir, write_table


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive payments of one card at merchants too far apart to have travelled between them."""
    return H.impossible_travel(current_transactions(spark, tables_dir))


IMPOSSIBLE_TRAVEL_SQL = CURATED_ROWS_SQL + """,
p AS (
  SELECT cc_num, trans_num, unix_time, is_fraud, radians(merch_lat) AS lat, radians(merch_long) AS long,
    lag(trans_num) OVER w AS previous_trans_num, lag(unix_time) OVER w AS previous_time,
    lag(radians(merch_lat)) OVER w AS previous_lat, lag(radians(merch_long)) OVER w AS previous_long
  FROM curated WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL
  WINDOW w AS (PARTITION BY cc_num ORDER BY unix_time, trans_num)),
d AS (
  SELECT *, unix_time - previous_time AS seconds,
    2 * 6371.0 * asin(sqrt(sin((lat - previous_lat) / 2) ** 2
      + cos(lat) * cos(previous_lat) * sin((long - previous_long) / 2) ** 2)) AS distance_km
  FROM p WHERE previous_trans_num IS NOT NULL)
SELECT cc_num, previous_trans_num, trans_num, seconds, distance_km, is_fraud
FROM d WHERE distance_km * 3600 > 1000 * seconds"""


def card_behaviour_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every payment's features, taken from its card's earlier payments only."""
    out = output_dir or run_dir(spark, "card_behaviour_features")
    return write_table(H.behaviour_features(current_transactions(spark, tables_dir)), f"{out}/features")


CARD_BEHAVIOUR_FEATURES_SQL = CURATED_ROWS_SQL + """,
f AS (
  SELECT *, count(*) OVER day AS count_24h, sum(amount) OVER day AS amount_24h,
    max(unix_time) OVER past AS latest, avg(amount) OVER past AS mean_amount,
    min(unix_time) OVER (PARTITION BY cc_num, merchant_id) AS first_visit
  FROM curated
  WINDOW day AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
    past AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT trans_num, count_24h, coalesce(amount_24h, 0.0) AS amount_24h, unix_time - latest AS seconds_since_previous,
  amount / mean_amount AS amount_ratio, unix_time = first_visit AS new_merchant
FROM f"""


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, how many of its cards suffered their first fraud within 30 days of paying there."""
    return H.common_purchase_points(current_transactions(spark, tables_dir))


COMMON_PURCHASE_POINTS_SQL = CURATED_ROWS_SQL + """,
f AS (SELECT cc_num, min(unix_time) AS fraud_time FROM curated WHERE is_fraud = 1 GROUP BY cc_num)
SELECT merchant_id, count(DISTINCT c.cc_num) AS cards,
  count(DISTINCT c.cc_num) FILTER (WHERE unix_time < fraud_time AND unix_time >= fraud_time - 2592000) AS later_fraud_cards,
  later_fraud_cards / cards * 100 AS later_fraud_percent
FROM curated AS c LEFT JOIN f ON c.cc_num = f.cc_num WHERE is_fraud = 0 GROUP BY merchant_id"""
