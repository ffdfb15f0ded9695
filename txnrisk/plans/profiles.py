"""Profile jobs over a tables folder: the fraud rate of the cleaned feed by every dimension.

Each job reads ``card_txns`` (and a reference table where named), cleans it and returns one
profile. The ``*_SQL`` constants state the same results in DuckDB over views named like the
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiles as P
from txnrisk.operators import ranking as R
from txnrisk.plans.common import SQL_RATES, VALID_ROWS_SQL, sql_hour, valid_transactions
from txnrisk.sources.tables import read_cardholders, read_merchants


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall size and fraud share of the cleaned feed, as one row."""
    return P.dataset_summary(valid_transactions(spark, tables_dir))


DATASET_SUMMARY_SQL = VALID_ROWS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions,
       coalesce(count(*) FILTER (WHERE is_fraud = 1) / nullif(count(*), 0) * 100, 0.0)
         AS fraud_rate_percent
FROM valid"""


def fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and mean amount per merchant category with at least 10 valid rows."""
    return P.fraud_by_category(valid_transactions(spark, tables_dir))


FRAUD_BY_CATEGORY_SQL = VALID_ROWS_SQL + f"""
SELECT merchant_category, {SQL_RATES}, avg(amount) AS avg_amount
FROM valid GROUP BY merchant_category HAVING count(*) >= 10
ORDER BY fraud_rate_percent DESC, merchant_category"""


def category_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category with at least 10 valid rows, its fraud rate and risk tier."""
    return P.category_risk_tiers(valid_transactions(spark, tables_dir))


CATEGORY_RISK_TIERS_SQL = VALID_ROWS_SQL + f"""
SELECT *, CASE WHEN fraud_rate_percent > 1.0 THEN 'HIGH'
               WHEN fraud_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM (SELECT merchant_category, {SQL_RATES} FROM valid GROUP BY merchant_category
      HAVING count(*) >= 10) AS r"""


def amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount statistics per label with an approximate median."""
    return P.amount_stats(valid_transactions(spark, tables_dir))


def amount_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount statistics per label with the exact lower median."""
    return P.amount_stats(valid_transactions(spark, tables_dir), exact=True)


AMOUNT_STATS_EXACT_SQL = VALID_ROWS_SQL + """
SELECT is_fraud, CAST(count(*) AS BIGINT) AS transaction_count, avg(amount) AS avg_amount,
       quantile_disc(amount, 0.5) AS median_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, stddev_samp(amount) AS stddev_amount
FROM valid GROUP BY is_fraud"""


def amount_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction counts per amount band and label."""
    return P.amount_band_counts(valid_transactions(spark, tables_dir))


_BANDED_SQL = """banded AS (
  SELECT *,
    CASE WHEN amount < 10 THEN 'Under $10' WHEN amount < 50 THEN '$10-$50'
         WHEN amount < 100 THEN '$50-$100' WHEN amount < 500 THEN '$100-$500'
         ELSE 'Over $500' END AS amount_range,
    CAST(CASE WHEN amount < 10 THEN 1 WHEN amount < 50 THEN 2 WHEN amount < 100 THEN 3
              WHEN amount < 500 THEN 4 ELSE 5 END AS INTEGER) AS band_order
  FROM valid)"""

AMOUNT_BAND_COUNTS_SQL = VALID_ROWS_SQL + f""", {_BANDED_SQL}
SELECT amount_range, band_order, is_fraud, CAST(count(*) AS BIGINT) AS transaction_count
FROM banded GROUP BY amount_range, band_order, is_fraud ORDER BY band_order, is_fraud"""


def fraud_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per amount band."""
    return P.fraud_by_amount_band(valid_transactions(spark, tables_dir))


FRAUD_BY_AMOUNT_BAND_SQL = VALID_ROWS_SQL + f""", {_BANDED_SQL}
SELECT amount_range, band_order, {SQL_RATES}
FROM banded GROUP BY amount_range, band_order ORDER BY band_order"""


def fraud_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and mean city population per state with at least 20 valid rows."""
    return P.fraud_by_state(valid_transactions(spark, tables_dir))


FRAUD_BY_STATE_SQL = VALID_ROWS_SQL + f"""
SELECT state, {SQL_RATES}, avg(city_population) AS avg_city_population
FROM valid GROUP BY state HAVING count(*) >= 20 ORDER BY fraud_rate_percent DESC, state"""


def fraud_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per hour of the wall-clock transaction time."""
    return P.fraud_by_hour(valid_transactions(spark, tables_dir))


_HOURS_SQL = f"""hours AS (
  SELECT *, CAST({sql_hour('transaction_time')} AS INTEGER) AS hour FROM valid)"""

_BY_HOUR_SQL = VALID_ROWS_SQL + f""", {_HOURS_SQL},
by_hour AS (SELECT hour, {SQL_RATES} FROM hours WHERE hour IS NOT NULL GROUP BY hour)"""

FRAUD_BY_HOUR_SQL = _BY_HOUR_SQL + "\nSELECT * FROM by_hour ORDER BY hour"


def amount_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount of fraudulent and of legitimate transactions side by side."""
    return P.amount_comparison(valid_transactions(spark, tables_dir))


AMOUNT_COMPARISON_SQL = VALID_ROWS_SQL + """
SELECT avg(amount) FILTER (WHERE is_fraud = 1) AS fraud_avg_amount,
       avg(amount) FILTER (WHERE is_fraud = 0) AS legit_avg_amount
FROM valid"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rate categories (at least 10 rows), ranked, with their risk tier."""
    return R.top_categories(P.fraud_by_category(valid_transactions(spark, tables_dir)))


TOP_CATEGORIES_SQL = VALID_ROWS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_percent DESC, merchant_category) AS INTEGER)
         AS rank,
       merchant_category, fraud_rate_percent, total_transactions,
       CASE WHEN fraud_rate_percent > 1.0 THEN 'HIGH'
            WHEN fraud_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM (SELECT merchant_category, {SQL_RATES} FROM valid GROUP BY merchant_category
      HAVING count(*) >= 10) AS r
ORDER BY rank LIMIT 10"""


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rate states (at least 20 rows), ranked."""
    return R.top_states(P.fraud_by_state(valid_transactions(spark, tables_dir)))


TOP_STATES_SQL = VALID_ROWS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_percent DESC, state) AS INTEGER) AS rank,
       state, fraud_rate_percent, total_transactions
FROM (SELECT state, {SQL_RATES} FROM valid GROUP BY state HAVING count(*) >= 20) AS r
ORDER BY rank LIMIT 10"""


def supported_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fraud rates of hours with at least 10 valid rows."""
    return R.supported_hours(P.fraud_by_hour(valid_transactions(spark, tables_dir)))


SUPPORTED_HOURS_SQL = _BY_HOUR_SQL + """
SELECT * FROM by_hour WHERE total_transactions >= 10 ORDER BY hour"""


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate of every observed hour, hours 22 and 23 flagged."""
    return R.hourly_series(P.fraud_by_hour(valid_transactions(spark, tables_dir)))


HOURLY_SERIES_SQL = _BY_HOUR_SQL + """
SELECT hour, fraud_rate_percent, hour IN (22, 23) AS is_highlighted FROM by_hour ORDER BY hour"""


def highest_risk_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category with the highest fraud rate among those with at least 10 rows."""
    return R.highest_risk_category(P.fraud_by_category(valid_transactions(spark, tables_dir)))


HIGHEST_RISK_CATEGORY_SQL = FRAUD_BY_CATEGORY_SQL + " LIMIT 1"


def highest_risk_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state with the highest fraud rate among those with at least 20 rows."""
    return R.highest_risk_state(P.fraud_by_state(valid_transactions(spark, tables_dir)))


HIGHEST_RISK_STATE_SQL = FRAUD_BY_STATE_SQL + " LIMIT 1"


def peak_fraud_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour with the highest fraud rate above 0 among hours with at least 10 rows."""
    return R.peak_fraud_hour(P.fraud_by_hour(valid_transactions(spark, tables_dir)))


PEAK_FRAUD_HOUR_SQL = _BY_HOUR_SQL + """
SELECT * FROM by_hour WHERE total_transactions >= 10 AND fraud_rate_percent > 0
ORDER BY fraud_rate_percent DESC, hour LIMIT 1"""


def fraud_by_state_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate for every (state, category) pair."""
    return P.fraud_by_state_category(valid_transactions(spark, tables_dir))


FRAUD_BY_STATE_CATEGORY_SQL = VALID_ROWS_SQL + f"""
SELECT state, merchant_category, {SQL_RATES} FROM valid GROUP BY state, merchant_category"""


def fraud_by_category_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate for every (category, hour) pair."""
    return P.fraud_by_category_hour(valid_transactions(spark, tables_dir))


FRAUD_BY_CATEGORY_HOUR_SQL = VALID_ROWS_SQL + f""", {_HOURS_SQL}
SELECT merchant_category, hour, {SQL_RATES} FROM hours WHERE hour IS NOT NULL
GROUP BY merchant_category, hour"""


def fraud_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate, volume and amounts per merchant, named from the registry."""
    return P.fraud_by_merchant(valid_transactions(spark, tables_dir),
                               read_merchants(spark, tables_dir))


FRAUD_BY_MERCHANT_SQL = VALID_ROWS_SQL + f"""
SELECT v.merchant_id, m.merchant_name, v.total_transactions, v.fraud_transactions,
       v.fraud_rate_percent, v.total_amount, v.avg_amount
FROM (SELECT merchant_id, {SQL_RATES}, sum(amount) AS total_amount, avg(amount) AS avg_amount
      FROM valid GROUP BY merchant_id) AS v
LEFT JOIN merchants AS m ON v.merchant_id = m.merchant_id"""


def fraud_by_registered_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per merchant category as registered, for categories with 10 joined rows."""
    return P.fraud_by_registered_category(valid_transactions(spark, tables_dir),
                                          read_merchants(spark, tables_dir))


FRAUD_BY_REGISTERED_CATEGORY_SQL = VALID_ROWS_SQL + f"""
SELECT m.category AS registered_category, {SQL_RATES}
FROM valid AS v JOIN merchants AS m ON v.merchant_id = m.merchant_id
GROUP BY m.category HAVING count(*) >= 10"""


def fraud_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fraud series over the UTC date of the transaction instant."""
    return P.fraud_by_day(valid_transactions(spark, tables_dir))


_DATED_SQL = """dated AS (
  SELECT *, CAST(to_timestamp(unix_time) AT TIME ZONE 'UTC' AS DATE) AS txn_date FROM valid)"""

FRAUD_BY_DAY_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL}
SELECT txn_date, {SQL_RATES}, sum(amount) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amount
FROM dated GROUP BY txn_date ORDER BY txn_date"""


def fraud_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by ISO weekday and UTC hour of the transaction instant."""
    return P.fraud_by_weekday_hour(valid_transactions(spark, tables_dir))


FRAUD_BY_WEEKDAY_HOUR_SQL = VALID_ROWS_SQL + f"""
SELECT CAST(isodow(to_timestamp(unix_time) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(unix_time) AT TIME ZONE 'UTC') AS INTEGER) AS hour, {SQL_RATES}
FROM valid GROUP BY 1, 2 ORDER BY 1, 2"""


def month_over_month_category_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fraud rate per category with the change from the previous month."""
    return P.month_over_month_category_rates(valid_transactions(spark, tables_dir))


MONTH_OVER_MONTH_CATEGORY_RATES_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL},
monthly AS (
  SELECT merchant_category, CAST(date_trunc('month', txn_date) AS DATE) AS month, {SQL_RATES}
  FROM dated GROUP BY 1, 2)
SELECT m.*, p.fraud_rate_percent AS prev_rate_percent,
       m.fraud_rate_percent - p.fraud_rate_percent AS rate_change
FROM monthly AS m LEFT JOIN monthly AS p
  ON p.merchant_category = m.merchant_category
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.merchant_category, m.month"""


def fraud_by_merchant_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fraud rate per merchant with the change from the previous month."""
    return P.fraud_by_merchant_month(valid_transactions(spark, tables_dir))


FRAUD_BY_MERCHANT_MONTH_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL},
monthly AS (
  SELECT merchant_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, {SQL_RATES}
  FROM dated GROUP BY 1, 2)
SELECT m.*, p.fraud_rate_percent AS prev_rate_percent,
       m.fraud_rate_percent - p.fraud_rate_percent AS rate_change
FROM monthly AS m LEFT JOIN monthly AS p
  ON p.merchant_id = m.merchant_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.merchant_id, m.month"""


def fraud_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by age band of the card holder when paying."""
    return P.fraud_by_age_band(valid_transactions(spark, tables_dir))


FRAUD_BY_AGE_BAND_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL},
aged AS (
  SELECT *, CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 THEN TRY_CAST(dob AS DATE) END AS birth FROM dated),
years AS (
  SELECT *, year(txn_date) - year(birth)
            - CASE WHEN month(txn_date) < month(birth)
                     OR (month(txn_date) = month(birth) AND day(txn_date) < day(birth))
                   THEN 1 ELSE 0 END AS age FROM aged)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25'
            WHEN age < 35 THEN '25_34' WHEN age < 50 THEN '35_49' WHEN age < 65 THEN '50_64'
            ELSE '65_plus' END AS age_band, {SQL_RATES}
FROM years GROUP BY 1"""


def fraud_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per gender as recorded on the transaction."""
    return P.fraud_by_gender(valid_transactions(spark, tables_dir))


FRAUD_BY_GENDER_SQL = VALID_ROWS_SQL + f"""
SELECT gender, {SQL_RATES} FROM valid GROUP BY gender"""


def fraud_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per occupation with at least 20 valid rows."""
    return P.fraud_by_job(valid_transactions(spark, tables_dir))


FRAUD_BY_JOB_SQL = VALID_ROWS_SQL + f"""
SELECT job, {SQL_RATES} FROM valid WHERE job IS NOT NULL GROUP BY job HAVING count(*) >= 20
ORDER BY fraud_rate_percent DESC, job"""


def fraud_by_city_population_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate and mean population by city-size band."""
    return P.fraud_by_city_population_band(valid_transactions(spark, tables_dir))


FRAUD_BY_CITY_POPULATION_BAND_SQL = VALID_ROWS_SQL + f"""
SELECT CASE WHEN city_population IS NULL THEN 'unknown'
            WHEN city_population < 1000 THEN 'under_1k'
            WHEN city_population < 10000 THEN '1k_10k'
            WHEN city_population < 100000 THEN '10k_100k'
            WHEN city_population < 1000000 THEN '100k_1m' ELSE '1m_plus' END AS population_band,
       {SQL_RATES}, avg(city_population) AS avg_city_population
FROM valid GROUP BY 1"""


def fraud_by_card_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by how long the card holder had been a customer when paying."""
    return P.fraud_by_card_tenure(valid_transactions(spark, tables_dir),
                                  read_cardholders(spark, tables_dir))


FRAUD_BY_CARD_TENURE_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL},
tenure AS (
  SELECT d.*, d.txn_date - h.customer_since AS days
  FROM dated AS d JOIN cardholders AS h ON d.cc_num = h.cc_num)
SELECT CASE WHEN days < 0 THEN 'before_open' WHEN days < 90 THEN 'under_90d'
            WHEN days < 365 THEN '90d_1y' WHEN days < 1826 THEN '1y_5y' ELSE '5y_plus' END
         AS tenure_band, {SQL_RATES}
FROM tenure GROUP BY 1"""


def fraud_hotspot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per one-degree home-location cell with at least 20 rows."""
    return P.fraud_hotspot_grid(valid_transactions(spark, tables_dir))


FRAUD_HOTSPOT_GRID_SQL = VALID_ROWS_SQL + f"""
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS long_cell,
       {SQL_RATES}
FROM valid WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20"""


def merchant_distance_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-to-merchant distance of fraudulent and legitimate transactions."""
    return P.merchant_distance_by_label(valid_transactions(spark, tables_dir))


MERCHANT_DISTANCE_BY_LABEL_SQL = VALID_ROWS_SQL + """,
dist AS (
  SELECT is_fraud, 2 * 6371.0 * asin(sqrt(
      pow(sin((radians(merch_lat) - radians(latitude)) / 2), 2)
      + cos(radians(latitude)) * cos(radians(merch_lat))
        * pow(sin((radians(merch_long) - radians(longitude)) / 2), 2))) AS d
  FROM valid
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND merch_lat IS NOT NULL
    AND merch_long IS NOT NULL)
SELECT is_fraud, CAST(count(*) AS BIGINT) AS transaction_count, avg(d) AS avg_distance_km,
       max(d) AS max_distance_km
FROM dist GROUP BY is_fraud"""


def cardholder_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-card volume, frauds, spend, active span and merchant spread."""
    return P.cardholder_fraud_profile(valid_transactions(spark, tables_dir))


CARDHOLDER_FRAUD_PROFILE_SQL = VALID_ROWS_SQL + """
SELECT cc_num, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS frauds,
       sum(amount) AS total_amount, min(unix_time) AS first_unix_time,
       max(unix_time) AS last_unix_time,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS distinct_merchants
FROM valid GROUP BY cc_num"""


def rolling_7day_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling fraud rate for every day with transactions."""
    return P.rolling_fraud_rate(valid_transactions(spark, tables_dir), days=7)


ROLLING_7DAY_FRAUD_RATE_SQL = VALID_ROWS_SQL + f""", {_DATED_SQL},
daily AS (SELECT txn_date, count(*) AS n, sum(is_fraud) AS f FROM dated GROUP BY txn_date)
SELECT d.txn_date, CAST(sum(w.n) AS BIGINT) AS window_transactions,
       CAST(sum(w.f) AS BIGINT) AS window_frauds, sum(w.f) / sum(w.n) * 100 AS rolling_rate_percent
FROM daily AS d JOIN daily AS w ON w.txn_date BETWEEN d.txn_date - 6 AND d.txn_date
GROUP BY d.txn_date ORDER BY d.txn_date"""


def category_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three riskiest categories of each state (categories with 10 rows there)."""
    return R.category_rank_within_state(valid_transactions(spark, tables_dir))


CATEGORY_RANK_WITHIN_STATE_SQL = VALID_ROWS_SQL + f""",
pairs AS (SELECT state, merchant_category, {SQL_RATES} FROM valid
          GROUP BY state, merchant_category HAVING count(*) >= 10),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY state
             ORDER BY fraud_rate_percent DESC, merchant_category) AS INTEGER) AS rank FROM pairs)
SELECT state, rank, merchant_category, total_transactions, fraud_transactions, fraud_rate_percent
FROM ranked WHERE rank <= 3 ORDER BY state, rank"""


def category_fraud_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of all frauds covered by categories from most to least fraud."""
    return R.category_fraud_pareto(valid_transactions(spark, tables_dir))


CATEGORY_FRAUD_PARETO_SQL = VALID_ROWS_SQL + """,
per AS (SELECT merchant_category, CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions
        FROM valid GROUP BY merchant_category),
run AS (SELECT *,
          CAST(row_number() OVER (ORDER BY fraud_transactions DESC, merchant_category) AS INTEGER)
            AS position,
          CAST(sum(fraud_transactions) OVER (ORDER BY fraud_transactions DESC, merchant_category
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_frauds,
          sum(fraud_transactions) OVER () AS total FROM per)
SELECT merchant_category, position, fraud_transactions, cumulative_frauds,
       CASE WHEN total > 0 THEN cumulative_frauds / total END AS cumulative_share
FROM run ORDER BY position"""


def peak_hour_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, its hour with the highest fraud rate (hours with 10 rows, rate above 0)."""
    return R.peak_hour_by_category(P.fraud_by_category_hour(valid_transactions(spark, tables_dir)))


PEAK_HOUR_BY_CATEGORY_SQL = VALID_ROWS_SQL + f""", {_HOURS_SQL},
pairs AS (SELECT merchant_category, hour, {SQL_RATES} FROM hours WHERE hour IS NOT NULL
          GROUP BY merchant_category, hour),
ranked AS (SELECT *, row_number() OVER (PARTITION BY merchant_category
             ORDER BY fraud_rate_percent DESC, hour) AS _r
           FROM pairs WHERE total_transactions >= 10 AND fraud_rate_percent > 0)
SELECT merchant_category, hour, total_transactions, fraud_transactions, fraud_rate_percent
FROM ranked WHERE _r = 1 ORDER BY merchant_category"""


def approx_top_fraud_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty merchants with the most fraudulent transactions."""
    return R.approx_top_fraud_merchants(valid_transactions(spark, tables_dir))


def amount_outliers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions more than three standard deviations above their category mean."""
    return P.amount_outliers_by_category(valid_transactions(spark, tables_dir))


AMOUNT_OUTLIERS_BY_CATEGORY_SQL = VALID_ROWS_SQL + """,
s AS (SELECT merchant_category, avg(amount) AS category_mean,
             stddev_samp(amount) AS category_stddev
      FROM valid GROUP BY merchant_category
      HAVING stddev_samp(amount) IS NOT NULL AND stddev_samp(amount) <> 0)
SELECT v.trans_num, v.merchant_category, v.amount, v.is_fraud, s.category_mean,
       s.category_stddev, (v.amount - s.category_mean) / s.category_stddev AS z_score
FROM valid AS v JOIN s ON v.merchant_category = s.merchant_category
WHERE v.amount > s.category_mean + 3 * s.category_stddev"""
