"""Feed jobs over a tables folder: load, validate, quarantine, deduplicate, enrich, sample,
backfill and archive the landed transaction feed, and audit its quality.

Jobs that produce a table write it under ``output_dir`` (a fresh run folder under the
session's shared folder when not given) and return the table read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import hour_of_day
from txnrisk.operators import clean as C
from txnrisk.operators import curate as U
from txnrisk.operators import quality as Q
from txnrisk.plans.common import CURATED_ROWS_SQL, VALID_ROWS_SQL, current_transactions, \
    sql_hour, sql_number, valid_transactions
from txnrisk.sources.storage import run_dir, write_table
from txnrisk.sources.tables import read_cardholders, read_feed, read_feed_csv, read_merchants

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir or run_dir(spark, job)


def load_clean_transactions(spark: SparkSession, tables_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Read the feed by column name, convert text to types, keep valid rows under canonical
    names, and write the cleaned transactions table."""
    cleaned = C.clean_transactions(read_feed(spark, tables_dir))
    return write_table(cleaned, f"{_out(spark, output_dir, 'clean_transactions')}/transactions")


_CANONICAL_ONLY = """trans_num, transaction_time, merchant_category, amount, first_name,
  last_name, gender, city, state, latitude, longitude, city_population, job, is_fraud"""

LOAD_CLEAN_TRANSACTIONS_SQL = VALID_ROWS_SQL + f"SELECT {_CANONICAL_ONLY} FROM valid"


def quarantine_invalid_transactions(spark: SparkSession, tables_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Write every invalid feed row with the first rule it breaks; return the quarantine."""
    feed = read_feed(spark, tables_dir)
    return write_table(C.quarantine(feed), f"{_out(spark, output_dir, 'quarantine')}/quarantine")


_REASON_SQL = f"""(CASE WHEN {sql_number('amt')} IS NULL THEN 'amount_unreadable'
    WHEN NOT ({sql_number('amt')} > 0 AND {sql_number('amt')} < 10000) THEN 'amount_out_of_range'
    WHEN category IS NULL THEN 'category_missing'
    WHEN state IS NULL THEN 'state_missing'
    WHEN TRY_CAST(trunc({sql_number('is_fraud')}) AS INTEGER) IS NULL THEN 'label_missing'
    END)"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = f"""
SELECT trans_num, ingest_ts, source_file, amt, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM card_txns) AS r WHERE reason IS NOT NULL"""


def invalid_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows and distinct ids per first failing validation rule, ``valid`` included."""
    return C.invalid_reason_counts(read_feed(spark, tables_dir))


INVALID_REASON_COUNTS_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT trans_num) AS BIGINT) AS distinct_trans_num
FROM (SELECT coalesce({_REASON_SQL}, 'valid') AS reason, trans_num FROM card_txns) AS r
GROUP BY reason"""


def dedupe_transactions(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Collapse re-deliveries to the latest landed version per transaction id and write it."""
    deduped = U.dedupe_feed(read_feed(spark, tables_dir))
    return write_table(deduped, f"{_out(spark, output_dir, 'dedupe')}/transactions")


DEDUPE_TRANSACTIONS_SQL = """
SELECT l.* EXCLUDE (_v), CAST(g.copies AS BIGINT) AS copies, CAST(g.versions AS BIGINT) AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY ingest_ts DESC) AS _v
      FROM card_txns) AS l
JOIN (SELECT trans_num, count(*) AS copies, count(DISTINCT ingest_ts) AS versions
      FROM card_txns GROUP BY trans_num) AS g ON l.trans_num = g.trans_num
WHERE l._v = 1"""


def enrich_transactions(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Add amount band, hour and label name to every valid row and write the enriched table."""
    txns = valid_transactions(spark, tables_dir)
    enriched = txns.select(
        "trans_num", "merchant_category", "amount", "state", "is_fraud",
        derive.amount_band("amount").alias("amount_range"),
        derive.amount_band_order("amount").alias("band_order"),
        hour_of_day("transaction_time").alias("hour"),
        derive.label_name("is_fraud").alias("label"))
    return write_table(enriched, f"{_out(spark, output_dir, 'enrich')}/transactions")


ENRICH_TRANSACTIONS_SQL = VALID_ROWS_SQL + f"""
SELECT trans_num, merchant_category, amount, state, is_fraud,
    CASE WHEN amount < 10 THEN 'Under $10' WHEN amount < 50 THEN '$10-$50'
         WHEN amount < 100 THEN '$50-$100' WHEN amount < 500 THEN '$100-$500'
         ELSE 'Over $500' END AS amount_range,
    CAST(CASE WHEN amount < 10 THEN 1 WHEN amount < 50 THEN 2 WHEN amount < 100 THEN 3
              WHEN amount < 500 THEN 4 ELSE 5 END AS INTEGER) AS band_order,
    CAST({sql_hour('transaction_time')} AS INTEGER) AS hour,
    CASE WHEN is_fraud = 1 THEN 'Fraudulent' ELSE 'Legitimate' END AS label
FROM valid"""


def sample_transactions(spark: SparkSession, tables_dir: str,
                        fraction: float | None = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample of the cleaned transactions without replacement."""
    cleaned = C.clean_transactions(read_feed(spark, tables_dir))
    return C.sample_transactions(cleaned, fraction, seed)


def sample_transactions_keyed(spark: SparkSession, tables_dir: str,
                              fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable sample of the cleaned transactions chosen by a hash of the id."""
    cleaned = C.clean_transactions(read_feed(spark, tables_dir))
    return C.sample_keyed(cleaned, fraction, seed)


SAMPLE_TRANSACTIONS_KEYED_SQL = VALID_ROWS_SQL + f"""
SELECT {_CANONICAL_ONLY} FROM valid
WHERE ('0x' || substr(md5('{SAMPLE_SEED}:' || trans_num), 1, 8))::UBIGINT
      < CAST(floor({SAMPLE_FRACTION} * 4294967296) AS UBIGINT)"""


def backfill_holder_fields(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Fill missing holder fields of valid rows from the card holder's profile and write them.

    Only rows with a missing field need the profile, so only they are joined to it; complete
    rows pass straight through. The join therefore shuffles the few incomplete rows instead
    of the feed, at the price of reading the feed's columns twice, and adaptive execution
    splits the partition of a hot card if one remains.
    """
    txns = valid_transactions(spark, tables_dir)
    fields = [("gender", "gender", "gender"), ("job", "job", "job"),
              ("city_population", "city_population", "city_pop"),
              ("latitude", "latitude", "lat"), ("longitude", "longitude", "long")]
    missing = F.lit(False)
    for _, feed_col, _ in fields:
        missing = missing | F.col(feed_col).isNull()
    complete = txns.where(~missing).select(
        "trans_num", "gender", "job", F.col("city_population").cast("bigint"), "latitude",
        "longitude", F.lit(0).alias("filled_fields"))
    profile = read_cardholders(spark, tables_dir).select(
        "cc_num", *[F.col(src).alias(f"p_{name}") for name, _, src in fields])
    incomplete = txns.where(missing).join(profile, "cc_num", "left")
    filled = sum((F.when(F.col(feed_col).isNull() & F.col(f"p_{name}").isNotNull(), 1)
                  .otherwise(0) for name, feed_col, _ in fields), F.lit(0))
    backfilled = incomplete.select(
        "trans_num",
        F.coalesce("gender", "p_gender").alias("gender"),
        F.coalesce("job", "p_job").alias("job"),
        F.coalesce(F.col("city_population").cast("bigint"), "p_city_population")
        .alias("city_population"),
        F.coalesce("latitude", "p_latitude").alias("latitude"),
        F.coalesce("longitude", "p_longitude").alias("longitude"),
        filled.cast("int").alias("filled_fields"))
    out = complete.unionByName(backfilled)
    return write_table(out, f"{_out(spark, output_dir, 'backfill')}/transactions")


BACKFILL_HOLDER_FIELDS_SQL = VALID_ROWS_SQL + """
SELECT v.trans_num, coalesce(v.gender, h.gender) AS gender, coalesce(v.job, h.job) AS job,
  coalesce(CAST(v.city_population AS BIGINT), h.city_pop) AS city_population,
  coalesce(v.latitude, h.lat) AS latitude, coalesce(v.longitude, h.long) AS longitude,
  CAST((CASE WHEN v.gender IS NULL AND h.gender IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN v.job IS NULL AND h.job IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN v.city_population IS NULL AND h.city_pop IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN v.latitude IS NULL AND h.lat IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN v.longitude IS NULL AND h.long IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER)
    AS filled_fields
FROM valid AS v LEFT JOIN cardholders AS h ON v.cc_num = h.cc_num"""


def partitioned_transaction_archive(spark: SparkSession, tables_dir: str,
                                    output_dir: str | None = None) -> DataFrame:
    """Write curated transactions partitioned by UTC transaction date; return rows per date.

    A rerun replaces the dates it writes. Where a correction has moved a payment to another
    date, its old date is rewritten without it, so no id is ever archived twice. Rows are
    gathered by date for few files per partition, and very large dates are split.
    """
    archive = f"{_out(spark, output_dir, 'archive')}/transactions"
    curated = current_transactions(spark, tables_dir) \
        .withColumn("txn_date", derive.utc_date("unix_time"))
    current = write_table(curated, f"{run_dir(spark, 'archive-rows')}/current")
    rows = current
    try:
        old = spark.read.schema(current.schema).parquet(archive)
    except AnalysisException:  # nothing archived yet
        old = None
    if old is not None:
        dates = current.select("trans_num", F.col("txn_date").alias("new_date"))
        left = write_table(old.join(dates, "trans_num").where("txn_date <> new_date").select("txn_date").distinct(),
                           f"{run_dir(spark, 'archive-rows')}/left")
        staying = (old.join(F.broadcast(left), "txn_date", "left_semi")
                   .join(current.select("trans_num"), "trans_num", "left_anti"))
        rows = write_table(current.unionByName(staying), f"{run_dir(spark, 'archive-rows')}/merged")
        for day in left.join(rows.select("txn_date").distinct(), "txn_date", "left_anti").collect():
            rows.drop("txn_date").where("false").write.mode("overwrite").parquet(f"{archive}/txn_date={day.txn_date}")
    (rows.hint("rebalance", "txn_date").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("txn_date").parquet(archive))
    return (rows.groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
            .orderBy("txn_date"))


PARTITIONED_TRANSACTION_ARCHIVE_SQL = CURATED_ROWS_SQL + """
SELECT CAST(to_timestamp(unix_time) AT TIME ZONE 'UTC' AS DATE) AS txn_date,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_rows
FROM curated GROUP BY 1 ORDER BY 1"""


def timestamp_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per shape of the transaction-time text."""
    return Q.timestamp_format_audit(read_feed(spark, tables_dir))


TIMESTAMP_FORMAT_AUDIT_SQL = f"""
WITH c AS (
  SELECT trans_date_trans_time AS t,
    CASE WHEN trans_date_trans_time IS NULL THEN 'null'
      WHEN regexp_full_match(trans_date_trans_time, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
           AND {sql_hour('trans_date_trans_time')} IS NOT NULL THEN 'day_first'
      WHEN regexp_full_match(trans_date_trans_time,
                             '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
           AND {sql_hour('trans_date_trans_time')} IS NOT NULL THEN 'iso'
      WHEN regexp_full_match(trans_date_trans_time,
                             '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
           AND try_strptime(trans_date_trans_time, '%d/%m/%Y %H:%M') IS NOT NULL THEN 'unpadded'
      ELSE 'invalid' END AS format_class
  FROM card_txns)
SELECT format_class, CAST(count(*) AS BIGINT) AS row_count, min(t) AS example
FROM c GROUP BY format_class"""


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant categories that differ only in case or surrounding white space."""
    return Q.category_spelling_variants(read_feed(spark, tables_dir))


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized_category,
         category, count(*) AS n
  FROM card_txns WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT normalized_category, list_sort(list(category)) AS variants,
       CAST(sum(n) AS BIGINT) AS row_count
FROM s GROUP BY normalized_category HAVING count(*) > 1"""


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether their copies disagree."""
    return Q.duplicate_transaction_report(read_feed(spark, tables_dir))


_CONTENT_COLUMNS = """trans_date_trans_time, unix_time, cc_num, merchant_id, merchant, category,
  amt, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob, merch_lat,
  merch_long, is_fraud"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""
WITH g AS (
  SELECT trans_num, count(*) AS copies, count(DISTINCT ingest_ts) AS versions,
         min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
  FROM card_txns GROUP BY trans_num HAVING count(*) > 1),
c AS (
  SELECT trans_num, count(*) AS contents
  FROM (SELECT DISTINCT trans_num, {_CONTENT_COLUMNS} FROM card_txns) AS d GROUP BY trans_num)
SELECT g.trans_num, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
       contents > 1 AS conflicting, first_ingest_ts, last_ingest_ts
FROM g JOIN c ON g.trans_num = c.trans_num"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late feed records land after the transaction, by lateness bucket."""
    return Q.late_arrival_profile(read_feed(spark, tables_dir))


LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT epoch_us(ingest_ts) - unix_time * 1000000 AS us FROM card_txns),
b AS (
  SELECT CASE WHEN us < 0 THEN 'before_event' WHEN us < 3600000000 THEN 'under_1h'
              WHEN us < 86400000000 THEN '1h_1d' WHEN us < 864000000000 THEN '1d_10d'
              ELSE 'over_10d' END AS bucket FROM l)
SELECT bucket, CAST(count(*) AS BIGINT) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket"""


def demographic_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose feed rows carry a home city or state other than the current profile's."""
    return Q.demographic_mismatch(read_feed(spark, tables_dir),
                                  read_cardholders(spark, tables_dir))


DEMOGRAPHIC_MISMATCH_SQL = """
SELECT t.cc_num, CAST(count(*) AS BIGINT) AS feed_rows,
  CAST(count(*) FILTER (WHERE (t.city IS NOT NULL AND t.city <> h.city)
                           OR (t.state IS NOT NULL AND t.state <> h.state)) AS BIGINT)
    AS mismatched_rows,
  max(h.state) AS profile_state
FROM card_txns AS t JOIN cardholders AS h ON t.cc_num = h.cc_num
GROUP BY t.cc_num HAVING mismatched_rows > 0"""


def merchant_category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered merchants whose feed rows report another category."""
    return Q.merchant_category_mismatch(read_feed(spark, tables_dir),
                                        read_merchants(spark, tables_dir))


MERCHANT_CATEGORY_MISMATCH_SQL = """
SELECT t.merchant_id, m.category AS registered_category, CAST(count(*) AS BIGINT) AS feed_rows,
  CAST(count(*) FILTER (WHERE lower(regexp_replace(t.category, '^\\s+|\\s+$', '', 'g'))
                              <> m.category) AS BIGINT) AS mismatched_rows
FROM card_txns AS t JOIN merchants AS m ON t.merchant_id = m.merchant_id
WHERE t.category IS NOT NULL
GROUP BY t.merchant_id, m.category HAVING mismatched_rows > 0"""


def read_transaction_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Cleaned transactions from headered CSV landing files of the feed.

    Columns bind by header name and every field is read as text; an empty field counts as
    NULL, quoted or not. The result has exactly the rows and columns of the cleaned Parquet
    feed over the same records.
    """
    raw = read_feed_csv(spark, csv_path)
    as_null = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns]
    return C.clean_transactions(raw.select(*as_null))
