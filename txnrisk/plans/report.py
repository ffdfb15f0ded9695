"""The whole fraud analysis job: read the raw feed, clean it, compute every profile, write
the report tables and return the key findings.

The job makes two passes over the feed. The first is one grouping-sets aggregate that
yields the category, state, hour and (amount band, label) profiles together, plus the
totals of the summary; it is written as the ``profile_cube`` table, and every rate table,
ranking and finding is derived from that small table read back. The second pass computes
the amount statistics per label, whose quantile sketches would otherwise be built for every
grouping set. Written tables are read back, so what the job returns is what it stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.functions.parse import TIME_FORMATS, hour_of_day
from txnrisk.operators import profiles as P
from txnrisk.operators import ranking as R
from txnrisk.operators.clean import clean_transactions
from txnrisk.plans.common import VALID_ROWS_SQL, sql_hour
from txnrisk.sources.storage import run_dir, write_table
from txnrisk.sources.tables import read_feed, read_transactions

# grouping_id of each grouping set over (merchant_category, state, hour, amount_range,
# band_order, is_fraud); a 0 bit marks a grouped column, the first column is the high bit.
_SETS = {
    "category": ([["merchant_category"]], 0b011111),
    "state": ([["state"]], 0b101111),
    "hour": ([["hour"]], 0b110111),
    "band_label": ([["amount_range", "band_order", "is_fraud"]], 0b111000),
}
_GROUP_COLUMNS = ("merchant_category", "state", "hour", "amount_range", "band_order", "is_fraud")


@dataclass(frozen=True)
class ReportOptions:
    """What a caller can set for a whole report; every step that needs an option gets it from here."""

    time_formats: Sequence[str] = TIME_FORMATS
    band_edges: Sequence[float] = derive.AMOUNT_BAND_EDGES
    high_risk_above: float = derive.RISK_HIGH_ABOVE
    medium_risk_above: float = derive.RISK_MEDIUM_ABOVE
    table_format: str = "parquet"


def profile_cube(txns: DataFrame, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Every rate profile of the report from one scan: one row per group of each set, with
    ``level`` naming the set and the raw sums the report tables are derived from."""
    dims = txns.select(
        "merchant_category", "state", hour_of_day("transaction_time", options.time_formats).alias("hour"),
        derive.amount_band("amount", options.band_edges).alias("amount_range"),
        derive.amount_band_order("amount", options.band_edges).alias("band_order"),
        "is_fraud", "amount", "city_population")
    sets = [s for grouping, _ in _SETS.values() for s in grouping]
    cube = dims.groupingSets(sets, *_GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_fraud").cast("bigint").alias("label_sum"),
        F.count_if(F.col("is_fraud") == 1).alias("label_one_rows"),
        F.sum("amount").alias("amount_sum"),
        F.sum("city_population").cast("bigint").alias("population_sum"),
        F.count("city_population").alias("population_rows"),
        F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    for name, (_, gid) in _SETS.items():
        level = F.when(F.col("_gid") == gid, name).otherwise(level)
    return cube.withColumn("level", level).drop("_gid")


def _level(cube: DataFrame, name: str) -> DataFrame:
    return cube.where(F.col("level") == name)


def _rates() -> list:
    return P.rate_from_sums("rows", "label_sum")


def report_tables(cube: DataFrame, amount_stats: DataFrame,
                  options: ReportOptions = ReportOptions()) -> dict[str, DataFrame]:
    """The report's tables derived from the profile cube and the amount statistics."""
    category = _level(cube, "category")
    by_category = (category.where(F.col("rows") >= P.CATEGORY_MIN_COUNT)
                   .select("merchant_category", *_rates(),
                           (F.col("amount_sum") / F.col("rows")).alias("avg_amount")))
    state = _level(cube, "state")
    by_state = (state.where(F.col("rows") >= P.STATE_MIN_COUNT)
                .select("state", *_rates(),
                        (F.col("population_sum") / F.col("population_rows"))
                        .alias("avg_city_population")))
    hour = _level(cube, "hour").where(F.col("hour").isNotNull())
    by_hour = hour.select("hour", *_rates())
    bands = _level(cube, "band_label").select(
        "amount_range", "band_order", "is_fraud",
        F.col("rows").alias("transaction_count"))
    totals = category.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("t"),
                          F.coalesce(F.sum("label_one_rows"), F.lit(0)).alias("f"))
    summary = totals.select(
        F.col("t").cast("bigint").alias("total_transactions"),
        F.col("f").cast("bigint").alias("fraud_transactions"),
        F.coalesce(F.try_divide(F.col("f"), F.col("t")) * 100, F.lit(0.0))
        .alias("fraud_rate_percent"))
    return {
        "summary": summary,
        "by_category": by_category,
        "amount_stats": amount_stats,
        "amount_bands": bands,
        "by_state": by_state,
        "by_hour": by_hour,
        "top_categories": R.top_categories(by_category, high=options.high_risk_above, medium=options.medium_risk_above),
        "top_states": R.top_states(by_state),
        "hourly_series": R.hourly_series(by_hour),
    }


def key_findings(by_category: DataFrame, by_state: DataFrame, by_hour: DataFrame,
                 total_records: int) -> DataFrame:
    """The highest-risk category and state and the peak fraud hour, each with its rate and the
    number of valid rows; a finding that does not exist is omitted."""
    category = R.highest_risk(by_category, "merchant_category").select(
        F.lit("highest_risk_category").alias("finding"),
        F.col("merchant_category").alias("key"), "fraud_rate_percent")
    state = R.highest_risk(by_state, "state").select(
        F.lit("highest_risk_state").alias("finding"), F.col("state").alias("key"),
        "fraud_rate_percent")
    hour = R.peak_fraud_hour(by_hour).select(
        F.lit("peak_fraud_hour").alias("finding"), F.col("hour").cast("string").alias("key"),
        "fraud_rate_percent")
    return (category.unionByName(state).unionByName(hour)
            .withColumn("total_records", F.lit(total_records).cast("bigint")))


def write_report(report: dict[str, DataFrame], path: str, format: str = "parquet",
                 concurrent_writes: int = 4) -> dict[str, DataFrame]:
    """Write each report table to ``path/<name>`` and return the tables read back.

    The tables are independent, so up to ``concurrent_writes`` of them are written at once:
    Spark runs jobs submitted from several threads side by side, and small tables no longer
    wait for one another's scheduling.
    """
    # Text formats would otherwise lose column names, types and outer white space.
    kept = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

    def save(name: str) -> DataFrame:
        df = report[name]
        df.write.mode("errorifexists").format(format).options(**kept).save(f"{path}/{name}")
        return df.sparkSession.read.format(format).options(**kept).schema(df.schema).load(f"{path}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        written = dict(zip(report, pool.map(save, report)))
    return written


def fraud_report(txns: DataFrame, out_dir: str, options: ReportOptions = ReportOptions()) -> dict[str, DataFrame]:
    """Compute and write every report table under ``out_dir``; returns them read back."""
    cube = write_table(profile_cube(txns, options), f"{out_dir}/profile_cube")
    stats = P.amount_stats(txns)
    written = write_report(report_tables(cube, stats, options), out_dir, options.table_format)
    total_records = written["summary"].first()["total_transactions"]
    findings = {"key_findings": key_findings(written["by_category"], written["by_state"], written["by_hour"], total_records),
                "full_report": full_report(written)}
    return written | write_report(findings, out_dir, options.table_format)


def full_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The report's tables in one: a row per ``section`` and ``item``, null where a section has no such figure."""
    count = F.col("transaction_count")
    frauds = F.sum(count * F.col("is_fraud"))
    bands = tables["amount_bands"].groupBy("amount_range").agg(
        F.sum(count).alias("total_transactions"), (frauds / F.sum(count) * 100).alias("fraud_rate_percent"))
    sections = {
        "total": (tables["summary"], F.lit("all")), "category": (tables["top_categories"], F.col("merchant_category")),
        "state": (tables["top_states"], F.col("state")), "hour": (R.supported_hours(tables["by_hour"]), F.col("hour").cast("string")),
        "band": (bands, F.col("amount_range")),
        "amount": (tables["amount_stats"].withColumnRenamed("transaction_count", "total_transactions"), derive.label_name("is_fraud"))}
    columns = {"rank": "int", "total_transactions": "long", "fraud_rate_percent": "double", "risk_level": "string",
               "avg_amount": "double", "median_amount": "double"}
    parts = [table.select(F.lit(section).alias("section"), item.alias("item"), *[
        (F.col(name) if name in table.columns else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()])
             for section, (table, item) in sections.items()]
    return reduce(DataFrame.unionByName, parts)


def fraud_report_from_csv(spark: SparkSession, csv_path: str, output_dir: str | None = None,
                          options: ReportOptions = ReportOptions()) -> DataFrame:
    """Run the whole report over headered CSV files of the feed; returns all its sections in one table.

    The files are read as text, each by its own header, and cleaned once into a stored table.
    An empty field is null.
    """
    out = output_dir or run_dir(spark, "fraud_report_from_csv")
    txns = write_table(clean_transactions(read_transactions(spark, csv_path, "csv")), f"{out}/transactions")
    return fraud_report(txns, out, options)["full_report"]


def fraud_analysis_report(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Run the whole report over the feed of a tables folder; returns the key findings."""
    out = output_dir or run_dir(spark, "fraud_analysis_report")
    txns = clean_transactions(read_feed(spark, tables_dir))
    return fraud_report(txns, out)["key_findings"]


FRAUD_ANALYSIS_REPORT_SQL = VALID_ROWS_SQL + f""",
h AS (SELECT *, CAST({sql_hour('transaction_time')} AS INTEGER) AS hour FROM valid),
c AS (SELECT 'highest_risk_category' AS finding, merchant_category AS key,
             sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
      FROM valid GROUP BY merchant_category HAVING count(*) >= 10
      ORDER BY fraud_rate_percent DESC, key LIMIT 1),
s AS (SELECT 'highest_risk_state' AS finding, state AS key,
             sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
      FROM valid GROUP BY state HAVING count(*) >= 20
      ORDER BY fraud_rate_percent DESC, key LIMIT 1),
p AS (SELECT 'peak_fraud_hour' AS finding, CAST(hour AS VARCHAR) AS key,
             sum(is_fraud) / count(*) * 100 AS fraud_rate_percent, hour
      FROM h WHERE hour IS NOT NULL GROUP BY hour
      HAVING count(*) >= 10 AND sum(is_fraud) > 0
      ORDER BY fraud_rate_percent DESC, hour LIMIT 1)
SELECT f.*, (SELECT CAST(count(*) AS BIGINT) FROM valid) AS total_records
FROM (SELECT * FROM c UNION ALL SELECT * FROM s UNION ALL SELECT finding, key, fraud_rate_percent
      FROM p) AS f"""
