"""Published figures stay as they were, whatever arrives later."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from txnrisk.operators.curate import apply_reports, curated_transactions
from txnrisk.operators.nightly import read_nightly
from txnrisk.operators.revisions import restated_daily_fraud
from txnrisk.operators.rollups import fraud_rates_all_dimensions
from txnrisk.plans import revisions
from txnrisk.sources.tables import read_feed, read_reports


def test_late_records_and_reports_change_no_published_day(spark, data_dir):
    feed, reports = (read(spark, f"{data_dir}/sf0.001") for read in (read_feed, read_reports))
    late = F.lit(datetime.datetime(2027, 1, 1, tzinfo=datetime.timezone.utc))
    flipped = feed.limit(200).withColumns({"ingest_ts": late, "is_fraud": F.lit("1"), "amt": F.lit("5")})
    filed = feed.limit(400).select(F.lit(10**15).alias("report_id"), "trans_num", late.alias("reported_ts"), F.lit(1).cast("long").alias("label"))
    before = {row.day: row for row in restated_daily_fraud(feed, reports).collect()}
    after = {row.day: row for row in restated_daily_fraud(feed.unionByName(flipped), reports.unionByName(filed, allowMissingColumns=True)).collect()}
    published = [{day: (row.published_transactions, row.published_frauds) for day, row in rows.items() if row.published_transactions}
                 for rows in (before, after)]
    assert published[0] == published[1]
    assert sum(row.current_frauds for row in after.values()) >= sum(row.current_frauds for row in before.values()) + 150


def test_nights_taken_in_one_by_one_or_at_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    at_once = revisions.nightly_report_refresh(spark, tables, str(tmp_path / "once")).collect()
    store = str(tmp_path / "often")
    for until in ((2025, 3, 1), (2025, 3, 2), (2025, 3, 2), (2025, 9, 30)):
        revisions.nightly_report_refresh(spark, tables, store, datetime.date(*until))
    # A run that broke off before it was listed; nothing of it may be read.
    spark.range(5).write.parquet(f"{store}/2025-10-01-broken/changes")
    in_steps = revisions.nightly_report_refresh(spark, tables, store).collect()
    assert sorted(in_steps) == sorted(at_once) and len({(row.day, row.dimension, row.key) for row in in_steps}) == len(in_steps)


def test_each_nights_report_equals_a_run_over_what_was_known(spark, data_dir, tmp_path):
    tables, store = f"{data_dir}/sf0.001", str(tmp_path)
    revisions.nightly_report_refresh(spark, tables, store)
    nights = read_nightly(spark, store, "report")
    feed, reports = (read(spark, tables) for read in (read_feed, read_reports))
    for day in (datetime.date(2025, 2, 3), datetime.date(2025, 8, 9), nights.agg(F.max("day")).first()[0]):
        end = F.lit(datetime.datetime.combine(day, datetime.time(tzinfo=datetime.timezone.utc)) + datetime.timedelta(days=1))
        known = apply_reports(curated_transactions(feed.where(F.col("ingest_ts") < end)), reports.where(F.col("reported_ts") < end))
        assert sorted(nights.where(F.col("day") == F.lit(day)).drop("day").collect()) == sorted(fraud_rates_all_dimensions(known).collect())
