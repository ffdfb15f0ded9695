"""Jobs that write tables: reruns replace rather than append, and written rows read back."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from txnrisk.plans import feed, labels


def test_archive_rerun_leaves_the_same_rows(spark, data_dir):
    tables = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="txnrisk-archive-")
    first = {tuple(r) for r in feed.partitioned_transaction_archive(spark, tables, out).collect()}
    second = {tuple(r) for r in feed.partitioned_transaction_archive(spark, tables, out).collect()}
    assert first == second
    archived = spark.read.parquet(f"{out}/transactions")
    assert archived.count() == archived.select("trans_num").distinct().count()


def test_merge_keeps_orphan_reports_aside(spark, data_dir):
    tables = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="txnrisk-merge-")
    merged = labels.merge_fraud_reports(spark, tables, out)
    orphans = spark.read.parquet(f"{out}/orphan_reports")
    assert orphans.count() == labels.orphan_fraud_reports(spark, tables).count()
    assert merged.count() == merged.select("trans_num").distinct().count()
    assert merged.where(F.col("label_source") == "report").where(
        F.col("report_id").isNull()).count() == 0


def test_quarantine_and_valid_rows_partition_the_feed(spark, data_dir):
    tables = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="txnrisk-q-")
    quarantined = feed.quarantine_invalid_transactions(spark, tables, out).count()
    valid = feed.load_clean_transactions(spark, tables, out).count()
    assert quarantined + valid == spark.read.parquet(f"{tables}/card_txns.parquet").count()
