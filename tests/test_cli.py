"""The command-line entry point lists the batch jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from txnrisk.__main__ import jobs, main


def test_cli_lists_batch_jobs():
    names = set(jobs())
    assert {"top_categories", "fraud_analysis_report", "dedupe_transactions",
            "amount_kmeans_bands"} <= names
    assert "read_transaction_csv" not in names


def test_cli_writes_the_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="txnrisk-cli-")
    main(["top_categories", f"{data_dir}/sf0.001", "--output", out])
    written = spark.read.parquet(f"{out}/result")
    assert written.columns == ["rank", "merchant_category", "fraud_rate_percent",
                               "total_transactions", "risk_level"]
    assert 0 < written.count() <= 10
