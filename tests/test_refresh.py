"""Repeated runs and unusual deliveries: refreshes, corrections, empty results, mixed CSV headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk import __main__ as cli
from txnrisk.plans import feed as feed_jobs
from txnrisk.sources.tables import FEED_SCHEMA, read_feed_csv
from txnrisk.streaming import jobs
from txnrisk.streaming.source import read_feed_stream


def made_up_feed(spark, rows):
    """Feed rows made up for the test: (id, unix_time, amount, ingest second)."""
    frame = spark.createDataFrame(rows, "trans_num string, unix_time long, amt string, landed long")
    values = {"category": F.lit("travel"), "state": F.lit("NY"), "is_fraud": F.lit("0"), "cc_num": F.lit(1),
              "ingest_ts": F.timestamp_seconds("landed")}
    return frame.select(*[
        (F.col(f.name) if f.name in frame.columns else values.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in FEED_SCHEMA])


def test_csv_columns_bind_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("trans_num,amt,state\nx1,1.5,NY\nx2,2.5,CA\n")
    (tmp_path / "b.csv").write_text("state,trans_num,amt\nTX,x3,3.5\n")
    (tmp_path / "c.csv").write_text("amt,note,trans_num,state\n4.5,\"a, b\",x4,WA\n")
    rows = read_feed_csv(spark, str(tmp_path)).select("trans_num", "amt", "state").collect()
    assert sorted(map(tuple, rows)) == [("x1", "1.5", "NY"), ("x2", "2.5", "CA"), ("x3", "3.5", "TX"), ("x4", "4.5", "WA")]


def test_ingest_refreshes_equal_one_full_run(spark, tmp_path):
    landing, log, curated = (str(tmp_path / name) for name in ("landing", "log", "curated"))
    deliveries = [[("a", 10, "1.0", 1), ("b", 20, "2.0", 1)], [("a", 10, "5.0", 2), ("c", 30, "3.0", 2)],
                  [("b", 20, "bad", 3)]]
    for delivery in deliveries:
        made_up_feed(spark, delivery).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_incremental_ingest(read_feed_stream(spark, landing), log, str(tmp_path / "cp")).awaitTermination()
        table = jobs.write_curated(spark, log, curated)
    assert {(r.trans_num, r.amount) for r in table.collect()} == {("a", 5.0), ("c", 3.0)}
    assert {tuple(r) for r in jobs.write_curated(spark, log, curated).collect()} == {tuple(r) for r in table.collect()}


def test_archive_moves_a_corrected_payment(spark, tmp_path):
    day, archive = 86_400, str(tmp_path / "out")
    for name, rows in (("one", [("a", 0, "1", 1), ("b", 0, "2", 1), ("c", day, "3", 1)]),
                       ("two", [("a", day, "1", 2), ("c", 2 * day, "3", 2)])):
        made_up_feed(spark, rows).write.parquet(str(tmp_path / name / "card_txns.parquet"))
        result = feed_jobs.partitioned_transaction_archive(spark, str(tmp_path / name), archive)
    assert [r.row_count for r in result.collect()] == [1, 1, 1]
    stored = spark.read.parquet(f"{archive}/transactions")
    assert sorted(r.trans_num for r in stored.collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("start", [jobs.start_fraud_by_hour, jobs.start_category_rates])
def test_profiles_without_valid_rows_are_empty(spark, tmp_path, start):
    made_up_feed(spark, [("a", 0, "bad", 1)]).write.parquet(str(tmp_path / "in"))
    start(read_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
    assert jobs.read_current(spark, str(tmp_path / "out")).collect() == []


def test_command_line_prints_every_row(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "jobs", lambda: {"numbers": lambda spark, tables_dir: spark.range(1500)})
    cli.main(["numbers", "anywhere"])
    assert len(capsys.readouterr().out.splitlines()) == 1501
