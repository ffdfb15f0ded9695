"""The whole report writes tables equal to the separate operators over the same feed."""

from __future__ import annotations

import tempfile

import pytest

from helpers import as_bag
from txnrisk.operators import clean as C
from txnrisk.operators import profiles as P
from txnrisk.operators import ranking as R
from txnrisk.plans.report import ReportOptions, fraud_report, fraud_report_from_csv
from txnrisk.sources.tables import read_feed, read_transactions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def written(request, spark, data_dir):
    txns = C.clean_transactions(read_feed(spark, f"{data_dir}/{request.param}"))
    out = tempfile.mkdtemp(prefix="txnrisk-report-")
    return txns, fraud_report(txns, out)


def test_rate_tables_equal_operators(written):
    txns, tables = written
    pairs = {
        "summary": P.dataset_summary(txns),
        "by_category": P.fraud_by_category(txns),
        "by_state": P.fraud_by_state(txns),
        "by_hour": P.fraud_by_hour(txns),
        "amount_bands": P.amount_band_counts(txns),
        "top_categories": R.top_categories(P.fraud_by_category(txns)),
        "top_states": R.top_states(P.fraud_by_state(txns)),
        "hourly_series": R.hourly_series(P.fraud_by_hour(txns)),
    }
    for name, expected in pairs.items():
        got = tables[name]
        assert got.columns == expected.columns, name
        assert as_bag(got.collect()) == as_bag(expected.collect()), name


def test_amount_statistics_and_findings(written):
    txns, tables = written
    stats = {r.is_fraud: r for r in tables["amount_stats"].collect()}
    for row in P.amount_stats(txns, exact=True).collect():
        got = stats[row.is_fraud]
        assert got.transaction_count == row.transaction_count
        assert got.avg_amount == pytest.approx(row.avg_amount)
        assert got.min_amount == row.min_amount and got.max_amount == row.max_amount
    findings = {r.finding: r for r in tables["key_findings"].collect()}
    best = R.highest_risk(P.fraud_by_category(txns), "merchant_category").first()
    assert findings["highest_risk_category"].key == best.merchant_category
    peak = R.peak_fraud_hour(P.fraud_by_hour(txns)).first()
    assert findings["peak_fraud_hour"].key == str(peak.hour)
    total = txns.count()
    assert {r.total_records for r in findings.values()} == {total}


# Made-up landing files in two column orders, with times that the feed itself doesn't use.
_LANDING = {
    "a.csv": ["is_fraud,amt,trans_num,category,state,first,last,gender,city,lat,long,city_pop,job,trans_date_trans_time",
              *[f"{n % 2},{n + 5}.5,a{n},grocery,CA,A,B,F,T,1,2,3,,2025/1/{n + 1} 9" for n in range(12)]],
    "b.csv": ["trans_date_trans_time,note,trans_num,amt,category,state,first,last,gender,city,lat,long,city_pop,job,is_fraud",
              *[f"2025/12/{n + 1} 22,x,b{n},60, travel ,NY,A,B,F,T,x,2,3,,0.0" for n in range(10)], "2025/1/1 3,x,b10,n/a,travel,NY,A,B,F,T,1,2,3,,1"]}


@pytest.mark.parametrize("table_format", ["csv", "orc"])
def test_options_reach_every_step(spark, tmp_path, table_format):
    for name, lines in _LANDING.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    options = ReportOptions(("yyyy/M/d H",), (20, 50), 60.0, 40.0, table_format)
    found = fraud_report_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), options)
    rows = {(row.section, row.item): row for row in found.collect()}
    assert rows["total", "all"].total_transactions == 22
    assert (rows["category", "grocery"].risk_level, rows["category", " travel "].risk_level) == ("MEDIUM", "LOW")
    assert {item: row.total_transactions for (section, item), row in rows.items() if section == "band"} == {"Under $20": 12, "Over $50": 10}
    assert {item: row.total_transactions for (section, item), row in rows.items() if section == "hour"} == {"9": 12, "22": 10}
    assert rows["amount", "Fraudulent"].median_amount == 10.5 and rows["amount", "Legitimate"].total_transactions == 16
    assert spark.read.format(table_format).load(str(tmp_path / "out" / "top_categories")).count() == (3 if table_format == "csv" else 2)


def test_inferred_types_follow_each_header(spark, tmp_path):
    for name, lines in _LANDING.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    text, typed = (C.clean_transactions(read_transactions(spark, str(tmp_path), "csv", infer_schema=infer)) for infer in (False, True))
    assert as_bag(text.collect()) == as_bag(typed.collect())
