"""Row- and group-level boundaries of cleaning, bands, tiers, minimum counts and findings,
on small feeds built here. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import clean as C
from txnrisk.operators import profiles as P
from txnrisk.operators import ranking as R
from txnrisk.plans.report import key_findings
from txnrisk.sources.tables import FEED_SCHEMA

FIELDS = [f.name for f in FEED_SCHEMA.fields]


def feed(spark, rows):
    """A feed from dicts of the fields a test cares about; other fields are NULL or filled."""
    defaults = {"trans_num": None, "unix_time": 1_735_689_600, "cc_num": 1, "merchant_id": 1,
                "category": "a", "amt": "20", "state": "CA", "is_fraud": "0",
                "trans_date_trans_time": "31/01/2020 10:00", "city_pop": 100}
    data = []
    for i, row in enumerate(rows):
        merged = {**defaults, "trans_num": f"t{i}", **row}
        data.append(tuple(merged.get(f) for f in FIELDS))
    return spark.createDataFrame(data, FEED_SCHEMA)


BOUNDARY_ROWS = [
    {"trans_date_trans_time": "31/01/2020 00:00", "amt": "0.01", "is_fraud": "0"},
    {"trans_date_trans_time": "31/01/2020 22:05", "amt": "9.99", "is_fraud": "1"},
    {"trans_date_trans_time": "01/02/2020 22:59", "amt": "10", "is_fraud": "0",
     "city_pop": 400},
    {"trans_date_trans_time": "2020-01-31 23:59:00", "amt": "50", "is_fraud": "0",
     "city_pop": None},
    {"trans_date_trans_time": "31/02/2020 03:05", "category": "b", "amt": "100",
     "state": "NY", "city_pop": 900},
    {"trans_date_trans_time": "1/2/2020 3:05", "category": "b", "amt": "500", "state": "NY",
     "is_fraud": "1.0", "city_pop": 900},
    {"trans_date_trans_time": None, "category": "b", "amt": "9999.99", "state": "NY",
     "is_fraud": "1", "city_pop": 900},
    {"amt": "10000", "is_fraud": "1"},
    {"amt": "0"},
    {"amt": "-5"},
    {"amt": None},
    {"amt": "abc"},
    {"amt": "NaN"},
    {"category": None},
    {"state": None},
    {"is_fraud": None},
    {"is_fraud": ""},
]


@pytest.fixture(scope="module")
def boundary(spark):
    return feed(spark, BOUNDARY_ROWS)


def test_valid_rows_and_reasons_partition_the_feed(boundary):
    valid = C.clean_transactions(boundary)
    assert sorted(r.trans_num for r in valid.collect()) == [f"t{i}" for i in range(7)]
    reasons = dict(C.invalid_reason_counts(boundary).select("reason", "row_count").collect())
    assert reasons == {"valid": 7, "amount_out_of_range": 3, "amount_unreadable": 3,
                       "category_missing": 1, "state_missing": 1, "label_missing": 2}
    assert C.quarantine(boundary).count() + valid.count() == boundary.count()


def test_bands_hours_and_medians(boundary):
    valid = C.clean_transactions(boundary)
    bands = [r.band_order for r in
             P.with_amount_band(valid).orderBy("trans_num").collect()]
    assert bands == [1, 1, 2, 3, 4, 5, 5]
    hours = {r.hour: r.total_transactions for r in P.fraud_by_hour(valid).collect()}
    assert hours == {0: 1, 22: 2, 23: 1}
    stats = {r.is_fraud: r.median_amount
             for r in P.amount_stats(valid, exact=True).collect()}
    assert stats == {0: 10.0, 1: 500.0}
    summary = P.dataset_summary(valid).first()
    assert (summary.total_transactions, summary.fraud_transactions) == (7, 3)


def test_state_population_mean_skips_nulls(boundary):
    valid = C.clean_transactions(boundary)
    means = {r.state: r.avg_city_population for r in P.fraud_by_state(valid, 1).collect()}
    assert means == {"CA": 200.0, "NY": 900.0}
    assert P.fraud_by_category(valid).count() == 0
    assert P.fraud_by_state(valid).count() == 0


# key, rows, frauds, expected tier, category rank (None: below 10 rows), state rank
GROUPS = [("a", 9, 9, "HIGH", None, None), ("b", 10, 1, "HIGH", 1, None),
          ("c", 20, 2, "HIGH", 2, 1), ("d", 99, 1, "HIGH", 3, 2),
          ("e", 100, 1, "MEDIUM", 4, 3), ("f", 249, 1, "MEDIUM", 5, 4),
          ("g", 250, 1, "LOW", 6, 5), ("h", 19, 0, "LOW", 7, None)]


@pytest.fixture(scope="module")
def groups(spark):
    rows = []
    for key, n, frauds, *_ in GROUPS:
        rows += [{"category": key, "state": key, "is_fraud": "1" if i < frauds else "0"}
                 for i in range(n)]
    return C.clean_transactions(feed(spark, rows))


def test_tiers_and_ranks(groups):
    tiers = {r.merchant_category: r.risk_level
             for r in P.category_risk_tiers(groups, min_count=1).collect()}
    assert tiers == {key: tier for key, _, _, tier, _, _ in GROUPS}
    top = R.top_categories(P.fraud_by_category(groups)).collect()
    assert [r.merchant_category for r in top] == ["b", "c", "d", "e", "f", "g", "h"]
    assert [r.rank for r in top] == list(range(1, 8))
    states = R.top_states(P.fraud_by_state(groups)).collect()
    assert [r.state for r in states] == ["c", "d", "e", "f", "g"]


def test_findings_on_degenerate_inputs(spark):
    empty = C.clean_transactions(feed(spark, []))
    summary = P.dataset_summary(empty).first()
    assert tuple(summary) == (0, 0, 0.0)
    comparison = P.amount_comparison(empty).first()
    assert tuple(comparison) == (None, None)
    legit = C.clean_transactions(feed(spark, [{"is_fraud": "0"}] * 20))
    assert R.peak_fraud_hour(P.fraud_by_hour(legit)).count() == 0
    best = R.highest_risk(P.fraud_by_category(legit), "merchant_category").first()
    assert best.fraud_rate_percent == 0.0
    assert P.amount_comparison(legit).first().fraud_avg_amount is None


def test_peak_hour_ties_and_minimum(spark):
    rows = ([{"trans_date_trans_time": "31/01/2020 03:00", "is_fraud": "1" if i == 0 else "0"}
             for i in range(10)]
            + [{"trans_date_trans_time": "31/01/2020 22:00", "is_fraud": "1" if i == 0 else "0"}
               for i in range(10)]
            + [{"trans_date_trans_time": "31/01/2020 23:00", "is_fraud": "1"}
               for _ in range(9)])
    by_hour = P.fraud_by_hour(C.clean_transactions(feed(spark, rows)))
    assert R.peak_fraud_hour(by_hour).first().hour == 3
    flagged = {r.hour: r.is_highlighted for r in R.hourly_series(by_hour).collect()}
    assert flagged == {3: False, 22: True, 23: True}
    assert 23 not in {r.hour for r in R.supported_hours(by_hour).collect()}
    findings = key_findings(P.fraud_by_category(C.clean_transactions(feed(spark, rows))),
                            P.fraud_by_state(C.clean_transactions(feed(spark, rows))),
                            by_hour, 29)
    assert {r.finding: r.key for r in findings.collect()} == {
        "highest_risk_category": "a", "highest_risk_state": "CA", "peak_fraud_hour": "3"}


def test_samples(spark):
    rows = [{} for _ in range(2000)]
    valid = C.clean_transactions(feed(spark, rows))
    assert C.sample_transactions(valid, None).count() == 2000
    assert C.sample_transactions(valid, 0.0).count() == 0
    sampled = C.sample_transactions(valid, 0.1)
    n = sampled.count()
    assert abs(n - 200) <= 4 * (2000 * 0.1 * 0.9) ** 0.5
    assert sampled.join(valid, "trans_num", "left_anti").count() == 0
    keyed = C.sample_keyed(valid, 0.1)
    again = C.sample_keyed(valid.repartition(7), 0.1)
    assert sorted(r.trans_num for r in keyed.collect()) == \
        sorted(r.trans_num for r in again.collect())
    assert C.sample_keyed(valid, 1.0).count() == 2000
    assert keyed.where(F.col("trans_num").isNull()).count() == 0
