"""Approximate and sampled results checked against brute force within their stated error."""

from __future__ import annotations

import math

import pytest

from txnrisk.plans import activity, feed, profiles
from txnrisk.plans.common import valid_transactions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _groups(spark, tables_dir, key):
    columns = dict.fromkeys([key, "amount", "cc_num", "is_fraud", "merchant_id"])
    pdf = valid_transactions(spark, tables_dir).select(*columns).toPandas()
    return pdf.groupby(key)


def _rank_ok(values, returned, q, slack):
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return ranks and min(abs(r - target) for r in ranks) <= slack(n)


def test_approximate_median(spark, tables):
    groups = _groups(spark, tables, "is_fraud")
    for row in profiles.amount_stats(spark, tables).collect():
        values = list(groups.get_group(row.is_fraud)["amount"])
        assert row.transaction_count == len(values)
        assert _rank_ok(values, row.median_amount, 0.5, lambda n: n / 10000 + 1)


def test_approximate_percentiles(spark, tables):
    groups = _groups(spark, tables, "merchant_category")
    result = activity.approx_amount_percentiles_by_category(spark, tables).collect()
    assert {r.merchant_category for r in result} == {
        k for k, g in groups if len(g) >= 10}
    for row in result:
        values = list(groups.get_group(row.merchant_category)["amount"])
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, got, q, lambda n: n / 100 + 1)


@pytest.mark.parametrize("job,key", [
    (activity.approx_distinct_cards_by_merchant, "merchant_id"),
    (activity.approx_distinct_cards_by_state, "state")])
def test_approximate_distinct_cards(spark, tables, job, key):
    exact = _groups(spark, tables, key)["cc_num"].nunique().to_dict()
    rows = job(spark, tables).collect()
    assert {getattr(r, key) for r in rows} == set(exact)
    errors = [abs(r.distinct_cards - exact[getattr(r, key)]) / exact[getattr(r, key)]
              for r in rows]
    assert max(errors) <= 0.30
    assert sum(e <= 0.15 for e in errors) >= 0.99 * len(errors)


def test_top_fraud_merchants(spark, tables):
    frauds = _groups(spark, tables, "merchant_id")["is_fraud"].sum().to_dict()
    total = sum(frauds.values())
    slack = total / 1000
    rows = profiles.approx_top_fraud_merchants(spark, tables).collect()
    assert len(rows) <= 20
    for r in rows:
        assert abs(r.est_frauds - frauds[r.merchant_id]) <= slack
        assert frauds[r.merchant_id] > 0
    ranked = sorted(frauds.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    present = {r.merchant_id for r in rows}
    assert all(m in present for m, c in frauds.items() if c > twentieth + 2 * slack)


def test_bernoulli_sample(spark, tables):
    valid = valid_transactions(spark, tables)
    n = valid.count()
    sample = feed.sample_transactions(spark, tables, fraction=0.1)
    size = sample.count()
    assert abs(size - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    cleaned = feed.load_clean_transactions(spark, tables)
    assert sample.exceptAll(cleaned).count() == 0
