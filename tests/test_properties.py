"""Properties that hold for any feed: results do not depend on partitioning, band counts
add up to the total, and top-k is a prefix of the full order."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import as_bag
from txnrisk.operators import clean as C
from txnrisk.operators import profiles as P
from txnrisk.operators import ranking as R
from txnrisk.sources.tables import read_feed


@pytest.fixture(scope="module")
def txns(spark, data_dir):
    return C.clean_transactions(read_feed(spark, f"{data_dir}/odd"),
                                keep=("unix_time", "cc_num", "merchant_id"))


@pytest.mark.parametrize("profile", [P.fraud_by_category, P.fraud_by_state, P.fraud_by_hour,
                                     P.amount_band_counts, P.cardholder_fraud_profile,
                                     P.fraud_by_day],
                         ids=lambda f: f.__name__)
def test_partitioning_does_not_change_results(txns, profile):
    one = as_bag(profile(txns.repartition(1)).collect())
    many = as_bag(profile(txns.repartition(13, "trans_num")).collect())
    assert one == many


def test_band_counts_add_up(txns):
    bands = P.amount_band_counts(txns).agg(F.sum("transaction_count")).first()[0]
    assert bands == txns.count()
    rates = P.fraud_by_amount_band(txns).agg(F.sum("total_transactions")).first()[0]
    assert rates == txns.count()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(k=st.integers(min_value=1, max_value=30))
def test_top_k_is_a_prefix_of_the_full_order(txns, k):
    by_category = P.fraud_by_category(txns)
    full = [r.merchant_category for r in by_category.collect()]
    top = [r.merchant_category for r in R.top_categories(by_category, k).collect()]
    assert top == full[:k]
