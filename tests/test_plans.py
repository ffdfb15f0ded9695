"""Physical plans keep the properties that matter at scale: pruned scans, pushed filters,
no Python evaluation, top-k without a full sort, and skew-aware partitioning."""

from __future__ import annotations

import re

import pytest

from txnrisk.plans import activity, feed, labels, profiles


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))


LAZY_JOBS = [profiles.fraud_by_category, profiles.top_categories, profiles.fraud_by_hour,
             profiles.fraud_by_merchant, profiles.fraud_by_card_tenure,
             profiles.amount_outliers_by_category, profiles.cardholder_fraud_profile,
             feed.invalid_reason_counts, feed.duplicate_transaction_report,
             labels.corrected_fraud_by_category, activity.card_velocity_bursts,
             activity.fraud_rates_all_dimensions, activity.approx_distinct_cards_by_merchant]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_category_profile_reads_four_columns_and_pushes_filters(spark, data_dir):
    df = profiles.fraud_by_category(spark, f"{data_dir}/sf0.001")
    schemas = read_schemas(df)
    assert schemas == ["category:string,amt:string,state:string,is_fraud:string"]
    text = plan_text(df)
    assert "IsNotNull(category)" in text and "IsNotNull(state)" in text


def test_top_categories_uses_top_k(spark, data_dir):
    df = profiles.top_categories(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(df)


def test_bursts_partition_by_card_and_time_bucket(spark, data_dir):
    df = activity.card_velocity_bursts(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert re.search(r"hashpartitioning\(cc_num#\d+L?, _bucket#\d+L?", text)
    assert len(read_schemas(df)) == 1


def test_merchant_profile_aggregates_before_the_registry_join(spark, data_dir):
    df = profiles.fraud_by_merchant(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join")
    assert "Aggregate" in text[join_at:]
