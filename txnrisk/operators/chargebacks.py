"""Chargeback cases: their state from repeated messages, and what they claim of which payment or fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.operators.clean import canonicalize, valid_condition
from txnrisk.operators.curate import latest_records
from txnrisk.sources.storage import run_dir, write_table

#: Stages whose amount is still claimed or was paid back.
CLAIMING_STAGES = ("opened", "amended", "upheld")
OPEN_STAGES = ("opened", "amended")


def current_cases(messages: DataFrame) -> DataFrame:
    """Per ``chargeback_id``, what its latest message says (ties: the greatest ``message_id``)."""
    state = F.struct("stage_ts", "message_id", "trans_num", "stage", "amount_cents")
    return (messages.groupBy("chargeback_id").agg(F.max(state).alias("state"))
            .select("chargeback_id", "state.trans_num", "state.stage", "state.amount_cents"))


def reconcile(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per case, with the payment's amount, all claims on that payment and a status.

    Only records of disputed payments are read past the first join, a small part of the feed.
    """
    cases = current_cases(messages)
    disputed = feed.join(cases.select("trans_num"), "trans_num", "left_semi")
    payments = latest_records(canonicalize(disputed, ["ingest_ts"])).select(
        "trans_num", F.when(valid_condition(), F.col("amount")).alias("transaction_amount"), F.lit(True).alias("known"))
    claims = (cases.where(F.col("stage").isin(*CLAIMING_STAGES)).groupBy("trans_num")
              .agg(F.sum("amount_cents").alias("claimed_cents")))
    status = (F.when(F.col("known").isNull(), "unknown_transaction")
              .when(F.col("transaction_amount").isNull(), "invalid_transaction")
              .when(F.col("amount_cents").isNull(), "amount_missing")
              .when(F.col("claimed_cents") / 100 > F.col("transaction_amount"), "over_claimed").otherwise("matched"))
    return (cases.join(payments, "trans_num", "left").join(claims, "trans_num", "left")
            .withColumn("claimed_cents", F.coalesce("claimed_cents", F.lit(0).cast("long")))
            .select("chargeback_id", "trans_num", "stage", "amount_cents", "transaction_amount", "claimed_cents",
                    status.alias("status")))


def losses_by_category(messages: DataFrame, sales: DataFrame) -> DataFrame:
    """Per merchant category, its sales and what chargebacks took or may still take of them.

    Cases are summed per payment and then meet the sales once, each on its own payment. Those
    without a sale form one more row, with a null category.
    """
    amount = F.coalesce("amount_cents", F.lit(0))
    per_payment = current_cases(messages).groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum(F.when(F.col("stage") == "upheld", amount).otherwise(0)).alias("lost"),
        F.sum(F.when(F.col("stage").isin(*OPEN_STAGES), amount).otherwise(0)).alias("open"))
    joined = sales.select("trans_num", "merchant_category", "amount").join(per_payment, "trans_num", "full")
    totals = joined.groupBy("merchant_category").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("amount", "cases", "lost", "open")])
    return totals.select(
        "merchant_category", F.col("amount").cast("double").alias("sales_amount"), "cases", F.col("lost").alias("lost_cents"),
        F.col("open").alias("open_cents"),
        F.when(F.col("merchant_category").isNotNull(), F.col("lost") / 100 / F.col("amount") * 100).alias("loss_percent"))


def fraud_incidents(txns: DataFrame, reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Each card's frauds in incidents, with their loss, first report and refunds.

    A fraud more than a day after the card's last one starts a new incident. Frauds of one UTC
    day are never that far apart, so they are first folded per card, merchant and day. Only the
    days of a card are then put in order, and a card with very many frauds costs no more.
    """
    reported = reports.where("label = 1").groupBy("trans_num").agg(F.min("reported_ts").alias("reported_ts"))
    refunds = current_cases(messages).where("stage = 'upheld'").groupBy("trans_num").agg(F.sum("amount_cents").alias("cents"))
    totals = {"first": F.min("first"), "last": F.max("last"), "frauds": F.sum("frauds"), "loss": F.sum("loss"),
              "reported_ts": F.min("reported_ts"), "cents": F.sum("cents")}
    visits = (txns.where("is_fraud = 1").join(reported, "trans_num", "left").join(refunds, "trans_num", "left")
              .select("cc_num", "merchant_id", derive.utc_date("unix_time").alias("day"), F.col("unix_time").alias("first"),
                      F.col("unix_time").alias("last"), F.lit(1).alias("frauds"), F.col("amount").alias("loss"), "reported_ts", "cents")
              .groupBy("cc_num", "merchant_id", "day").agg(*[total.alias(name) for name, total in totals.items()]))
    visits = write_table(visits, run_dir(txns.sparkSession, "fraud-visits"))
    in_order = Window.partitionBy("cc_num").orderBy("day")
    follows = F.col("first") - F.lag("last").over(in_order) <= derive.SECONDS_PER_DAY
    days = (visits.groupBy("cc_num", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("start", F.when(follows, None).otherwise(F.col("first")))
            .select("cc_num", "day", F.last("start", ignorenulls=True).over(in_order).alias("incident")))
    per_merchant = (visits.join(days, ["cc_num", "day"]).groupBy("cc_num", "incident", "merchant_id")
                    .agg(*[total.alias(name) for name, total in totals.items()]))
    incidents = per_merchant.groupBy("cc_num", "incident").agg(
        F.count("merchant_id").alias("merchants"), *[total.alias(name) for name, total in totals.items()])
    return incidents.select(
        "cc_num", F.col("first").alias("first_unix_time"), F.col("last").alias("last_unix_time"), "frauds", "merchants",
        F.col("loss").alias("loss_amount"), F.col("reported_ts").alias("first_reported_ts"),
        F.coalesce("cents", F.lit(0)).cast("long").alias("refunded_cents"))
