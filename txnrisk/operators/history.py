"""What a card did before each payment, and pairs of payments that no holder could have made.

Payments are compared in each card's own order. A card with very many payments is cut by time,
and what its later pieces need is carried over (see ``sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import derive
from txnrisk.operators.sequences import SEQUENCE_ROWS, consecutive, long_sequence_cuts, with_pieces
from txnrisk.sources.storage import run_dir, write_table

MAX_SPEED_KMH = 1000
RECENT_SECONDS = 86_400
#: Amounts are summed in whole units of this, and what is left over apart. So what has been
#: added and taken away again leaves nothing behind.
_UNITS = 1_000_000

_SUMS = ("payments", "units", "rest", "recent_payments", "recent_units", "recent_rest")


def impossible_travel(txns: DataFrame, max_kmh: float = MAX_SPEED_KMH, most_rows: int = SEQUENCE_ROWS) -> DataFrame:
    """Consecutive payments of a card at located merchants that lie too far apart for the time between."""
    located = txns.where("merch_lat IS NOT NULL AND merch_long IS NOT NULL").select(
        "unix_time", "trans_num", "cc_num", "merch_lat", "merch_long", "is_fraud")
    located = write_table(located, run_dir(txns.sparkSession, "located-payments"))
    distance = derive.haversine_km("previous.merch_lat", "previous.merch_long", "row.merch_lat", "row.merch_long")
    return (consecutive(located, "cc_num", ["unix_time", "trans_num"], most_rows)
            .select("row.cc_num", F.col("previous.trans_num").alias("previous_trans_num"), "row.trans_num",
                    (F.col("row.unix_time") - F.col("previous.unix_time")).alias("seconds"),
                    distance.alias("distance_km"), "row.is_fraud")
            .where(F.col("distance_km") * 3600 > F.col("seconds") * max_kmh))


def _changes(at: Column, kept: int, recent: int) -> list[Column]:
    """A moment at which a payment enters a card's sums, or leaves those of the recent ones."""
    return [at.alias("at"), F.lit(kept).alias("kept"), F.lit(recent).alias("recent")]


def _running_sums(payments: DataFrame, most_rows: int) -> DataFrame:
    """Each payment with the sums over its card's strictly earlier ones, and the latest of their times.

    A payment adds to the recent sums when it is made and is taken away again once it is too
    old, so one running sum over both moments replaces a search through the last day.
    """
    moments = F.inline(F.array(F.struct(*_changes(F.col("unix_time"), 1, 1)),
                               F.struct(*_changes(F.col("unix_time") + RECENT_SECONDS, 0, -1))))
    changes = payments.select("*", moments)
    cuts = long_sequence_cuts(payments, "cc_num", "unix_time", most_rows)
    changes = with_pieces(changes, cuts, "cc_num", "at")
    parts = [F.lit(1), F.col("units"), F.col("rest")]
    added = {name: F.sum(F.col("kept" if place < 3 else "recent") * parts[place % 3]) for place, name in enumerate(_SUMS)}
    added["latest"] = F.max(F.when(F.col("kept") == 1, F.col("at")))
    earlier = Window.partitionBy("cc_num", "piece").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = changes.select("*", F.struct(*[total.over(earlier).alias(name) for name, total in added.items()]).alias("before")).where("kept = 1")
    if cuts is None:
        return summed
    whole = changes.where("piece IS NOT NULL").groupBy("cc_num", "piece").agg(*[total.alias(name) for name, total in added.items()])
    pieces_before = Window.partitionBy("cc_num").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("cc_num", "piece", F.struct(
        *[(F.max if name == "latest" else F.sum)(name).over(pieces_before).alias(name) for name in added]).alias("carried"))
    both = [(F.coalesce(f"before.{name}", F.lit(0)) + F.coalesce(f"carried.{name}", F.lit(0))).alias(name) for name in _SUMS]
    both.append(F.greatest("before.latest", "carried.latest").alias("latest"))
    return summed.join(carried, ["cc_num", "piece"], "left").withColumn("before", F.struct(*both))


def behaviour_features(txns: DataFrame, most_rows: int = SEQUENCE_ROWS) -> DataFrame:
    """Every payment described by its card's strictly earlier ones.

    ``count_24h`` and ``amount_24h`` cover the last day, ``seconds_since_previous`` and
    ``amount_ratio`` (to the mean amount) all of the past, and ``new_merchant`` says whether the
    card never paid there before. Payments in the same second don't see each other, and later
    payments never change a row.
    """
    units = F.round(F.col("amount") * _UNITS).cast("long")
    payments = txns.select("trans_num", "cc_num", "merchant_id", "unix_time", "amount", units.alias("units"),
                           (F.col("amount") - units / _UNITS).alias("rest"))
    payments = write_table(payments, run_dir(txns.sparkSession, "payments"))
    # Only payments in the very second of a first visit match, so no pair of card and merchant is crowded.
    visit = ["cc_num", "merchant_id", "unix_time"]
    first_visits = payments.groupBy("cc_num", "merchant_id").agg(F.min("unix_time").alias("unix_time")).withColumn("new_merchant", F.lit(True))
    summed = _running_sums(payments, most_rows).join(first_visits, visit, "left")
    amount = {name: F.col(f"before.{name}units") / _UNITS + F.col(f"before.{name}rest") for name in ("", "recent_")}
    recent = F.coalesce("before.recent_payments", F.lit(0))
    return summed.select(
        "trans_num", recent.cast("long").alias("count_24h"),
        F.when(recent > 0, amount["recent_"]).otherwise(0.0).alias("amount_24h"),
        (F.col("unix_time") - F.col("before.latest")).alias("seconds_since_previous"),
        F.when(F.col("before.payments") > 0, F.col("amount") / (amount[""] / F.col("before.payments"))).alias("amount_ratio"),
        F.coalesce("new_merchant", F.lit(False)).alias("new_merchant"))


def common_purchase_points(txns: DataFrame, within_seconds: int = 30 * derive.SECONDS_PER_DAY) -> DataFrame:
    """Per merchant, the cards that paid there and those whose first fraud followed within the given time.

    Payments are first folded per card, merchant and day to the first and last of the day. As
    the time span is longer than a day, these two tell exactly whether a payment of that day
    lies in it, and busy cards or merchants cost no more than others.
    """
    if within_seconds < derive.SECONDS_PER_DAY:
        raise ValueError("the time span must be a day or more")
    first_frauds = txns.where("is_fraud = 1").groupBy("cc_num").agg(F.min("unix_time").alias("fraud_time"))
    days = (txns.where("is_fraud = 0").groupBy("merchant_id", "cc_num", derive.utc_date("unix_time").alias("day"))
            .agg(F.min("unix_time").alias("first"), F.max("unix_time").alias("last")))
    soon = (F.col("first") < F.col("fraud_time")) & (F.col("last") >= F.col("fraud_time") - within_seconds)
    per_card = days.join(first_frauds, "cc_num", "left").groupBy("merchant_id", "cc_num").agg(F.max(F.coalesce(soon, F.lit(False))).alias("later"))
    cards, later = F.count(F.lit(1)), F.count_if("later")
    return per_card.groupBy("merchant_id").agg(cards.alias("cards"), later.alias("later_fraud_cards"),
                                               (later / cards * 100).alias("later_fraud_percent"))
