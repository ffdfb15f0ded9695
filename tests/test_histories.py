"""Card histories where one card is too busy for a task; all payments are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from txnrisk.operators import history
from txnrisk.operators.sequences import consecutive

SCHEMA = "trans_num string, cc_num long, merchant_id long, unix_time long, amount double, merch_lat double, merch_long double, is_fraud int"


@pytest.fixture(scope="module")
def payments() -> list[tuple]:
    """One card with most payments, in bursts that share seconds, and a few quiet ones."""
    chance = random.Random(11)
    return [(f"{n:05}", chance.choice((1, 1, 1, 1, 2, 3)), chance.randrange(30), chance.randrange(40) * 40_000 + chance.randrange(3),
             round(chance.uniform(1, 900), 2), float(chance.randrange(3)), 10.0, chance.randrange(2)) for n in range(1500)]


def test_pieces_see_all_of_the_past(spark, payments):
    frame = spark.createDataFrame(payments, SCHEMA)
    found = {row.trans_num: row for row in history.behaviour_features(frame, most_rows=100).collect()}
    assert len(found) == len(payments)
    by_card = defaultdict(list)
    for row in payments:
        by_card[row[1]].append(row)
    for trans_num, card, merchant, at, amount, *_ in payments:
        earlier = [row for row in by_card[card] if row[3] < at]
        recent = [row for row in earlier if row[3] >= at - 86_400]
        row = found[trans_num]
        assert (row.count_24h, row.new_merchant) == (len(recent), all(other[2] != merchant for other in earlier))
        assert row.amount_24h == pytest.approx(sum(other[4] for other in recent), abs=1e-9)
        assert row.seconds_since_previous == (at - max(other[3] for other in earlier) if earlier else None)
        assert row.amount_ratio == (pytest.approx(amount * len(earlier) / sum(other[4] for other in earlier)) if earlier else None)


def test_later_payments_change_nothing(spark, payments):
    middle = sorted(row[3] for row in payments)[700]
    before = [row for row in payments if row[3] <= middle]
    early, whole = ({row.trans_num: row for row in history.behaviour_features(spark.createDataFrame(rows, SCHEMA)).collect()}
                    for rows in (before, payments))
    assert early == {trans_num: whole[trans_num] for trans_num in early}


def test_neighbours_across_pieces(spark, payments):
    frame = spark.createDataFrame(payments, SCHEMA)
    rows = sorted((row[1], row[3], row[0]) for row in payments)
    expected = {(a[2], b[2]) for a, b in zip(rows[:-1], rows[1:], strict=True) if a[0] == b[0]}
    pairs = consecutive(frame, "cc_num", ["unix_time", "trans_num"], most=100).select("previous.trans_num", "row.trans_num").collect()
    assert len(pairs) == len(expected) and {tuple(pair) for pair in pairs} == expected
    whole, cut = (sorted(history.impossible_travel(frame, most_rows=most).collect()) for most in (10_000, 100))
    assert whole == cut and whole
