"""Refunds and rolling activity of the card ledger against plain versions, on rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlens.operators import activity
from ledgerlens.operators.refunds import match_refunds

SCHEMA = "auth_id long, account_id long, status string, event_time timestamp_ntz, amount decimal(18,4), description string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    out = []
    for i in range(1500):
        text = rng.choice(["REFUND zoo shop", "zoo shop", "bus 12345", "taco", "refund taco", "   "])
        amount = rng.choice([None, "5", "-5", "5.01", "-5.01", "-70", "0"])
        time = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 70))
        if time.day in (8, 9):
            continue
        out.append((i, rng.choice([1, 1, 1, 2, 3, 40 + i % 50]), "POSTED", time, amount and Decimal(amount), text))
    return out


def test_refunds_equal_a_walk_in_order(spark, rows):
    open_charges, expected = {}, {}
    for auth, account, _, time, amount, text in sorted(rows, key=lambda r: (r[3], r[0])):
        if amount is not None and amount < 0:
            open_charges.setdefault((account, -amount), []).append((auth, time))
        elif amount and "refund" in text.lower():
            stack = open_charges.get((account, amount))
            expected[auth] = stack.pop() if stack else (None, None)
    found = match_refunds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["auth_id"]: (r["charge_id"], r["charge_time"]) for r in found} == expected and len(found) == len(expected)
    assert None in {charge for charge, _ in expected.values()}


def test_activity_keeps_its_bounds_for_every_window(spark, rows):
    summaries = activity.daily_summaries(spark.createDataFrame(rows, SCHEMA))
    found = {r["day"]: r for r in activity.rolling_activity(summaries).collect()}
    days = [r[3].date() for r in rows]
    assert sorted(found) == [min(days) + dt.timedelta(days=i) for i in range((max(days) - min(days)).days + 1)]
    for last, r in found.items():
        own = [x for x in rows if last - dt.timedelta(days=29) <= x[3].date() <= last]
        accounts = len({x[1] for x in own})
        merchants = len({x[5].lower().replace(" 12345", "") for x in own} - {"   "})
        sizes = [-x[4] for x in own if x[4] is not None and x[4] < 0]
        assert r["n"] == len(own) and abs(r["accounts"] - accounts) <= 0.05 * accounts and r["merchants"] == merchants
        for value, below, upto in ((r["median_charge"], 0.51, 0.49), (r["p95_charge"], 0.96, 0.94)):
            assert sum(float(s) < value for s in sizes) <= below * len(sizes) and sum(float(s) <= value for s in sizes) >= upto * len(sizes)


def test_periods_without_rows_or_charges(spark):
    rows = [(1, 1, "POSTED", dt.datetime(2024, 1, 1), Decimal(5), "x"), (2, 1, "POSTED", dt.datetime(2024, 3, 1), None, "x")]
    found = activity.rolling_activity(activity.daily_summaries(spark.createDataFrame(rows, SCHEMA))).orderBy("day").collect()
    assert len(found) == 61 and tuple(found[0])[1:] == (1, 1.0, 1.0, None, None) and tuple(found[45])[1:] == (0, 0.0, 0.0, None, None)
    assert activity.rolling_activity(activity.daily_summaries(spark.createDataFrame([], SCHEMA))).count() == 0
