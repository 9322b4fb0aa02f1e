"""Feature columns and recurring payments of small ledgers, against values worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from ledgerlens.operators.analytics import recurring_payments

SCHEMA = "source_file string, txn_id long, account string, date timestamp_ntz, amount decimal(18,4), description string"


def test_only_steady_charges_recur(spark):
    def charges(first_id, name, days):
        return [("f", first_id + i, "a", dt.datetime(2024, 1, 1) + dt.timedelta(days=d), Decimal(-10 - i), name) for i, d in enumerate(days)]

    rows = (charges(0, "gymnasium", [0, 30, 61, 91]) + charges(10, "bakery", [0, 7, 40]) + charges(20, "kiosk", [0, 1, 2, 3])
            + charges(30, "florist", [0, 30]))
    got = recurring_payments(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.match_key, r.n, r.median_gap_days, r.mean_amount) for r in got] == [("gymnasium", 4, 30.0, 11.5)]
