"""Report tables and boosts of a four-row ledger, against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import reports as rep
from ledgerlens.operators import rules

FOOD, BILLS, NONE = "Food & Dining", "Utilities", "Uncategorized"


@pytest.fixture(scope="module")
def ledger(spark):
    saturday, monday = dt.datetime(2024, 1, 6, 12), dt.datetime(2024, 2, 26, 9)
    rows = [("f", 1, saturday, Decimal(-20), FOOD, 0.8, False, None), ("f", 2, saturday, Decimal(-20), FOOD, 0.8, True, 0),
            ("f", 3, monday, Decimal(-100), BILLS, 0.6, True, 0),
            ("f", 4, monday + dt.timedelta(days=1), Decimal(60), NONE, 0.0, False, None)]
    return spark.createDataFrame(rows, "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), category string, "
                                       "confidence double, is_duplicate boolean, duplicate_group long")


EXPECTED = [
    (rep.summary_gross, [(4, 2, 2, 200, 0.55)]),
    (rep.confidence_stats, [(0.55, 0.7, 0.378594, 0.327872)]),
    (rep.category_totals, [(FOOD, -40, 40, 2), (NONE, 60, 60, 1), (BILLS, -100, 100, 1)]),
    (rep.category_shares, [(FOOD, 0.2, 0.2), (NONE, 0.3, 0.3), (BILLS, 0.5, 0.5)]),
    (rep.category_summary, [(FOOD, -40, 2, -20, 0.8), (NONE, 60, 1, 60, 0.0), (BILLS, -100, 1, -100, 0.6)]),
    (rep.monthly_net, [("2024-01", -40, 2), ("2024-02", -40, 2)]),
    (rep.monthly_gross, [("2024-01", 40, 1), ("2024-02", 160, 2)]),
    (rep.duplicate_stats, [(4, 2, 2, 1)]),
    (rep.confidence_by_category, [(FOOD, 0.8, 2), (NONE, 0.0, 1), (BILLS, 0.6, 1)]),
    (rep.categorization_coverage, [(0.75, 0.55)]),
    (rep.top_categories, [(1, BILLS, -100), (2, NONE, 60), (3, FOOD, -40)]),
    (rules.temporal_rules, [(1, FOOD, 0.1), (2, FOOD, 0.1), (3, BILLS, 0.1), (4, NONE, 0.0)]),
    (rules.category_boosts, [(1, FOOD, 0.2, 1.0), (2, FOOD, 0.2, 1.0), (3, BILLS, 0.2, 0.8), (4, NONE, 0.0, 0.0)]),
]


@pytest.mark.parametrize("report, expected", EXPECTED, ids=[report.__name__ for report, _ in EXPECTED])
def test_report(ledger, report, expected):
    got = sorted(tuple(row)[1:] for row in report(ledger).collect())
    assert len(got) == len(expected)
    for row, want in zip(got, expected):
        assert [float(x) if isinstance(x, Decimal) else x for x in row] == [
            pytest.approx(x, abs=1e-6) if isinstance(x, (int, float)) else x for x in want]


def test_latest_transactions(ledger):
    assert [(r["rank"], r.txn_id, r.abs_amount) for r in rep.latest_transactions(ledger, k=3).orderBy("rank").collect()] == [
        (1, 4, 60), (2, 3, 100), (3, 1, 20)]
