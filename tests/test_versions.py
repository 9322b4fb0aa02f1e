"""The browser version against the batch version, one made-up statement row for each way they differ."""

from decimal import Decimal

import pytest

from ledgerlens.operators import versions
from ledgerlens.operators.categorize import fill_categories
from ledgerlens.operators.tuning import tune_duplicate_threshold
from ledgerlens.plans import ledger as lp
from ledgerlens.session import staged
from ledgerlens.sources import statements as st

SHEETS = [("f", 0, "Main", ["Date", "Amount", "Description"]), ("f", 1, "Old categories list", ["Date", "Amount", "Memo"]),
          # Padding spaces leave too little of " Amount   " equal for the browser version.
          ("f", 2, "Padded", ["Date", "  Amount  ", "Description"]), ("f", 3, "Two", ["Date", "Transaction Amount", "Amount  ", "Details"]),
          ("f", 4, "Dates", ["Transact Date", "Date .", "Amount", "Memo"])]
ROWS = [("f", 0, 1, ["2024-01-01", "-5", "city bus"]), ("f", 0, 2, ["2024-01-01", "1,234.50", "city bus"]), ("f", 0, 3, ["2024-01-01", "12d", "city bus"]),
        ("f", 0, 4, ["2024-01-02", "-20", "starbucks"]),
        ("f", 0, 5, ["2024-01-03", "-30", "northern lights shop pending"]), ("f", 0, 6, ["2024-01-03", "-30", "northern lights shop"]),
        ("f", 1, 1, ["2024-01-01", "-5", "bus"]), ("f", 2, 1, ["2024-01-01", "-5", "bus"]), ("f", 3, 1, ["2024-01-01", "-5", "-6", "bus"]),
        # One cent apart, which doubles show as slightly more.
        ("f", 0, 8, ["2024-02-01", "-1.10", "city bus"]), ("f", 0, 9, ["2024-02-01", "-1.11", "city bus"])]


@pytest.fixture(scope="module")
def found(spark):
    sheets = spark.createDataFrame(SHEETS, "file_path string, sheet_idx int, sheet_name string, headers array<string>")
    rows = spark.createDataFrame(ROWS, "file_path string, sheet_idx int, row_idx int, cells array<string>")
    batch = fill_categories(lp.process_ledger(staged(st.ingest_statements(sheets, rows))))
    result = versions.compare_versions(batch, versions.browser_version(sheets, rows)).collect()
    return {(r["txn_id"] >> 32, r["txn_id"] & 0xFFFFFFFF): r for r in result}


def test_each_kind_of_difference(found):
    differs = {key: r["differs"] for key, r in found.items()}
    assert (0, 1) not in differs
    assert differs[0, 2] == differs[0, 3] == ["kept"] and found[0, 2]["browser_amount"] == Decimal(1) and found[0, 2]["batch_amount"] is None
    assert differs[0, 4] == ["category"] and found[0, 4]["browser_category"] == "Food & Dining"
    assert "duplicate" in differs[0, 5] and "duplicate" in differs[0, 6] and found[0, 5]["browser_duplicate"] is False
    assert differs[1, 1] == ["kept"] and found[1, 1]["browser_amount"] is None
    assert differs[2, 1] == ["kept"] and found[2, 1]["browser_amount"] is None
    assert (abs(-1.10 - -1.11) > 0.01) == ("duplicate" in differs.get((0, 8), []))


def test_one_comparison_serves_all_thresholds(spark):
    """The flags of each threshold equal those of a run of its own."""
    import datetime as dt
    import random
    rng = random.Random(2)
    names = ["north star diner", "north star diner pending", "north sta diner", "northern diner", "star north dinner", "blue bus", "blue bus co", "blu bus"]
    rows = [("f", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(20)), Decimal(rng.randrange(3)), rng.choice(names), i % 7 == 0, i % 5 == 0)
            for i in range(150)]
    ledger = spark.createDataFrame(rows, "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), description string, "
                                         "planted boolean, was_copied boolean")
    flags = {r[1]: (r[5], r[6]) for r in rows}
    found = {float(r["threshold"]): r for r in tune_duplicate_threshold(ledger).collect()}
    assert len(found) == 6 and len({r["flagged"] for r in found.values()}) > 2
    for threshold in (0.70, 0.85, 0.95):
        flagged = [flags[r["id"]] for r in lp.duplicate_groups(lp.match_rows(ledger), params=lp.DuplicateParams(threshold=threshold)).collect()]
        r = found[threshold]
        planted = sum(p for p, _ in flagged)
        hits = sum(p or c for p, c in flagged)
        assert (r["found"], r["flagged"], r["hits"]) == (planted, len(flagged), hits)
        assert r["recall"] == planted / 22 and r["precision"] == hits / len(flagged)
