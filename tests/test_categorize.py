import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators.categorize import (cascade_heuristic, categorize_best_match, categorize_first_match,
                                             heuristic_category)

SCHEMA = "source_file string, txn_id bigint, date timestamp_ntz, amount decimal(18,4), description string"


def ledger(spark, rows):
    return spark.createDataFrame(
        [("f", i, d, Decimal(str(a)), t) for i, (d, a, t) in enumerate(rows)], SCHEMA)


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def by_id(df, *cols):
    return {r["txn_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_first_match_examples(spark):
    df = ledger(spark, [(day(1), 25.50, "STARBUCKS COFFEE"), (day(2), 45.00, "SHELL GAS STATION"),
                        (day(3), 1250.00, "RENT PAYMENT"), (day(4), 10, "GAS COMPANY"),
                        (day(5), 10, "TRAINING COURSE"), (day(6), 1000, "ZETA"), (day(7), 1000.01, "ZETA"),
                        (day(8), -10, "ZETA"), (day(9), -9.99, "ZETA"), (day(10), 0, "")])
    got = by_id(categorize_first_match(df), "category", "confidence")
    assert got[0] == ("Food & Dining", 0.95)
    assert got[1] == ("Transportation", 0.95)
    assert got[2] == ("Large Purchase", 0.6)
    assert got[3] == ("Transportation", 0.95)
    assert got[4] == ("Transportation", 0.95)
    assert got[5] == ("Uncategorized", 0.1)
    assert got[6] == ("Large Purchase", 0.6)
    assert got[7] == ("Uncategorized", 0.1)
    assert got[8] == ("Small Expense", 0.7)
    assert got[9] == ("Uncategorized", 0.1)


def test_best_match_scores_and_ties(spark):
    df = ledger(spark, [(day(1), 25.5, "STARBUCKS COFFEE #123"), (day(2), -100, "GROCERY STORE"),
                        (day(3), -50.25, "AMAZON"), (day(4), 5, "coffee shop")])
    got = by_id(categorize_best_match(df), "category", "confidence")
    # starbucks + coffee hit, text starts with a keyword: min(0.95, 0.6 + 0.2 + 0.2)
    assert got[0] == ("Food & Dining", 0.95)
    assert got[1] == ("Shopping", pytest.approx(0.7))
    assert got[2] == ("Shopping", pytest.approx(0.9))
    # coffee and shopping ("shop" is no keyword): coffee starts the text
    assert got[3] == ("Food & Dining", pytest.approx(0.9))


def test_heuristic_double_arithmetic(spark):
    # 0.1 + 0.2 > 0.3 in doubles, so an unmatched small amount becomes Food & Dining;
    # after the 25th Utilities' 0.35 wins; a large amount stays Uncategorized.
    df = ledger(spark, [(day(10), 50, "ZETA"), (day(26), 50, "ZETA"), (day(10), 500, "ZETA")])
    got = by_id(heuristic_category(df), "label", "score")
    assert got[0][0] == "Food & Dining" and got[0][1] > 0.3
    assert got[1] == ("Utilities", pytest.approx(0.35))
    assert got[2] == ("Uncategorized", pytest.approx(0.25))
    casc = by_id(cascade_heuristic(df), "category", "source")
    assert casc[0] == ("Food & Dining", "heuristic")
    assert casc[2] == ("Uncategorized", "heuristic")


def test_best_match_reads_the_text_once_for_each_row(spark, capsys):
    df = ledger(spark, [(day(1), 5, "SHELL GAS STATION")])
    capsys.readouterr()
    categorize_best_match(df).explain()
    assert capsys.readouterr().out.count("lower(description") == 1
