import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlens.functions.similarity import fuzzy_parts
from ledgerlens.operators import duplicates as dup
from ledgerlens.plans import ledger as lp

SCHEMA = "source_file string, txn_id bigint, date timestamp_ntz, amount decimal(18,4), description string"


def brute_groups(rows, window_days=5, tol=Decimal("0.01"), threshold=0.85):
    """Sequential walk of the grouping rules over every pair, as a reference."""
    out = {}
    df = pd.DataFrame(rows, columns=["source_file", "txn_id", "date", "amount", "key"])
    for f, g in df.groupby("source_file"):
        g = g.sort_values(["date", "txn_id"]).reset_index(drop=True)
        later = {}
        for i in range(len(g)):
            for j in range(i + 1, len(g)):
                gap = g.date[j] - g.date[i]
                if gap > pd.Timedelta(days=window_days):
                    break
                if abs(g.amount[i] - g.amount[j]) <= tol:
                    a, b = g.key[i], g.key[j]
                    if a == b:
                        s = 1.0
                    else:
                        ts, p, r = fuzzy_parts(a, b)
                        s = (0.4 * ts + 0.4 * p + 0.2 * r) / 100
                    if s >= threshold:
                        later.setdefault(g.txn_id[i], []).append(g.txn_id[j])
        n = 0
        claimed = set()
        for t in g.txn_id:
            if t in later and t not in claimed:
                out[(f, t)] = (n, "anchor")
                for v in later[t]:
                    claimed.add(v)
                    out[(f, v)] = (n, "member")
                n += 1
    return out


def spark_groups(spark, rows, segment_days=30):
    df = spark.createDataFrame([(f, t, d, a, k) for f, t, d, a, k in rows], SCHEMA)
    match = lp.match_rows(df)
    params = lp.DuplicateParams(segment_days=segment_days)
    g = lp.duplicate_groups(match, lp.FILE_SCOPE, params).collect()
    return {(r["source_file"], r["id"]): (r["duplicate_group"], r["role"]) for r in g}


def keyed(rows):
    return [(f, t, d, a, k.lower()) for f, t, d, a, k in rows]


def d(day, sec=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, seconds=sec)


def test_chain_reclaim_window_and_signs(spark):
    D = Decimal
    rows = [
        # chain: days 0, 4, 8 -> groups 0, 0, none
        ("chain", 1, d(0), D("20"), "CHAIN SHOP"), ("chain", 2, d(4), D("20"), "CHAIN SHOP"),
        ("chain", 3, d(8), D("20"), "CHAIN SHOP"),
        # reclaim: 10.000, 10.016, 10.008 -> groups 0, 1, 1
        ("reclaim", 1, d(0), D("10.000"), "RECLAIM"), ("reclaim", 2, d(1), D("10.016"), "RECLAIM"),
        ("reclaim", 3, d(2), D("10.008"), "RECLAIM"),
        # window edge: 5 days matches, 5 days and a second does not
        ("edge", 1, d(0), D("5"), "EDGE"), ("edge", 2, d(5), D("5"), "EDGE"),
        ("edge", 3, d(20), D("5"), "EDGE"), ("edge", 4, d(25, 1), D("5"), "EDGE"),
        # opposite signs never pair
        ("signs", 1, d(0), D("20"), "SIGN"), ("signs", 2, d(1), D("-20"), "SIGN"),
    ]
    got = spark_groups(spark, rows)
    assert got == brute_groups(keyed(rows))
    assert got[("chain", 1)] == (0, "anchor") and got[("chain", 2)] == (0, "member")
    assert ("chain", 3) not in got
    assert got[("reclaim", 1)] == (0, "anchor")
    assert got[("reclaim", 2)] == (1, "anchor") and got[("reclaim", 3)] == (1, "member")
    assert ("edge", 4) not in got and ("signs", 2) not in got


@pytest.mark.parametrize("segment_days", [5, 30])
def test_random_ledgers_match_sequential_walk(spark, segment_days):
    rng = random.Random(7)
    names = ["NORTHWIND MARKETPLACE", "NORTHWIND MARKETPLACE PENDING", "BLUE CAFE #123", "BLUE CAFE",
             "POS 12345", "ATM 99999", "", "ACME 01/02/2024"]
    rows = []
    for f in ("a", "b"):
        for t in range(160):
            rows.append((f, t, d(rng.randint(0, 60), rng.choice([0, 1, 3600])),
                         Decimal(rng.choice(["10.00", "10.01", "10.02", "-10.00", "25.50"])), rng.choice(names)))
    # exact repeats and identical timestamps
    rows += [("a", 1000, rows[0][2], rows[0][3], rows[0][4]), ("a", 1001, rows[0][2], rows[0][3], rows[0][4])]
    got = spark_groups(spark, rows, segment_days)
    key_df = lp.match_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    keys = {(r["source_file"], r["id"]): r["match_key"] for r in key_df}
    ref = brute_groups([(f, t, dd, a, keys[(f, t)]) for f, t, dd, a, _ in rows])
    assert got == ref


def test_candidate_pairs_have_no_cartesian_product(spark):
    df = spark.createDataFrame([("f", 1, d(0), Decimal("1"), "x")], SCHEMA)
    pairs = dup.candidate_pairs(lp.match_rows(df), ["source_file"])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_thousands_of_equal_charges_in_one_window(spark):
    # Pairs of rows would number 200 million here.
    rows = spark.range(20_000).selectExpr(
        "'f' AS source_file", "id AS txn_id", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, id) AS date",
        "CAST(9.99 AS DECIMAL(18,4)) AS amount", "'TOLL ROAD' AS description")
    groups = lp.duplicate_groups(lp.match_rows(rows))
    got = {(r["duplicate_group"], r["role"]): r["count"] for r in groups.groupBy("duplicate_group", "role").count().collect()}
    assert got == {(0, "anchor"): 1, (0, "member"): 19_999}


@pytest.mark.parametrize("wrong", [{"window_days": 0}, {"window_days": 31}, {"tolerance": Decimal(-1)}, {"threshold": 1.1}])
def test_parameters_out_of_bounds_are_refused(wrong):
    with pytest.raises(ValueError, match="out of bounds"):
        lp.DuplicateParams(**wrong)


def test_match_keys_are_built_once_for_all_steps_of_the_grouping(spark, capsys):
    from ledgerlens.operators.greedy_groups import compare_rows
    rows = lp.match_rows(spark.createDataFrame([("f", 1, dt.datetime(2024, 1, 1), Decimal(5), "corner cafe")], SCHEMA))
    compared = compare_rows(rows, lp.FILE_SCOPE, None)
    capsys.readouterr()
    compared.rows.explain()
    assert "regexp_replace" not in capsys.readouterr().out
