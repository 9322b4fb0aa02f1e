"""Customers' ledgers against plain versions of the rules, on small ledgers made up for the test."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import customers

LEDGER = ("source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4), description string, account string, "
          "source_sheet string")
FILES = "file_path string, tenant_id long, size_bytes long, modified_at timestamp_ntz, route string"


def day(n):
    return dt.datetime(2023, 11, 20) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def rows():
    """Overlapping statements of three customers, and a file that no customer uploaded."""
    rng = random.Random(4)
    out = []
    for f in range(9):
        for txn in range(60):
            month = rng.choice([0, 1, 5, 6, 9])
            out.append((f"f{f}", (rng.randrange(2) << 32) + txn, day(30 * month + rng.randrange(3)), Decimal(rng.choice(["5", "-5", "0", "12.5"])),
                        rng.choice(["taco 1234", "bus", "", "TACO", "zoo"]), rng.choice(["Main", "Visa"]), "Main"))
    return out


@pytest.fixture(scope="module")
def listed():
    return [(f"f{f}", f % 3, 1, day(f // 2), "sync") for f in range(8)]


@pytest.fixture(scope="module")
def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


@pytest.fixture(scope="module")
def files(spark, listed):
    return spark.createDataFrame(listed, FILES)


def test_consolidated_transactions_come_from_one_file(ledger, files, rows, listed):
    tenant, uploaded = {f[0]: f[1] for f in listed}, {f[0]: f[3] for f in listed}
    copies = defaultdict(Counter)
    for f, _, date, amount, text, account, _ in rows:
        if f in tenant:
            copies[tenant[f], account, date, amount, text][f] += 1
    expected = set()
    for f, txn, date, amount, text, account, _ in rows:
        if f in tenant:
            shown = copies[tenant[f], account, date, amount, text]
            if f == min(shown, key=lambda x: (-shown[x], uploaded[x], x)):
                expected.add((f, txn, len(shown)))
    found = customers.consolidate_ledger(ledger, files)
    assert {(r["source_file"], r["txn_id"], r["files"]) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_uploading_a_statement_again_changes_no_total(spark, ledger, files):
    again = ledger.filter("source_file = 'f1'").withColumn("source_file", F.lit("f1 (1)"))
    more = files.unionByName(spark.createDataFrame([("f1 (1)", 1, 1, day(99), "sync")], FILES))
    totals = lambda found: {tuple(r) for r in found.groupBy("tenant_id").agg(F.count("*"), F.sum("amount")).collect()}
    assert totals(customers.consolidate_ledger(ledger.union(again), more)) == totals(customers.consolidate_ledger(ledger, files))


def test_missing_months_and_months_with_rows_make_up_the_period(ledger, files, rows, listed):
    tenant = {f[0]: f[1] for f in listed}
    have = defaultdict(set)
    for f, _, date, *_, account, _ in rows:
        if f in tenant:
            have[tenant[f], account].add(date.year * 12 + date.month - 1)
    period = {t: range(min(m for k, s in have.items() if k[0] == t for m in s), max(m for k, s in have.items() if k[0] == t for m in s) + 1)
              for t in set(tenant.values())}
    found = defaultdict(list)
    for r in customers.missing_statements(ledger, files).collect():
        first = r["first_month"].year * 12 + r["first_month"].month - 1
        assert r["last_month"].year * 12 + r["last_month"].month - first == r["months"]
        found[r["tenant_id"], r["account"]].append(range(first, first + r["months"]))
    for key, months in have.items():
        runs = sorted(found[key], key=lambda run: run.start)
        assert sorted(itertools.chain(months, *runs)) == list(period[key[0]])
        assert all(a.stop < b.start for a, b in itertools.pairwise(runs))


def test_every_total_equals_its_own_rows(spark, ledger, files, rows, listed):
    processed = ledger.withColumns({"category": F.when(F.col("amount") > 0, "In").otherwise("Out"), "confidence": F.lit(0.5),
                                    "is_duplicate": F.col("description") == "bus"})
    tenant = {f[0]: f[1] for f in listed}
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), set()])
    for f, _, date, amount, text, *_ in (r for r in rows if r[0] in tenant):
        for place in ((None, None), (tenant[f], None), (tenant[f], f)):
            for category in (None, "In" if amount > 0 else "Out"):
                for month in (None, f"{date:%Y-%m}"):
                    total = expected[(*place, category, month)]
                    total[0] += 1
                    total[1] += text == "bus"
                    total[2] += amount
                    total[3] += abs(amount)
                    total[4] |= {text.lower().replace(" 1234", "")} - {""}
    found = customers.drilldown_totals(processed, files).collect()
    assert {tuple(r)[:4]: list(r)[4:8] + [r["merchants"]] for r in found} == {k: v[:4] + [len(v[4])] for k, v in expected.items()}
    assert len(found) == len(expected) and all(r["confidence"] == 0.5 for r in found)
    assert customers.drilldown_totals(processed.filter("false"), files).count() == 0


def test_tax_report_leaves_out_members_only(spark, ledger, files):
    key = ["source_file", "txn_id"]
    consolidated = customers.consolidate_ledger(ledger, files)
    categories = ledger.select(*key, F.lit("all").alias("category"), F.when(F.col("txn_id") % 2 == 0, "confirmed").otherwise("rule").alias("source"))
    groups = ledger.select(*key, F.when(F.col("txn_id") % 3 == 0, "member").otherwise("anchor").alias("role"))
    found = {(r["tenant_id"], r["year"]): r for r in customers.tax_year_report(consolidated, categories, groups).collect()}
    kept = [r for r in consolidated.collect() if r["txn_id"] % 3]
    for (tenant, year), r in found.items():
        own = [x for x in kept if (x["tenant_id"], x["date"].year) == (tenant, year)]
        amounts = [x["amount"] for x in own]
        assert (r["n"], r["inflow"], r["outflow"], r["net"]) == (len(own), sum(a for a in amounts if a > 0), sum(a for a in amounts if a < 0), sum(amounts))
        assert r["confirmed"] == sum(x["txn_id"] % 2 == 0 for x in own)
    assert sum(r["n"] for r in found.values()) == len(kept)


def test_signs_turn_with_the_sheet_and_only_once(spark):
    rows = [("f", (0 << 32) + 1, "5", 0.95), ("f", (0 << 32) + 2, "7", 0.95), ("f", (0 << 32) + 3, "-9", 0.95), ("f", (0 << 32) + 4, "-800", 0.1),
            ("f", (1 << 32) + 1, "5", 0.95), ("f", (1 << 32) + 2, "-5", 0.95), ("f", (2 << 32) + 1, "5", 0.6), ("g", (0 << 32) + 1, "-5", 0.95)]
    table = spark.createDataFrame([(f, t, Decimal(a), c) for f, t, a, c in rows], "source_file string, txn_id long, amount decimal(18,4), confidence double")
    found = {(r["source_file"], r["txn_id"]): (r["amount"], r["turned"]) for r in customers.unify_signs(table).collect()}
    assert found == {(f, t): (-Decimal(a) if (f, t >> 32) == ("f", 0) else Decimal(a), (f, t >> 32) == ("f", 0)) for f, t, a, _ in rows}
    again = customers.unify_signs(customers.unify_signs(table).join(table.drop("amount"), ["source_file", "txn_id"]))
    assert again.filter("turned").count() == 0
