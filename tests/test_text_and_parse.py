import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.parse import parse_date, prefix_amount, strict_amount
from ledgerlens.functions.text import clean_description, match_key


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_description(spark):
    out = _one(spark, ["  PURCHASE   AT  STORE\x00  ", "CAFÉ", "tab\there nbsp", "Payment TRANSFER x",
                       "purchases kept", "zero​width", None], clean_description)
    assert out == ["AT STORE", "CAF", "tab here nbsp", "x", "purchases kept", "zerowidth", None]


def test_match_key_deletion_order(spark):
    out = _one(spark, ["SHOP #1234", "SHOP #123", "PAID 01/15/2024", "POS 12345", "ATM 99999", "at 10:30:15 ok",
                       "Posh  atmosphere"], lambda c: match_key(clean_description(c)))
    assert out == ["shop #", "shop", "paid 01/15/", "", "", "at ok", "posh atmosphere"]


def test_parse_date_formats(spark):
    values = ["2024-03-05", "2024-03-05 14:22:10", "2024-03-05T14:22:10", "3/5/2024", "03-05-2024",
              "13/5/2024", "2024-02-30", "45678", "N/A", " 2024-01-02 ", "2024-03-05 14:22:10.000000",
              "2024-3-5", "2024-03-05 25:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_date(F.col("v")).alias("p")).select("p.parsed", "p.fmt").collect()
    got = [(r[0], r[1]) for r in rows]
    assert got[0] == (dt.datetime(2024, 3, 5), "yyyy-MM-dd")
    assert got[1] == (dt.datetime(2024, 3, 5, 14, 22, 10), "yyyy-MM-dd HH:mm:ss")
    assert got[2] == (dt.datetime(2024, 3, 5, 14, 22, 10), "yyyy-MM-dd'T'HH:mm:ss")
    assert got[3] == (dt.datetime(2024, 3, 5), "M/d/yyyy")
    assert got[4] == (dt.datetime(2024, 3, 5), "M-d-yyyy")
    assert got[5] == (dt.datetime(2024, 5, 13), "d/M/yyyy")
    assert got[9] == (dt.datetime(2024, 1, 2), "yyyy-MM-dd")
    for i in (6, 7, 8, 10, 11, 12):
        assert got[i] == (None, None), values[i]


def test_amounts(spark):
    values = ["-25.75", "1,234.50", "$45.00", "(12.00)", "100.005", "NaN", "12d", "1e3", " 7.5 ", "Infinity",
              "", None, ".5", "-.5e1", "1.00005"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strict_amount(F.col("v")), prefix_amount(F.col("v"))).collect()
    strict = [r[0] for r in rows]
    prefix = [r[1] for r in rows]
    D = Decimal
    assert strict == [D("-25.7500"), None, None, None, D("100.0050"), None, None, D("1000.0000"), D("7.5000"),
                      None, None, None, D("0.5000"), D("-5.0000"), D("1.0001")]
    assert prefix == [D("-25.7500"), D("1.0000"), None, None, D("100.0050"), None, D("12.0000"), D("1000.0000"),
                      D("7.5000"), None, None, None, D("0.5000"), D("-5.0000"), D("1.0001")]


def test_staged_date_parse_equals_single_expression(spark):
    from ledgerlens.functions.parse import with_parsed_date
    values = ["2024-03-05", " 2024-03-05 14:22:10 ", "2024-03-05T14:22:10", "3/5/2024", "05/03/2024",
              "03-05-2024", "13/5/2024", "2024-02-30", "2024-03-05 25:00:00", "45678", "N/A", "", None,
              "1/2/24", "2024-3-5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    single = df.select("v", parse_date(F.col("v")).alias("p")).select("v", "p.parsed", "p.fmt").collect()
    staged = with_parsed_date(df, "v", "parsed", "fmt").select("v", "parsed", "fmt").collect()
    assert sorted(single, key=str) == sorted(staged, key=str)
    assert df.columns == ["v"]


def test_staged_ratio_equals_single_expression(spark):
    from ledgerlens.functions.similarity import ratio, ratio_expr, with_ratio
    pairs = [("date", "date"), ("posting date", "date"), ("trans date", "transaction date"), ("", "amount"),
             ("amt", "amount"), ("memo", "description"), ("débit", "debit"), ("credit", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    single = {(r.a, r.b): r.r for r in df.select("a", "b", ratio_expr(F.col("a"), F.col("b")).alias("r")).collect()}
    staged = {(r.a, r.b): r.ratio for r in with_ratio(df, "a", "b").collect()}
    assert single == staged == {(a, b): ratio(a, b) for a, b in pairs}
