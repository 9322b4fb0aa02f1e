from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import analytics as an
from ledgerlens.operators import reports as rep
from ledgerlens.plans import ledger as lp


@pytest.fixture(scope="module")
def processed(spark, tiny_dir):
    return lp.checkpointed(lp.processed(spark, tiny_dir))


@pytest.fixture(scope="module")
def frame(processed):
    return processed.toPandas()


def test_summary_net_matches_pandas(processed, frame):
    got = {r["source_file"]: r for r in rep.summary_net(processed).collect()}
    for f, g in frame.groupby("source_file"):
        r = got[f]
        assert r["total_rows"] == len(g)
        assert r["duplicate_rows"] == int(g.is_duplicate.sum())
        assert r["unique_rows"] == len(g) - int(g.is_duplicate.sum())
        assert r["total_amount"] == sum(g.amount, Decimal(0))
        assert r["categories"] == g.category.nunique()


def test_confidence_quartiles_interpolate(processed, frame):
    got = {(r["source_file"], r["category"]): r for r in rep.confidence_quartiles(processed).collect()}
    for (f, c), g in frame.groupby(["source_file", "category"]):
        q = g.confidence.quantile([0.25, 0.5, 0.75], interpolation="linear").tolist()
        r = got[(f, c)]
        assert [r["q1"], r["median"], r["q3"]] == pytest.approx(q)


def test_histogram_bins(processed, frame):
    h = rep.amount_histogram(processed).toPandas()
    assert (h.groupby("source_file").bin.count() == 20).all()
    for f, g in frame.groupby("source_file"):
        x = g.amount.abs()
        lo, hi = x.min(), x.max()
        bins = ((20 * (x - lo)) // (hi - lo)).clip(upper=19).astype(int) if hi > lo else x * 0
        want = bins.value_counts().reindex(range(20), fill_value=0).tolist()
        assert h[h.source_file == f].sort_values("bin")["count"].tolist() == want


def test_weekday_hour_grid(processed, frame):
    w = rep.weekday_hour_counts(processed).toPandas()
    assert len(w) == 7 * 24 * frame.source_file.nunique()
    assert w.n.sum() == len(frame)


def test_top_k_per_file(processed, frame):
    top = rep.largest_transactions(processed).toPandas()
    for f, g in frame.groupby("source_file"):
        want = g.sort_values(["amount", "txn_id"], ascending=[False, True]).txn_id.head(5).tolist()
        assert top[top.source_file == f].sort_values("rank").txn_id.tolist() == want


def test_filter_duplicates_excludes_anchors(processed):
    parts = rep.filter_duplicates(processed).join(processed, ["source_file", "txn_id"])
    assert parts.filter((F.col("part") == "unique") & F.col("duplicate_group").isNotNull()).count() == 0


def test_unusual_and_trend_run(processed):
    assert an.monthly_trend(processed).filter(F.col("months") < 2).count() == 0
    u = an.unusual_transactions(processed).collect()
    assert all(r["score"] > 3.5 and r["mad"] > 0 for r in u)


def test_sort_ledger_and_union(spark):
    import datetime as dt
    from decimal import Decimal
    from ledgerlens.operators.reports import sort_ledger, union_ledgers
    d = dt.datetime(2024, 3, 5)
    a = spark.createDataFrame([("f2", 2, d, Decimal("1.00")), ("f1", 9, d, Decimal("2.00")),
                               ("f1", 3, None, Decimal("3.00")), ("f1", 1, d + dt.timedelta(days=1), None)],
                              "source_file string, txn_id long, date timestamp_ntz, amount decimal(18,4)")
    b = spark.createDataFrame([("f3", 1, d, "note"), ("f3", 1, d, "note")],
                              "source_file string, txn_id long, date timestamp_ntz, description string")
    both = union_ledgers(a, b)
    assert both.count() == 6 and "description" in both.columns and "amount" in both.columns
    order = [(r.source_file, r.txn_id) for r in sort_ledger(both).collect()]
    assert order == [("f1", 3), ("f1", 9), ("f2", 2), ("f3", 1), ("f3", 1), ("f1", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_tables_writes_every_output(spark, scale):
    from conftest import data_dir
    from ledgerlens.plans import outputs
    found = {r["output"]: r for r in outputs.report_tables(spark, data_dir(scale)).collect()}
    assert set(found) == {*outputs.REPORTS, "duplicates", "unique", "export_csv", "export_json", "export_workbooks", "export_text"}
    whole = found["duplicates"]["rows"] + found["unique"]["rows"]
    assert found["export_csv"]["rows"] == found["export_json"]["rows"] == whole > 0
    assert found["export_text"]["rows"] == found["summary_net"]["rows"] == spark.read.parquet(found["summary_net"]["path"]).count()


def test_unknown_export_format_is_refused(spark, tiny_dir):
    from ledgerlens.plans import outputs
    with pytest.raises(ValueError, match="pdf"):
        outputs.report_tables(spark, tiny_dir, formats=["csv", "pdf"])
