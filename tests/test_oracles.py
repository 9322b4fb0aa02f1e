from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from ledgerlens.plans import jobs
from ledgerlens.sql import load
from tests_support import data_dir_of

ORACLES = {
    "admit_files": (jobs.admit_files, ["file_path"]),
    "description_rules": (jobs.description_rules, ["description"]),
    "validate_ledger": (jobs.validate_ledger, ["delivery_id", "auth_id"]),
    "upsert_card_ledger": (jobs.upsert_card_ledger, ["auth_id"]),
    "feed_monthly_spend": (jobs.feed_monthly_spend, ["account_id", "month"]),
}


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ("statement_files", "card_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame, key) -> list:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
        out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
        out[c] = out[c].map(lambda v: float(v) if isinstance(v, Decimal) else v)
        out[c] = out[c].map(lambda v: str(v) if v is not None else None)
    return sorted(out.itertuples(index=False, name=None), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, scale):
    fn, key = ORACLES[name]
    folder = data_dir_of(scale)
    got = fn(spark, folder).toPandas()
    want = run_duckdb(folder, load(name))
    assert list(got.columns) == list(want.columns)
    assert normalize(got, key) == normalize(want, key)
