import datetime as dt
from decimal import Decimal

from ledgerlens.sources import statements as st

SHEETS = "file_path string, sheet_idx int, sheet_name string, headers array<string>"
ROWS = "file_path string, sheet_idx int, row_idx int, cells array<string>"


def make(spark, sheets, rows):
    return spark.createDataFrame(sheets, SHEETS), spark.createDataFrame(rows, ROWS)


def test_loader_workbook(spark):
    headers = ["Date", "Amount", "Description", "Account"]
    basic = [["2024-01-01", "100.50", "GROCERY STORE", "Checking"],
             ["2024-01-02", "-25.75", "ATM WITHDRAWAL", "Checking"],
             ["2024-01-03", "200.00", "SALARY DEPOSIT", "Checking"]]
    sheets, rows = make(spark, [("f.xlsx", 0, "Checking", headers), ("f.xlsx", 1, "Savings", headers),
                                ("f.xlsx", 2, "TransactionCategories", ["Category"])],
                        [("f.xlsx", s, i + 1, c) for s in (0, 1) for i, c in enumerate(basic)]
                        + [("f.xlsx", 2, 1, ["Food"])])
    ledger = st.ingest_statements(sheets, rows).orderBy("txn_id").collect()
    assert len(ledger) == 6
    assert ledger[0]["description"] == "GROCERY STORE"
    assert {r["account"] for r in ledger[3:]} == {"Savings"}
    assert ledger[3]["txn_id"] == (1 << 32) + 1


def test_header_aliases_and_quirks(spark):
    sheets, _ = make(spark, [
        ("f", 0, "A", ["Posting Date", "Transaction Amount", "Memo"]),
        ("f", 1, "B", ["Trans Date", "Amount", "Transaction Details"]),
        ("f", 2, "C", ["Date", "Debit", "Credit", "Memo"]),
        ("f", 3, "D", [" DATE ", None, "details", "Account"]),
        ("f", 4, "x categories", ["Date", "Amount"]),
    ], [])
    m = {r["sheet_idx"]: r for r in st.map_columns(sheets).collect()}
    assert (m[0]["date_col"], m[0]["amount_col"], m[0]["description_col"]) == (0, 1, 2)
    assert (m[1]["date_col"], m[1]["amount_col"], m[1]["description_col"]) == (0, 1, 2)
    assert m[2]["amount_col"] == 1 and m[2]["amount_header"] == "debit"
    # With no amount header, 'account' scores 77 against 'amount' and is chosen.
    assert m[3]["date_header"] == "date" and m[3]["amount_header"] == "account"
    assert 4 not in m


def test_rejects_with_first_reason(spark):
    sheets, rows = make(spark, [("f", 0, "S", ["Date", "Amount", "Description"]),
                                ("f", 1, "T", ["Memo", "Amount"]),
                                ("f", 2, "U", ["Date", "Memo"])],
                        [("f", 0, 1, ["2024-01-01", "1.00", "ok"]),
                         ("f", 0, 2, [None, "1.00", "x"]),
                         ("f", 0, 3, ["2024-02-30", "1.00", "x"]),
                         ("f", 0, 4, ["2024-01-01", "  ", "x"]),
                         ("f", 0, 5, ["2024-01-01", "12d", "x"]),
                         ("f", 0, 6, ["2024-01-01"]),
                         ("f", 0, 7, ["2024-01-01", "0", None]),
                         ("f", 1, 1, ["x", "1"]),
                         ("f", 2, 1, ["2024-01-01", "x"])])
    classified = st.classify_rows(sheets, rows)
    reasons = {(r["sheet_idx"], r["row_idx"]): r["reason"] for r in st.to_rejects(classified).collect()}
    assert reasons == {(0, 2): "missing_date", (0, 3): "bad_date", (0, 4): "missing_amount",
                       (0, 5): "bad_amount", (0, 6): "missing_amount", (1, 1): "no_date_column",
                       (2, 1): "no_amount_column"}
    kept = st.to_ledger(classified).orderBy("txn_id").collect()
    assert [(r["txn_id"], r["amount"], r["description"]) for r in kept] == [
        (1, Decimal("1.0000"), "ok"), (7, Decimal("0.0000"), "")]
    assert kept[0]["date"] == dt.datetime(2024, 1, 1)


def test_raw_map_keeps_first_of_repeated_headers(spark):
    sheets, rows = make(spark, [("f", 0, "S", ["Date", "Memo", "Memo", None])],
                        [("f", 0, 1, ["2024-01-01", "a", "b", "c"])])
    raw = st.raw_cells_map(sheets, rows).first()["raw"]
    assert raw == {"Date": "2024-01-01", "Memo": "a"}


def test_ledger_parses_each_cell_once(spark, tiny_dir, capsys):
    from ledgerlens.tables import statement_tables
    _, sheets, rows = statement_tables(spark, tiny_dir)
    capsys.readouterr()
    st.ingest_statements(sheets, rows).explain()
    assert capsys.readouterr().out.count("[eE][+-]?") == 1
