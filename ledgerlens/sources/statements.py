"""Statement ingest: from raw sheets and rows to one typed ledger.

Decoded workbooks arrive as three tables: the file listing, one row per sheet
with its header row, and one row per data row with its cells as text. Ingest

1. skips lookup sheets (names ending in "categories"),
2. maps, per sheet, which column gives the date, the amount and the
   description, by fuzzy-matching headers against known aliases,
3. parses the mapped cells, keeping good rows in the ledger and sending the
   others to a quarantine with the first reason that applies.

Header matching runs once per distinct header text, not per row, and the
per-row work is one projection over a join of rows to their sheet's mapping.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.parse import prefix_amount, strict_amount, with_parsed_date
from ledgerlens.functions.similarity import with_ratio
from ledgerlens.functions.text import clean_description

# Header aliases per ledger field, in matching order.
FIELD_ALIASES = (
    ("date", ("date", "posting date", "transaction date", "trans date")),
    ("amount", ("amount", "transaction amount", "debit", "credit")),
    ("description", ("description", "memo", "details", "transaction details")),
)
HEADER_MIN_RATIO = 70
LOOKUP_SHEET_SUFFIX = "categories"

LEDGER_COLUMNS = ("source_file", "txn_id", "date", "amount", "description", "account", "source_sheet")

REJECT_REASONS = ("no_date_column", "no_amount_column", "missing_date", "bad_date",
                  "missing_amount", "bad_amount")


def is_lookup_sheet(sheet_name: Column, match: str = "suffix") -> Column:
    """Lookup sheets hold category lists, not transactions."""
    name = F.lower(sheet_name)
    if match == "contains":
        return name.contains(LOOKUP_SHEET_SUFFIX)
    return name.endswith(LOOKUP_SHEET_SUFFIX)


def transaction_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets that hold transactions; (file_path, sheet_idx) identifies a sheet."""
    return sheets.filter(~is_lookup_sheet(F.col("sheet_name")))


def _normalized_header(h: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(h, F.lit("")), r"^\s+|\s+$", ""))


def map_columns(sheets: DataFrame) -> DataFrame:
    """Per transaction sheet, the 0-based column of each field and its header.

    The ratio of a header to an alias is 200 * LCS / (total length), rounded
    half to even. A field takes the column with the strictly highest ratio
    above 70; ties go to the earlier alias, then the earlier column.
    """
    return choose_columns(transaction_sheets(sheets), _normalized_header(F.col("raw")),
                          lambda pairs: with_ratio(pairs, "header", "alias").filter(F.col("ratio") > HEADER_MIN_RATIO))


def choose_columns(sheets: DataFrame, header: Column, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per sheet, the column of each field whose header scores highest.

    ``header`` is the text to compare, from the column ``raw``. ``score`` takes
    pairs (header, alias), each distinct header with every known alias, and keeps
    those that match, with their ``ratio``.
    """
    cols = (sheets.select("file_path", "sheet_idx", F.posexplode("headers").alias("pos", "raw"))
            .select("file_path", "sheet_idx", "pos", header.alias("header")))
    aliases = F.array(*[F.struct(F.lit(field).alias("field"), F.lit(i).alias("alias_idx"), F.lit(alias).alias("alias"))
                        for field, names in FIELD_ALIASES for i, alias in enumerate(names)])
    scored = score(cols.select("header").distinct().select("header", F.inline(aliases)))
    best = (cols.join(scored, "header")
            .groupBy("file_path", "sheet_idx", "field")
            .agg(F.max_by(F.struct("pos", "header"),
                          F.struct(F.col("ratio"), -F.col("alias_idx"), -F.col("pos"))).alias("best")))
    pivoted = (best.groupBy("file_path", "sheet_idx")
               .pivot("field", [f for f, _ in FIELD_ALIASES])
               .agg(F.first("best")))
    out = sheets.select("file_path", "sheet_idx").join(pivoted, ["file_path", "sheet_idx"], "left")
    select = [F.col("file_path"), F.col("sheet_idx")]
    for field, _ in FIELD_ALIASES:
        select += [F.col(f"`{field}`.pos").cast("int").alias(f"{field}_col"),
                   F.col(f"`{field}`.header").alias(f"{field}_header")]
    return out.select(*select)


def _cell(cells: Column, col: Column) -> Column:
    return F.when(col.isNotNull(), F.try_element_at(cells, col + 1))


def mapped_rows(sheets: DataFrame, rows: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Rows of transaction sheets with their mapped date, amount and description cells."""
    mapping = (map_columns(sheets) if mapping is None else mapping).join(
        transaction_sheets(sheets).select("file_path", "sheet_idx", "sheet_name"), ["file_path", "sheet_idx"])
    joined = rows.join(mapping, ["file_path", "sheet_idx"])
    return joined.select(
        "file_path", "sheet_idx", "row_idx", "cells", "sheet_name",
        "date_col", "amount_col", "description_col",
        _cell(F.col("cells"), F.col("date_col")).alias("date_cell"),
        _cell(F.col("cells"), F.col("amount_col")).alias("amount_cell"),
        _cell(F.col("cells"), F.col("description_col")).alias("description_cell"),
    )


def _is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def classify_rows(sheets: DataFrame, rows: DataFrame, mapping: DataFrame | None = None,
                  parse_amount: Callable[[Column], Column] = strict_amount) -> DataFrame:
    """Mapped rows with parsed values and the first reject reason (null when kept).

    ``mapping`` takes the place of ``map_columns`` where columns are chosen otherwise.
    """
    m = with_parsed_date(mapped_rows(sheets, rows, mapping), "date_cell", "parsed_date")
    # Filters on the reason read the generated columns; on plain ones Spark would parse each cell again for the filter.
    parsed = F.inline(F.array(F.struct(F.col("parsed_date").alias("date"), parse_amount(F.col("amount_cell")).alias("amount"))))
    m = m.select("*", parsed).drop("parsed_date")
    reason = (F.when(F.col("date_col").isNull(), "no_date_column")
              .when(F.col("amount_col").isNull(), "no_amount_column")
              .when(_is_blank(F.col("date_cell")), "missing_date")
              .when(F.col("date").isNull(), "bad_date")
              .when(_is_blank(F.col("amount_cell")), "missing_amount")
              .when(F.col("amount").isNull(), "bad_amount"))
    return m.withColumn("reason", reason)


def to_ledger(classified: DataFrame, *more: Column) -> DataFrame:
    """Kept rows in the ledger schema, with further columns of the mapped rows if asked for."""
    return (classified.filter(F.col("reason").isNull())
            .select(F.col("file_path").alias("source_file"),
                    (F.col("sheet_idx").cast("bigint") * F.lit(1 << 32) + F.col("row_idx")).alias("txn_id"),
                    F.col("date"),
                    F.col("amount"),
                    F.coalesce(clean_description(F.col("description_cell")), F.lit("")).alias("description"),
                    F.col("sheet_name").alias("account"),
                    F.col("sheet_name").alias("source_sheet"), *more))


def to_rejects(classified: DataFrame) -> DataFrame:
    """The quarantine: rows the ledger drops, with their reason and cells as given."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("file_path", "sheet_idx", "row_idx", "reason", "cells"))


def ingest_statements(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """The typed ledger of every usable transaction row."""
    return to_ledger(classify_rows(sheets, rows))


def split_rejects(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    return to_rejects(classify_rows(sheets, rows))


def raw_cells_map(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """(source_file, txn_id, raw): the original row as a header-to-cell map.

    Headers are taken as typed; for a repeated header the first occurrence
    wins, and null headers are left out.
    """
    s = transaction_sheets(sheets).select("file_path", "sheet_idx", "headers")
    j = rows.join(s, ["file_path", "sheet_idx"])
    pairs = F.arrays_zip(F.col("headers"), F.col("cells"))
    firsts = F.filter(pairs, lambda e, i: e["headers"].isNotNull()
                      & (F.array_position(F.col("headers"), e["headers"]) == i + 1))
    raw = F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["headers"], e["cells"])))
    return j.select(F.col("file_path").alias("source_file"),
                    (F.col("sheet_idx").cast("bigint") * F.lit(1 << 32) + F.col("row_idx")).alias("txn_id"),
                    raw.alias("raw"))


def coerce_date_formats(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Every distinct trimmed date text of mapped date columns, with the format that parsed it."""
    m = mapped_rows(sheets, rows).filter(F.col("date_cell").isNotNull())
    values = m.select(F.trim("date_cell").alias("value")).distinct()
    return with_parsed_date(values, "value", "parsed", "fmt")


def coerce_amounts_prefix(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Every distinct amount text with its lenient (prefix) and strict parse."""
    m = mapped_rows(sheets, rows).filter(F.col("amount_cell").isNotNull())
    values = m.select(F.col("amount_cell").alias("value")).distinct()
    return values.select("value", prefix_amount(F.col("value")).alias("amount"),
                         strict_amount(F.col("value")).alias("strict"))


def data_quality_report(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file, rows kept and rows rejected for each reason, with shares."""
    c = classify_rows(sheets, rows)
    counts = (c.groupBy("file_path", F.coalesce("reason", F.lit("kept")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("file_path"))
    return counts.select("file_path", "outcome", "n", (F.col("n") / total).alias("share"))
