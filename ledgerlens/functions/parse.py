"""Typed values from statement cell text: dates and amounts.

Dates are matched against a fixed, ordered list of layouts; the first layout
whose pattern matches the whole text and yields a valid calendar date wins.
Everything is built from regular expressions and ``try_make_timestamp_ntz`` so
the result is a wall-clock timestamp whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted date layouts, in the order they are tried. Each is recognised by
# the text's shape (digits written as 9): (format text, shapes, positions of
# year, month and day among the numeric parts, whether a time follows).
_MD = ("9", "99")
DATE_FORMATS = (
    ("yyyy-MM-dd", ("9999-99-99",), (1, 2, 3), False),
    ("yyyy-MM-dd HH:mm:ss", ("9999-99-99 99:99:99",), (1, 2, 3), True),
    ("yyyy-MM-dd'T'HH:mm:ss", ("9999-99-99T99:99:99",), (1, 2, 3), True),
    ("M/d/yyyy", tuple(f"{m}/{d}/9999" for m in _MD for d in _MD), (3, 1, 2), False),
    ("M-d-yyyy", tuple(f"{m}-{d}-9999" for m in _MD for d in _MD), (3, 1, 2), False),
    ("d/M/yyyy", tuple(f"{d}/{m}/9999" for d in _MD for m in _MD), (3, 2, 1), False),
)

STRICT_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
NUMBER_PREFIX = r"^(?U)\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)"
AMOUNT_TYPE = "decimal(18,4)"


def date_text_parts(cell: Column) -> tuple[Column, Column]:
    """(shape, parts) of a date text: digits written as 9, and its numeric pieces."""
    text = F.trim(cell)
    return F.translate(text, "0123456789", "9999999999"), F.split(text, "[-/ T:]")


def parse_date_parts(shape: Column, parts: Column) -> Column:
    """struct(parsed timestamp_ntz, fmt string) from a date text's shape and parts."""
    def part(i):
        return F.element_at(parts, i).cast("int")

    attempts = []
    for fmt, shapes, (yi, mi, di), timed in DATE_FORMATS:
        if timed:
            h, mi_, s = part(4), part(5), part(6)
            built = F.when((h <= 23) & (mi_ <= 59) & (s <= 59),
                           F.try_make_timestamp_ntz(part(yi), part(mi), part(di), h, mi_, s))
        else:
            built = F.try_make_timestamp_ntz(part(yi), part(mi), part(di), F.lit(0), F.lit(0), F.lit(0))
        attempts.append((fmt, F.when(shape.isin(*shapes), built)))
    parsed = F.coalesce(*[a for _, a in attempts])
    fmt = F.coalesce(*[F.when(a.isNotNull(), F.lit(f)) for f, a in attempts])
    return F.struct(parsed.alias("parsed"), fmt.alias("fmt"))


def parse_date(cell: Column) -> Column:
    """struct(parsed timestamp_ntz, fmt string) of a trimmed date text.

    The text's shape (``translate`` of digits to 9) picks the candidate
    layouts; one split yields the numbers; ``try_make_timestamp_ntz`` rejects
    impossible dates such as 2024-02-30. No time zone is involved.
    """
    return parse_date_parts(*date_text_parts(cell))


def with_parsed_date(df: DataFrame, cell: str, out: str = "date", fmt: str | None = None) -> DataFrame:
    """``df`` with the parsed date of column ``cell`` (and its format, if ``fmt`` names a column).

    The shape and the split are computed once per row in their own projection,
    so each date layout tried reads them instead of splitting the text again.
    """
    shape, parts = date_text_parts(F.col(cell))
    staged = df.withColumn("__date_shape", shape).withColumn("__date_parts", parts)
    p = parse_date_parts(F.col("__date_shape"), F.col("__date_parts"))
    staged = staged.withColumn("__date", p)
    staged = staged.withColumn(out, F.col("__date.parsed"))
    if fmt:
        staged = staged.withColumn(fmt, F.col("__date.fmt"))
    return staged.drop("__date_shape", "__date_parts", "__date")


def strict_amount(cell: Column) -> Column:
    """The amount when the whole trimmed text is a finite decimal, else null."""
    text = F.trim(cell)
    return F.when(text.rlike(STRICT_NUMBER), text.try_cast(AMOUNT_TYPE))


def prefix_amount(cell: Column) -> Column:
    """Lenient amount: the longest numeric prefix after leading white space."""
    prefix = F.regexp_extract(cell, NUMBER_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast(AMOUNT_TYPE))
