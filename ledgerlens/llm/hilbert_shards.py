"""Shards cut from the Hilbert order of several metadata columns.

Each column is quantised to cells of about equally many rows, the cells' place
on a Hilbert curve orders the rows, and the order is cut into runs of equal row
count. Neighbours on the curve are close in every column, so each shard covers
a small box and readers that filter on any of the columns skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import staged
from ledgerlens.tables import columns_of, read_table

SHARDS = 8
BITS = 6
DIMENSIONS = ("source", "lang", "n_chars")
#: A row's place within its partition is in the low bits of monotonically_increasing_id.
PLACE_BITS = 33


def text_number(value: Column, shared: int) -> Column:
    """The six bytes after the first ``shared`` bytes of a string as a number that sorts like the string."""
    data = F.rpad(F.substring(F.hex(F.encode(value, "UTF-8")), 2 * shared + 1, 12), 12, "0")
    return F.conv(data, 16, 10).cast("double")


def cell_columns(docs: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """For each dimension, the number of its quantile limits that a row's value exceeds; null gives 0.

    A frequent value stands for many limits, so its neighbours lie as many cells apart.
    The driver gets the limits alone, fewer than 2 ** ``bits`` for each dimension.
    """
    kinds = dict(docs.dtypes)
    texts = [d for d in dimensions if kinds[d] == "string"]
    ends = docs.agg(F.lit(0), *[f(d) for d in texts for f in (F.min, F.max)]).first()[1:] if texts else []
    numbers = {d: F.col(d).cast("double") for d in dimensions if d not in texts}
    for i, d in enumerate(texts):
        low, high = ((x or "").encode() for x in ends[2 * i:2 * i + 2])
        shared = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        numbers[d] = text_number(F.col(d), shared)
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    limits = docs.agg(*[F.percentile_approx(numbers[d], steps, 10_000) for d in dimensions]).first()

    def cell(value: Column, found: list[float] | None) -> Column:
        values = F.array(*[F.lit(float(x)) for x in found or []]).cast("array<double>")
        return F.size(F.filter(values, lambda limit: limit < value)).cast("long")

    return [cell(numbers[d], found) for d, found in zip(dimensions, limits)]


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point whose coordinates have ``bits`` bits each.

    Skilling's transform (2004), folded over the bit planes from the highest
    down: the coordinates' lower bits are inverted or exchanged as the curve
    turns, then the planes are Gray-decoded and interleaved.
    """
    n = len(cells)

    def turn(state: Column, plane: Column) -> Column:
        x = [state[f"x{i}"] for i in range(n)]
        below = plane - 1
        first = x[0]
        after = []
        for i in range(n):
            is_set = x[i].bitwiseAND(plane) != 0
            swapped = (first.bitwiseXOR(x[i])).bitwiseAND(below)
            after.append(F.when(is_set, x[i]).otherwise(x[i].bitwiseXOR(swapped)) if i else x[0])
            first = F.when(is_set, first.bitwiseXOR(below)).otherwise(first.bitwiseXOR(swapped))
        return F.struct(first.alias("x0"), *[a.alias(f"x{i}") for i, a in enumerate(after) if i])

    start = F.struct(*[c.cast("long").alias(f"x{i}") for i, c in enumerate(cells)])
    planes = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)]).cast("array<long>")

    def interleave(state: Column) -> Column:
        gray = [state["x0"]]
        for i in range(1, n):
            gray.append(state[f"x{i}"].bitwiseXOR(gray[-1]))
        odd = F.lit(0).cast("long")
        for b in range(1, bits):
            odd = odd.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(1 << b).cast("long")) != 0, F.lit((1 << b) - 1).cast("long"))
                                 .otherwise(F.lit(0).cast("long")))
        place = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                place = place * 2 + F.shiftright(g.bitwiseXOR(odd), b).bitwiseAND(F.lit(1).cast("long"))
        return place

    return F.aggregate(planes, start, turn, interleave)


def placed_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order, and the row count ``total``.

    One range-partitioned sort gives each row a partition and a place in it; the
    partitions' row counts, one small row each, give the places before it.
    """
    placed = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACE_BITS)
    counts = [(r["part"], r["n"]) for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()]
    before, total = [], 0
    for number, n in sorted(counts):
        before.append((number, total))
        total += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(before, "part long, before long"))
    return placed.withColumn("part", part).join(starts, "part").select(
        *rows.columns, (F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + F.col("before")).alias("place"),
        F.lit(total).alias("total"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS,
                  bits: int = BITS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): the shard of every row and its gapless place in it.

    Row counts of shards differ by one at most. ``size`` is the text's UTF-8
    bytes plus 1, and a null text counts as empty. Rows without a dimension's
    value come first in that dimension. Rows of equal place are ordered by id
    and checksum; exact repeats each get a slot of their own.
    """
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                       hilbert_index(cell_columns(docs, list(dimensions), bits), bits).alias("curve"))
    numbered = placed_in_order(rows, "curve", "doc_id", "text_crc32")
    return _in_shards(numbered, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def _in_shards(numbered: DataFrame, shards: int) -> DataFrame:
    """Shard s takes the places from floor(s * total / shards) on."""
    shard = F.expr(f"cast(((place + 1) * {shards} - 1) div total as int)")
    return numbered.withColumn("shard", shard).withColumn("slot", F.expr(f"place - (shard * total) div {shards}"))


def shard_documents_of(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, laid out along the curve so that each file covers a small box of metadata.

    Rows are ranged by the curve first and by id next, so one common combination
    of values spreads over many tasks.
    """
    taken = F.struct(*columns_of(docs.drop("shard", "slot"))).alias("document")
    curve = hilbert_index(cell_columns(docs, list(DIMENSIONS), BITS), BITS)
    return _in_shards(placed_in_order(docs.select(taken, "doc_id", curve.alias("curve")), "curve", "doc_id"), shards) \
        .select("document.*", "shard", "slot")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of equal row count over the whole ``documents`` table."""
    shards = assign_shards(read_table(spark, base_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
