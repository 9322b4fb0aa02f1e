"""Global ranking without gathering a table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import staged


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append a 1-based position in ``order`` (which must be a total order).

    The table is range-partitioned by the sort, each partition is counted, and
    each row's position is its partition's offset plus its place inside it, so
    no single task sees more than one partition.
    """
    # The high bits of the id name the partition, the low bits the place in it.
    ordered = staged(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()
    before, total = [], 1
    for row in sorted(counts):
        before.append((row["part"], total))
        total += row["n"]
    starts = F.broadcast(df.sparkSession.createDataFrame(before, "_part long, _before long"))
    place = F.col(name).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    return ordered.join(starts, part == F.col("_part")).select(*df.columns, place.alias(name))
