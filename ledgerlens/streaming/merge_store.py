"""A stored table that micro-batches merge into, in any order and any number of times.

Each merge writes only the batch's own summary. Reading combines the summaries by
key. Now and then all of them are combined into one, so reading stays cheap and a
merge costs as much as its batch, not as the table. Since combining a summary twice
changes nothing, a batch replayed after a failure does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMPACT_EVERY = 16


class MergeStore:
    """Summaries under ``root``: ``part-N`` of one batch, ``full-N`` of all batches up to N.

    ``summarise`` turns a batch into rows of ``schema``; ``combine`` merges such rows
    by their key, and must not depend on their order or on repeats.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, summarise: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.summarise, self.combine, self.compact_every = summarise, combine, compact_every

    def _complete(self) -> list[tuple[int, str]]:
        """Number and name of each summary that was written to its end."""
        path_of = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path_of(self.root)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        names = [status.getPath().getName() for status in files.listStatus(root)]
        return sorted((int(name.partition("-")[2]), name) for name in names if files.exists(path_of(f"{self.root}/{name}/_SUCCESS")))

    def _live(self) -> list[tuple[int, str]]:
        """The latest full summary and the parts after it."""
        done = self._complete()
        full = max((number for number, name in done if name.startswith("full")), default=-1)
        return [(number, name) for number, name in done if number > full or name == f"full-{full:06d}"]

    def merge(self, batch: DataFrame) -> None:
        live = self._live()
        number = live[-1][0] + 1 if live else 0
        # A part without its success mark was cut short and is written anew.
        self.summarise(batch).write.mode("overwrite").parquet(f"{self.root}/part-{number:06d}")
        if len(live) + 1 >= self.compact_every:
            self.state().write.mode("overwrite").parquet(f"{self.root}/full-{number:06d}")

    def state(self) -> DataFrame:
        """One row per key, over all batches so far."""
        live = [f"{self.root}/{name}" for _, name in self._live()]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        return self.combine(self.spark.read.schema(self.schema).parquet(*live))
