"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "200",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC wall-clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_fallback_checkpoint_dir: str | None = None


def set_fallback_checkpoint_dir(path: str) -> None:
    """Folder to use only when a session names no ``spark.checkpoint.dir`` (local runs and tests)."""
    global _fallback_checkpoint_dir
    _fallback_checkpoint_dir = path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs that cut lineage or write intermediate tables put them here, so the
    data survives the loss of any executor. The folder must be set by the
    deployment (``spark.checkpoint.dir``); nothing machine-local is guessed.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and _fallback_checkpoint_dir and spark.sparkContext.master.partition("[")[0] == "local":
        path = _fallback_checkpoint_dir
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, survives the loss of any
    executor, and keeps the data columnar.
    """
    path = run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df``, marked for broadcast only if its counted rows are at most ``rows``.

    Meant for narrow staged tables, whose count comes from Parquet footers. A
    larger table stays unmarked, and joins shuffle it.
    """
    return F.broadcast(df) if df.count() <= rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, marked so that joins shuffle it and never broadcast it.

    Spark judges a table by the size of its files. Ledgers compress so well that
    a table of a few MB can fill gigabytes once the driver collects it for a broadcast.
    """
    return df.hint("merge")


def split_by_rows(df: DataFrame, key: list[str], rows: int) -> DataFrame:
    """``df`` in partitions of about ``rows`` rows, dealt out by ``key`` and sorted by it.

    Spark sizes partitions by compressed bytes, which say little about how long
    or how much memory a task needs. The split depends on the data alone, not on the cluster.
    """
    return df.repartition(max(1, -(-df.count() // rows)), *key).sortWithinPartitions(*key)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ledgerlens importable by Python workers that run its UDFs.

    When the shared checkpoint folder is a mounted file system, the package is
    zipped once per application into it and added with ``addPyFile``, so
    executors fetch the same code the driver runs. When the folder is remote
    storage (``hdfs://``, object stores), nothing is shipped: the deployment
    provides the package to executors, installed on their image or passed with
    ``--py-files`` at submit time.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{checkpoint_dir(spark)}/ledgerlens-code-{uuid.uuid4().hex[:8]}.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        _shipped.add(app)
        return
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(local)
    _shipped.add(app)
