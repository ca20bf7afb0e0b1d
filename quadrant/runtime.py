"""Session-level helpers shared by the jobs: scratch locations, size-checked
broadcasts and table loading."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so
    that every executor can read what another one wrote.  Raises when the
    session names no such folder: a machine-local fallback would break on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the SparkContext so that
    ``DataFrame.checkpoint()`` can be used, and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def in_bounded_parts(df: DataFrame, rows: int, *keys: str, part_rows: int = 500_000) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into parts of
    about ``part_rows``.  Adaptive execution sizes parts by their compressed bytes,
    which can be many millions of narrow rows; here a task's memory stays the
    same however large the table is."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // part_rows + 1), *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most
    ``max_rows`` rows; otherwise return it unchanged so the planner keeps a
    shuffle join.  Meant for code and status tables whose size is declared
    small but not enforced by the data."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
