"""A versioned folder of output tables that never deletes anything.

Each run writes its tables into fresh sub-folders and, only after every table
is written, appends a small commit record.  Readers take the newest commit, so
a rerun after a stop replaces the previous outputs as a whole, a stopped run
(no commit) is invisible, and nothing is appended twice.  No path is ever
overwritten or removed, so a mistaken output folder cannot destroy data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Run:
    """One run's outputs under ``out_dir``: tables are written one by one
    into fresh folders and become visible together at :meth:`commit`."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{self.out_dir}/{name}/run-{self.run}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self.paths[name] = path
        return path

    def commit(self) -> dict[str, str]:
        record = self.spark.createDataFrame(
            [(self.run, n, p) for n, p in self.paths.items()],
            "run string, table_name string, path string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.out_dir}/_commits/{self.run}")
        return dict(self.paths)


def write_tables(tables: dict[str, DataFrame], out_dir: str,
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each DataFrame to ``out_dir/<name>/run-<id>`` as Parquet, then
    commit the run.  Returns the written paths."""
    if not tables:
        return {}
    run = Run(next(iter(tables.values())).sparkSession, out_dir)
    for name, df in tables.items():
        run.write(name, df, (partition_by or {}).get(name))
    return run.commit()


_RECORD = "batch string, attempt string, name string, path string, names long"


def _records(spark: SparkSession, folder: str) -> dict[str, dict[str, str]]:
    """Paths by name of every batch with a complete commit record below
    ``folder``.  A record that a stop cut short does not count; of two complete
    ones the first in attempt order does."""
    if not _exists(spark, folder):
        return {}
    attempts: dict[tuple[str, str], dict[str, str]] = {}
    wanted = {}
    for r in spark.read.schema(_RECORD).option("recursiveFileLookup", True).json(folder).collect():
        if r.names is not None:
            attempts.setdefault((r.batch, r.attempt), {})[r.name] = r.path
            wanted[r.batch, r.attempt] = r.names
    done: dict[str, dict[str, str]] = {}
    for key in sorted(attempts):
        if len(attempts[key]) == wanted[key]:
            done.setdefault(key[0], attempts[key])
    return done


def committed_batch(spark: SparkSession, table_dir: str, batch_key: str) -> dict[str, str] | None:
    """Paths written by batch ``batch_key`` under ``table_dir`` if that batch
    was committed, else None."""
    return _records(spark, f"{table_dir.rstrip('/')}/_batches/{batch_key}").get(batch_key)


def append_once(frames: dict[str, DataFrame], table_dir: str, batch_key: str) -> dict[str, str]:
    """Append a batch of DataFrames under ``table_dir`` exactly once.

    Frames and commit record go to fresh folders for each attempt, and the
    batch counts only once a complete record can be read.  So a rerun after a
    stop writes nothing if the batch was committed, and all of it if a record
    was only begun.  Returns
    the committed paths (the earlier ones on a rerun).
    """
    spark = next(iter(frames.values())).sparkSession
    table_dir = table_dir.rstrip("/")
    done = committed_batch(spark, table_dir, batch_key)
    if done is not None:
        return done
    attempt = uuid.uuid4().hex[:8]
    paths = {}
    for name, df in frames.items():
        path = f"{table_dir}/{name}/{batch_key}-{attempt}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    spark.createDataFrame([(batch_key, attempt, n, p, len(paths)) for n, p in paths.items()], _RECORD) \
        .coalesce(1).write.mode("errorifexists").json(f"{table_dir}/_batches/{batch_key}/{attempt}")
    return committed_batch(spark, table_dir, batch_key)


def read_appended(spark: SparkSession, table_dir: str, name: str, base: DataFrame) -> DataFrame:
    """``base`` plus the ``name`` frames of every committed batch under
    ``table_dir``."""
    table_dir = table_dir.rstrip("/")
    paths = [p[name] for p in _records(spark, f"{table_dir}/_batches").values() if name in p]
    if not paths:
        return base
    return base.unionByName(spark.read.schema(base.schema).parquet(*paths))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def latest_paths(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Table paths of the newest committed run under ``out_dir``."""
    commits = spark.read.schema("run string, table_name string, path string") \
        .json(f"{out_dir.rstrip('/')}/_commits/*")
    newest = commits.agg(F.max("run")).first()[0]
    if newest is None:
        return {}
    return {r.table_name: r.path for r in commits.where(F.col("run") == newest).collect()}


def read_latest(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest committed run under ``out_dir``."""
    return {n: spark.read.parquet(p) for n, p in latest_paths(spark, out_dir).items()}
