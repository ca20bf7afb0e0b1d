"""Tables in buckets, kept current by numbered batches.

A batch replaces or extends the buckets that its rows fall into; all others keep
their files.  Batches are numbered 0, 1, 2, ... without gaps, as Structured
Streaming numbers its micro-batches, and each leaves a record of the whole table:
the files of every bucket.  So a batch reads its predecessor's record alone,
however many came before, and a reader finds the newest record with a few look-ups.

What batches add to a bucket is merged like a binary counter: two parts of as
many batches each become one.  A bucket extended n times has about log n parts,
and each of its rows was rewritten about log n times.

A batch counts once its record is complete.  One that a stop cut short leaves no
trace in the table, and a committed one is not written again.  Nothing is ever
overwritten or removed, so earlier states of the table stay readable.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD = "attempt string, entries long, bucket long, parts array<struct<path: string, batches: long>>"
_BUCKET = "_bucket"


class BucketedTable:
    """A table of ``schema`` under ``folder``; ``bucket`` gives a row's bucket as a
    whole number."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, bucket: Column):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.bucket = F.coalesce(bucket.cast("long"), F.lit(-1)).alias(_BUCKET)

    def _record(self, batch: int) -> str:
        return f"{self.folder}/_batches/{batch:012d}"

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _begun(self, batch: int) -> bool:
        files, path = self._path(self._record(batch))
        return files.exists(path)

    def parts(self, batch: int) -> dict[int, list[tuple[str, int]]] | None:
        """Of every bucket after ``batch`` the folders and how many batches each
        holds, or None if ``batch`` is not committed.  Before batch 0 there are no
        buckets."""
        if batch < 0:
            return {}
        if not self._begun(batch):
            return None
        attempts = defaultdict(list)
        for r in self.spark.read.schema(_RECORD).option("recursiveFileLookup", True).json(self._record(batch)).collect():
            if r.entries is not None:
                attempts[r.attempt].append(r)
        for _, rows in sorted(attempts.items()):
            if len(rows) == rows[0].entries:
                return {r.bucket: [(p.path, p.batches) for p in r.parts] for r in rows if r.bucket is not None}
        return None

    def last_batch(self) -> int:
        """The number of the newest committed batch, -1 if there is none."""
        bound = 1
        while self._begun(bound - 1):
            bound *= 2
        low, high = bound // 2, bound - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self._begun(middle) else (low, middle)
        return low - 1 if self.parts(low - 1) is not None else low - 2

    def _load(self, parts: list[tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[path for path, _ in parts])

    def read(self, batch: int | None = None, since: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The table after ``batch``, by default the newest; only the buckets from
        ``since`` on, or only ``buckets``, if given."""
        batch = self.last_batch() if batch is None else batch
        found = self.parts(batch)
        if found is None:
            raise ValueError(f"batch {batch} of {self.folder} is not committed")
        return self._load([p for b, ps in found.items() for p in ps
                           if (since is None or b >= since) and (buckets is None or b in buckets)])

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self.bucket).distinct().collect()}

    def _commit(self, batch: int, parts: dict[int, list[tuple[str, int]]]) -> None:
        attempt = uuid.uuid4().hex[:8]
        rows = [(attempt, len(parts) + 1, b, ps) for b, ps in parts.items()] + [(attempt, len(parts) + 1, None, [])]
        self.spark.createDataFrame(rows, _RECORD).coalesce(1).write.json(f"{self._record(batch)}/{attempt}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self.bucket)

    def _write(self, rows: DataFrame, batch: int) -> dict[int, str]:
        """Writes ``rows``, which know their bucket, and tells the folder of each of their buckets."""
        folder = f"{self.folder}/rows/{batch:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(_BUCKET).parquet(folder)
        files, path = self._path(folder)
        names = [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()]
        return {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith(f"{_BUCKET}=")}

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Commit ``batch``: ``rows`` take the place of all that their buckets held.
        Rows of one bucket should lie in one partition, or few."""
        before = self.parts(batch - 1)
        if self.parts(batch) is None:
            self._commit(batch, before | {b: [(path, 1)] for b, path in self._write(self._placed(rows), batch).items()})

    def extend(self, rows: DataFrame, batch: int) -> None:
        """Commit ``batch``: ``rows``, which are read twice, join their buckets."""
        before = self.parts(batch - 1)
        if self.parts(batch) is not None:
            return
        after, merged = dict(before), []
        touched = self.buckets_of(rows)
        for b in touched:
            kept, size = list(before.get(b, [])), 1
            while kept and kept[-1][1] <= size:
                merged.append(kept.pop())
                size += merged[-1][1]
            after[b] = [*kept, ("", size)]
        if touched:
            together = rows.select(*self.schema.names).union(self._load(merged)) if merged else rows
            for b, path in self._write(self._placed(together).hint("rebalance", _BUCKET), batch).items():
                after[b][-1] = (path, after[b][-1][1])
        self._commit(batch, after)
