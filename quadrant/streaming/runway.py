"""The runway log as an append-only stream.

Records arrive in ``recorded_at`` order, most a minute after the operation
and some days late; a resend repeats a job id up to 48 hours after its first
record.  Three continuous jobs, each a Structured Streaming query with a
checkpoint and tables bucketed by day, so a stop and restart neither loses nor
repeats output, and a micro-batch reads only the days it needs, however many
batches came before:

* :func:`ingest_log` keeps the first record of every job id: each micro-batch
  drops the ids the job table already holds from the last 48 hours of
  ``recorded_at``, and commits its new jobs exactly once;
* :func:`hourly_arrivals` counts distinct jobs per queue and elapsed hour,
  appending the number of new jobs a micro-batch adds (job ids remembered
  for five days of ``recorded_at``), so no record is ever dropped as late;
  the count is the sum of the increments;
* :func:`assign_servers` replays each queue first come first served as the
  log streams in, keeping the servers' free times of every queue as state.  A
  job is emitted once no later record can arrive before it in (arrival, job
  id) order, which the stated bound on how late a record may be logged
  decides; :func:`late_records` lists the records that broke the bound.

Rows with a NULL ``job_id`` only move the newest ``recorded_at`` forward (a
heartbeat) and are otherwise ignored.
"""

from __future__ import annotations

import calendar
import time
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.operators import queues
from quadrant.sources.buckets import BucketedTable

LOG_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("queue_id", T.LongType()),
    T.StructField("flight_code", T.StringType()), T.StructField("arrival_us", T.LongType()),
    T.StructField("service_us", T.LongType()), T.StructField("recorded_at", T.TimestampType()),
])
HOUR_MS = 3_600_000
DAY_US = 24 * HOUR_MS * 1000
RESEND_WINDOW_MS = 48 * HOUR_MS
KEEP_HOUR_OPEN_MS = 5 * 24 * HOUR_MS
# Records are logged at most this long after their job's arrival (72 hours
# after completion, plus the time a job spends waiting and being served).
MAX_RECORD_DELAY_MS = 96 * HOUR_MS


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None
                    ) -> DataFrame:
    """The Parquet files landing under ``path`` as a stream of log records."""
    r = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _by_day(spark: SparkSession, folder: str, schema: T.StructType, micros: str = "unix_micros(recorded_at)") -> BucketedTable:
    """A table whose buckets are the days of ``micros``."""
    return BucketedTable(spark, folder, schema, F.expr(f"{micros} DIV {DAY_US}"))


def _recorded_since(table: BucketedTable, batch_id: int, micros: int) -> DataFrame:
    """What earlier batches stored, as far as it was recorded from ``micros`` on."""
    return table.read(batch_id - 1, since=micros // DAY_US).where(F.unix_micros("recorded_at") >= micros)


# ------------------------------------------------------------------ ingest

def _earliest_per_job(records: DataFrame) -> DataFrame:
    """The earliest record of each job id among ``records`` (ties broken by
    the other columns), as one hash aggregation with partial aggregation."""
    cols = [f.name for f in LOG_SCHEMA.fields]
    rest = [c for c in cols if c != "job_id"]
    order = F.struct("recorded_at", *rest)
    return (records.where(F.col("job_id").isNotNull()).groupBy("job_id")
            .agg(F.min_by(F.struct(*rest), order).alias("_r"))
            .select("job_id", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def _land_batch(batch: DataFrame, batch_id: int, sink: str, remember_ms: int) -> None:
    """Add the batch's new jobs to the table at ``sink`` exactly once.

    A job is new unless an earlier batch stored its id with a record at most
    ``remember_ms`` before this batch's earliest record: a resend follows its
    first record by at most that much.
    """
    jobs = _by_day(batch.sparkSession, sink, LOG_SCHEMA)
    first = _earliest_per_job(batch)
    oldest = first.agg(F.min(F.unix_micros("recorded_at"))).first()[0]
    if oldest is not None:
        first = first.join(_recorded_since(jobs, batch_id, oldest - 1000 * remember_ms).select("job_id"), "job_id", "left_anti")
    first = first.persist()
    try:
        jobs.extend(first, batch_id)
    finally:
        first.unpersist()


def ingest_log(spark: SparkSession, source: str, sink: str, checkpoint: str,
               files_per_batch: int | None = None,
               remember_ms: int = RESEND_WINDOW_MS) -> DataFrame:
    """Bring the clean job table at ``sink`` up to date with ``source`` and
    return it: one row per job id, its earliest record.

    Each micro-batch keeps its earliest record per job id (a JVM
    aggregation, no per-key Python) and drops ids the job table already
    holds from the last ``remember_ms`` of ``recorded_at``; progress is kept
    in ``checkpoint`` and every batch's rows are committed once under
    ``sink``; the two belong together.  So stops and restarts neither lose nor repeat a job.
    """
    q = (read_log_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(partial(_land_batch, sink=sink, remember_ms=remember_ms))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _by_day(spark, sink, LOG_SCHEMA).read()


# ------------------------------------------------------------ hourly counts

HOURLY_SCHEMA = T.StructType([T.StructField("queue_id", T.LongType()),
                              T.StructField("hour", T.LongType()),
                              T.StructField("new_jobs", T.LongType())])


HOUR_JOB_SCHEMA = T.StructType([T.StructField("queue_id", T.LongType()),
                                T.StructField("hour", T.LongType()),
                                T.StructField("job_id", T.LongType()),
                                T.StructField("recorded_at", T.TimestampType())])
_HOUR_KEY = ["queue_id", "hour", "job_id"]


def _increments(spark: SparkSession, sink: str) -> BucketedTable:
    return BucketedTable(spark, f"{sink}/increments", HOURLY_SCHEMA, F.expr("hour DIV 24"))


def _land_hours(batch: DataFrame, batch_id: int, sink: str, keep_open_ms: int) -> None:
    """Append the batch's newly seen (queue, hour, job) rows and the number
    each hour gains, exactly once.

    A job counts for an hour unless an earlier batch stored it for
    that hour with a record at most ``keep_open_ms`` before this batch's
    earliest record, so each hour's job ids are remembered for that long
    after its latest record and a record for an older hour still counts.
    Keys are compared null-safely, so a resend with no arrival time counts
    once.
    """
    spark = batch.sparkSession
    keyed = batch.where(F.col("job_id").isNotNull()).withColumn(
        "hour", F.floor(F.col("arrival_us") / 3_600_000_000).cast("bigint"))
    first = keyed.groupBy(*_HOUR_KEY).agg(F.min("recorded_at").alias("recorded_at"))
    oldest = first.agg(F.min(F.unix_micros("recorded_at"))).first()[0]
    jobs = _by_day(spark, f"{sink}/jobs", HOUR_JOB_SCHEMA)
    if oldest is not None:
        seen = _recorded_since(jobs, batch_id, oldest - 1000 * keep_open_ms).select(*[F.col(k).alias(f"_s_{k}") for k in _HOUR_KEY])
        first = first.join(seen, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in _HOUR_KEY]), "left_anti")
    new = first.persist()
    try:
        jobs.extend(new, batch_id)
        _increments(spark, sink).extend(new.groupBy("queue_id", "hour").agg(F.count(F.lit(1)).alias("new_jobs")), batch_id)
    finally:
        new.unpersist()


def hourly_arrivals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    files_per_batch: int | None = None,
                    keep_open_ms: int = KEEP_HOUR_OPEN_MS) -> DataFrame:
    """Bring the hourly increments at ``sink`` up to date and return arrivals
    per queue and elapsed hour of arrival (the sum of the increments).

    Each micro-batch finds its distinct (queue, hour, job) rows with a JVM
    aggregation and drops those already counted (see :func:`_land_hours`);
    progress is kept in ``checkpoint`` and each batch's rows are committed
    once, so a restart never counts a job twice and no record is dropped as
    late.
    """
    q = (read_log_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(partial(_land_hours, sink=sink, keep_open_ms=keep_open_ms))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _increments(spark, sink).read().groupBy("queue_id", "hour").agg(F.sum("new_jobs").alias("arrivals"))


# --------------------------------------------------------- streaming replay

ASSIGN_SCHEMA = T.StructType([
    T.StructField("queue_id", T.LongType()), T.StructField("job_id", T.LongType()),
    T.StructField("server", T.IntegerType()), T.StructField("start_us", T.LongType()),
    T.StructField("completion_us", T.LongType()), T.StructField("wait_us", T.LongType()),
])
FREE_SCHEMA = T.StructType([T.StructField("queue_id", T.LongType()), T.StructField("server", T.IntegerType()),
                            T.StructField("free_us", T.LongType())])
FRONTIER_SCHEMA = T.StructType([T.StructField("frontier_us", T.LongType())])
PLACED_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("placed", T.BooleanType()), T.StructField("late", T.BooleanType())])


def _assignment_tables(spark: SparkSession, sink: str) -> dict[str, BucketedTable]:
    """``jobs`` by the day of their record and, as far as their place was still open
    when they came, ``placed`` by the day of arrival; the ``assigned`` ones; and where
    the replay stands: ``free`` times of the servers and the ``frontier``."""
    return {"jobs": _by_day(spark, f"{sink}/jobs", PLACED_SCHEMA),
            "placed": _by_day(spark, f"{sink}/placed", PLACED_SCHEMA, "arrival_us"),
            "free": BucketedTable(spark, f"{sink}/free", FREE_SCHEMA, F.expr("queue_id DIV 100000")),
            "frontier": BucketedTable(spark, f"{sink}/frontier", FRONTIER_SCHEMA, F.lit(0)),
            "assigned": _by_day(spark, f"{sink}/assigned", ASSIGN_SCHEMA, "start_us")}


def _land_assignments(batch: DataFrame, batch_id: int, sink: str, servers: int, origin_us: int, max_delay_ms: int,
                      remember_ms: int) -> None:
    """Add the batch's new jobs, and the assignments that became final, exactly once.

    No record still to come arrived before the frontier, the newest record's
    time less the longest delay, so jobs that arrived between the last
    frontier and this one are replayed now.  The servers' free times enter
    the replay as jobs ahead of all others, one per server, that keep it busy
    until then; so a busy queue is split across tasks like any replay.  A new
    job from before the last frontier has lost its place and is only kept.
    Jobs that are final at once are replayed as they come; only the others are
    stored to wait for a later frontier.

    Everything is worked out from the tables as the previous batch left them, so
    a batch that was stopped between two tables is completed by its rerun.
    """
    spark = batch.sparkSession
    tables = _assignment_tables(spark, sink)
    if tables["assigned"].parts(batch_id) is not None:
        return
    oldest, newest = batch.agg(F.min(F.unix_micros("recorded_at")), F.max(F.unix_micros("recorded_at"))).first()
    settled = tables["frontier"].read(batch_id - 1).first()
    settled = settled[0] if settled else 0
    frontier = settled if newest is None else max(settled, newest - origin_us - 1000 * max_delay_ms)

    new = _earliest_per_job(batch.where("service_us IS NOT NULL"))
    if oldest is not None:
        new = new.join(_recorded_since(tables["jobs"], batch_id, oldest - 1000 * remember_ms).select("job_id"), "job_id", "left_anti")
    delay = F.unix_micros("recorded_at") - origin_us - F.col("arrival_us")
    new = new.withColumns({"placed": F.coalesce(F.col("arrival_us") >= settled, F.lit(False)),
                           "late": F.coalesce(delay > 1000 * max_delay_ms, F.lit(False))}).persist()
    replayed = None
    try:
        tables["jobs"].extend(new, batch_id)
        tables["placed"].extend(new.where(F.col("placed") & (F.col("arrival_us") >= frontier)), batch_id)
        free, assigned = (spark.createDataFrame([], schema) for schema in (FREE_SCHEMA, ASSIGN_SCHEMA))
        if frontier > settled:
            due = (tables["placed"].read(batch_id - 1, since=settled // DAY_US).unionByName(new.where("placed"))
                   .where((F.col("arrival_us") >= settled) & (F.col("arrival_us") < frontier)))
            busy = tables["free"].read(batch_id - 1).select(
                "queue_id", (F.col("server") - servers - 1).cast("long").alias("job_id"),
                F.lit(-1).cast("long").alias("arrival_us"), F.col("free_us").alias("service_us"))
            replayed = queues.assign_servers(due.select(*busy.columns).union(busy), servers).persist()
            free = replayed.groupBy("queue_id", "server").agg(F.max("completion_us").alias("free_us")).repartition(tables["free"].bucket)
            assigned = replayed.where("arrival_us >= 0").select(*ASSIGN_SCHEMA.fieldNames())
        tables["free"].replace(free, batch_id)
        tables["frontier"].replace(spark.createDataFrame([(frontier,)], FRONTIER_SCHEMA), batch_id)
        tables["assigned"].extend(assigned, batch_id)
    finally:
        new.unpersist()
        if replayed is not None:
            replayed.unpersist()


def assign_servers(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   servers: int = 2, origin: str = "2024-01-01", files_per_batch: int | None = None,
                   max_delay_ms: int = MAX_RECORD_DELAY_MS, remember_ms: int = RESEND_WINDOW_MS) -> DataFrame:
    """Bring the streamed assignments at ``sink`` up to date with ``source``
    and return them: every job once, when its place in (arrival, job id)
    order is final.

    Of a job's records with a known service time the first counts, in whatever
    queue.  ``origin`` is the UTC time that arrival offsets, which are not
    negative, count from.  Micro-batches must come in ``recorded_at`` order.
    """
    origin_us = calendar.timegm(time.strptime(origin, "%Y-%m-%d")) * 1_000_000
    q = (read_log_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(partial(_land_assignments, sink=sink, servers=servers, origin_us=origin_us,
                               max_delay_ms=max_delay_ms, remember_ms=remember_ms))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _assignment_tables(spark, sink)["assigned"].read()


def late_records(spark: SparkSession, sink: str) -> DataFrame:
    """Records of :func:`assign_servers` that came later than its bound allows.
    ``placed`` tells whether their job still found its place; the others, and
    jobs without an arrival time, are missing from the assignments."""
    return _assignment_tables(spark, sink)["jobs"].read().where(F.col("late") | ~F.col("placed")).drop("late")
