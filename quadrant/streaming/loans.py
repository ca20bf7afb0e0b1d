"""The loan table, kept current from a stream of issue and return events.

A loan has two events, which may come in any order and years apart, so the first
to come is kept until the other arrives.  The stored table is that memory: it has
one row per loan, which each event fills in part.  It is bucketed by loan id.  Ids
rise with time, so a micro-batch mostly touches the newest buckets and the few
that hold books coming back, and rewrites only those.

Events are the same however often they are repeated: a row keeps one value per
column.  A stop loses and repeats nothing, since each micro-batch starts from the
table as its predecessor left it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.sources.buckets import BucketedTable

EVENT_SCHEMA = T.StructType([
    T.StructField("event", T.StringType()), T.StructField("id", T.LongType()), T.StructField("book_id", T.LongType()),
    T.StructField("member_id", T.LongType()), T.StructField("event_date", T.DateType())])

_STORED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("issued", T.BooleanType()), T.StructField("book_id", T.LongType()),
    T.StructField("member_id", T.LongType()), T.StructField("loan_date", T.DateType()), T.StructField("returned_date", T.DateType())])

#: Loan ids in a bucket: some 20 MB of Parquet.
BUCKET_IDS = 1_000_000


def _table(spark: SparkSession, sink: str, bucket_ids: int) -> BucketedTable:
    return BucketedTable(spark, sink, _STORED, F.expr(f"id DIV {bucket_ids}"))


def _land_events(batch: DataFrame, batch_id: int, sink: str, bucket_ids: int) -> None:
    """Fill in the rows of the batch's loans."""
    table = _table(batch.sparkSession, sink, bucket_ids)
    issue = F.col("event") == "issue"
    rows = batch.where("id IS NOT NULL AND event IN ('issue', 'return')").select(
        "id", issue.alias("issued"), F.when(issue, F.col("book_id")).alias("book_id"), F.when(issue, F.col("member_id")).alias("member_id"),
        F.when(issue, F.col("event_date")).alias("loan_date"), F.when(~issue, F.col("event_date")).alias("returned_date"))
    stored = table.read(batch_id - 1, buckets=table.buckets_of(rows))
    loans = (rows.union(stored).repartition(table.bucket).groupBy(table.bucket, "id")
             .agg(*[F.max(c).alias(c) for c in _STORED.names if c != "id"]))
    table.replace(loans, batch_id)


def current_loans(spark: SparkSession, sink: str, bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """``id, book_id, member_id, loan_date, returned_date`` of every issued loan, as
    the last complete micro-batch left them."""
    return _table(spark, sink, bucket_ids).read().where("issued").drop("issued")


def early_returns(spark: SparkSession, sink: str, bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """``id, returned_date`` of returns that still wait for their issue event."""
    return _table(spark, sink, bucket_ids).read().where("NOT issued").select("id", "returned_date")


def follow_loans(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                 bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Bring the loan table at ``sink`` up to date with the events under ``source``
    and return it.

    Events are Parquet files of ``event`` ('issue' or 'return'), ``id``,
    ``book_id``, ``member_id`` and ``event_date``.  Events without an id or of
    another kind are ignored.  ``sink`` and ``checkpoint`` belong together, and
    ``bucket_ids`` must stay as it is for a table.
    """
    events = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        events = events.option("maxFilesPerTrigger", files_per_batch)
    q = (events.parquet(source).writeStream
         .foreachBatch(partial(_land_events, sink=sink, bucket_ids=bucket_ids))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_loans(spark, sink, bucket_ids)
