import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.runtime import scratch_path
from quadrant.sources.buckets import BucketedTable
from quadrant.streaming import loans

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("word", T.StringType())])


def table(spark):
    return BucketedTable(spark, scratch_path(spark, "buckets"), SCHEMA, F.floor(F.col("n") / 10))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_extended_buckets_keep_few_parts_and_old_states(spark):
    t, want = table(spark), []
    assert t.last_batch() == -1 and rows_of(t.read()) == []
    for i in range(11):
        new = [(i, "a"), (100 + i // 10, "b")] if i != 5 else []
        want.append(sorted((want[-1] if want else []) + new, key=repr))
        t.extend(spark.createDataFrame(new, SCHEMA), i)
        assert t.last_batch() == i
    assert rows_of(t.read()) == want[-1] and rows_of(t.read(4)) == want[4]
    assert max(len(p) for p in t.parts(10).values()) <= 4
    assert {r.n for r in t.read(since=10).collect()} == {100, 101}


def test_a_batch_is_committed_once_and_as_a_whole(spark):
    t = table(spark)
    t.replace(spark.createDataFrame([(1, "a"), (11, "b")], SCHEMA), 0)
    t.replace(spark.createDataFrame([(2, "again")], SCHEMA), 0)
    assert rows_of(t.read()) == [(1, "a"), (11, "b")]
    # A record that a stop cut short, made up for the test.
    spark.range(1).selectExpr("'x' AS attempt", "3L AS entries", "0L AS bucket").write.json(f"{t._record(1)}/x")
    assert t.last_batch() == 0
    t.replace(spark.createDataFrame([(3, "c")], SCHEMA), 1)
    assert t.last_batch() == 1 and rows_of(t.read()) == [(11, "b"), (3, "c")]
    with pytest.raises(ValueError):
        t.read(7)


@pytest.mark.parametrize("cuts", [[], [3, 4, 50, 90]])
def test_loans_are_the_same_however_the_events_are_cut(spark, cuts):
    # Made-up events: returns before their issue, repeats, a return without an
    # issue, a loan without a member, and rows that are no events of a loan.
    rng, day = random.Random(3), dt.date(2024, 1, 1)
    want, events = [], [("return", 999, None, None, day), ("issue", None, 1, 1, day), ("lost", 5, 1, 1, day)]
    for i in range(60):
        loan = (i, i % 7, None if i == 8 else i % 5, day + dt.timedelta(i), None if i % 4 == 0 else day + dt.timedelta(2 * i - 9))
        want.append(loan)
        events.append(("issue", *loan[:4]))
        if loan[4]:
            events += [("return", i, None, None, loan[4])] * (1 + i % 2)
    rng.shuffle(events)
    source, sink, checkpoint = (scratch_path(spark, name) for name in ("events", "loans", "checkpoint"))
    bounds = [0, *cuts, len(events)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(events[a:b], loans.EVENT_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        got = loans.follow_loans(spark, source, sink, checkpoint, bucket_ids=25)
    assert rows_of(got) == sorted(want, key=repr)
    assert rows_of(loans.early_returns(spark, sink, 25)) == [(999, day)]
