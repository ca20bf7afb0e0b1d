"""Exact order-dependent scans over ordered groups, split across tasks.

Some per-group computations are sequential: a running sum, or replaying a
queue first come first served, where each job's start depends on every earlier
job.  A window or ``applyInPandas`` keyed by the group would put a whole group
in one task, and one group (a busy queue) may hold a large share of the data.

Instead the rows are range-partitioned on ``(group, order...)``: every task
holds a bounded, sorted, contiguous slice of the global order, and a hot group
spans many tasks.  Each task scans its slice from a carried-in state; the
state at the start of a slice that continues a group from the previous slice
comes from a small per-partition summary (one row per partition, independent
of the data size), chained on the driver.

* For associative scans (running sums) one summary pass and one output pass
  are exact.
* On a single server a slice's effect has a closed form: its last completion is
  the later of the carried free time plus all of its service, and what it
  reaches when started idle.  One summary pass is exact, however busy the queue.
* On more servers it has none.  Slices are replayed from a guess, guesses are
  replaced by the chained end states, and slices whose guess changed are
  replayed again, until no guess changes.  The fixed point is the exact replay
  (by induction over partitions); stable queues go idle often, after which a
  slice no longer depends on its start state, so two rounds usually suffice.
  A queue that never empties has to be replayed in order.  From the third round
  on, one task replays several neighbouring slices one after another, twice as
  many in every round, so such a queue takes some log2(slices) rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.runtime import ensure_checkpoint_dir

JOB_KEY = ["queue_id", "arrival_us", "job_id"]
SLICE = "_slice"


def order_by_range(df: DataFrame, keys: list[str],
                   partitions: int | None = None, pin: bool = True) -> DataFrame:
    """Range-partition ``df`` on ``keys``, sort each partition and checkpoint
    it to the shared checkpoint folder.

    Each row carries its slice number in ``_slice``.  With ``pin`` (for
    results read by several passes) the checkpoint pins the
    sampled range bounds, so every later pass sees the same slices, and cuts
    the lineage so a lost executor recomputes only from the checkpoint.  The
    slice number is stored rather than read from the task, whose partition
    index shifts when the plan is unioned with another.
    """
    cols = [F.col(k) for k in keys]
    parted = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    out = parted.sortWithinPartitions(*cols).withColumn(SLICE, F.spark_partition_id())
    if not pin:
        # A single pass reads each slice once; within one job the range
        # bounds are fixed, so nothing needs pinning.
        return out
    ensure_checkpoint_dir(df.sparkSession)
    return out.checkpoint(eager=True)


def before_slice(ordered: DataFrame, keys: list[str], last: Column, over_slices: Callable[[WindowSpec], Column]) -> DataFrame:
    """``ordered`` with ``_before``: what the other slices of a row's group
    pass on, from one row per group and slice.

    ``last`` sums up a group's rows in one slice as ``_end``; ``over_slices``
    takes the window of the group's slices in order and combines their ``_end``.
    """
    ends = ordered.groupBy(*keys, SLICE).agg(last.alias("_end"))
    ends = ends.withColumn("_before", over_slices(Window.partitionBy(*keys).orderBy(SLICE)))
    names = [*keys, SLICE]
    ends = ends.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(names)], "_before")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(names)])
    return ordered.join(ends, same).drop(*[f"_{i}" for i in range(len(names))])


# ---------------------------------------------------------------- queue replay

SUMMARY_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("first_queue", T.LongType()),
    T.StructField("last_queue", T.LongType()),
    T.StructField("last_rows", T.LongType()),
    T.StructField("last_service", T.LongType()),
    T.StructField("free", T.ArrayType(T.LongType())),
])

REPLAY_SCHEMA = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("arrival_us", T.LongType()),
    T.StructField("service_us", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("server", T.IntegerType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("completion_us", T.LongType()),
])


def _by_slice(batches):
    """Each batch cut where a new slice begins, with the slice's number."""
    for pdf in batches:
        pids = pdf[SLICE].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(pids)) + 1).tolist(), len(pids)]
        for i, j in zip(cuts, cuts[1:]):
            if i < j:
                yield int(pids[i]), pdf.iloc[i:j]


def _replay_slice(batches, servers: int, incoming: dict, emit: bool, heads: frozenset = frozenset()):
    """Replay sorted slices.  ``incoming[pid]`` is ``(queue_id, free
    times, jobs before)`` for a slice whose first queue began earlier.  It counts
    for the first slice of ``batches`` and for ``heads``; the others go on from the
    slice before them.

    Rows repeating the previous row's job id (resent log records) are
    skipped.  With ``emit`` the per-job rows are produced, otherwise one
    summary row for each slice.
    """
    def summary() -> pd.DataFrame:
        return pd.DataFrame({"pid": [pid], "rows": [rows], "first_queue": [first_q],
                             "last_queue": [cur_q], "last_rows": [piece_rows],
                             "last_service": [0], "free": [list(free)]})

    pid = cur_q = first_q = last_job = None
    free = [0] * servers
    seq = rows = piece_rows = 0
    for number, pdf in _by_slice(batches):
        if number != pid:
            if rows and not emit:
                yield summary()
            first_q = int(pdf["queue_id"].iloc[0])
            if pid is None or number in heads:
                cur_q, free, seq = incoming.get(number) or (None, [0] * servers, 0)
                free, last_job = list(free), None
            pid, rows, piece_rows = number, 0, 0
        q, j, arrival, service = (pdf[c].to_numpy(dtype=np.int64) for c in ("queue_id", "job_id", "arrival_us", "service_us"))
        kept = np.append((q[0], j[0]) != (cur_q, last_job), (q[1:] != q[:-1]) | (j[1:] != j[:-1]))
        last_job = j[-1]
        if not kept.all():
            q, j, arrival, service = (c[kept] for c in (q, j, arrival, service))
        if not len(q):
            continue
        server, starts, numbers = [], [], []
        cuts = [0, *(np.flatnonzero(np.diff(q)) + 1).tolist(), len(q)]
        for begin, end in zip(cuts, cuts[1:]):
            if q[begin] != cur_q:
                free = [0] * servers
                seq = piece_rows = 0
                cur_q = int(q[begin])
            for a, s in zip(arrival[begin:end].tolist(), service[begin:end].tolist()):
                start = min(free)
                k = free.index(start)
                if a > start:
                    start = a
                free[k] = start + s
                server.append(k + 1)
                starts.append(start)
            numbers.append(np.arange(seq + 1, seq + 1 + end - begin))
            seq, rows, piece_rows = (n + end - begin for n in (seq, rows, piece_rows))
        if emit:
            starts = np.asarray(starts, dtype=np.int64)
            yield pd.DataFrame({
                "queue_id": q, "job_id": j, "arrival_us": arrival, "service_us": service, "seq": np.concatenate(numbers),
                "server": np.asarray(server, dtype=np.int32), "start_us": starts, "completion_us": starts + service})
    if rows and not emit:
        yield summary()


def _replay_single(batches, incoming: dict, emit: bool):
    """:func:`_replay_slice` for one server, for all rows of a batch at once.

    The i-th completion is the service up to i plus the latest of the carried
    free time and, over the jobs up to i, arrival minus the service before it.
    """
    pid = first_q = None
    queue, free, seq, job, service = None, 0, 0, None, 0
    rows = 0
    for pdf in batches:
        if pdf.empty:
            continue
        if pid is None:
            pid = int(pdf[SLICE].iloc[0])
            first_q = int(pdf["queue_id"].iloc[0])
            if pid in incoming:
                queue, (free,), seq = incoming[pid]
        key = pdf[["queue_id", "job_id"]]
        again = (key == key.shift()).all(axis=1)
        again.iloc[0] = (int(key.iloc[0, 0]), int(key.iloc[0, 1])) == (queue, job)
        pdf = pdf[~again]
        if pdf.empty:
            continue
        q, s, a = pdf["queue_id"], pdf["service_us"], pdf["arrival_us"]
        head = (q == queue).to_numpy()
        done = s.groupby(q).cumsum()
        idle = (a - (done - s)).groupby(q).cummax()
        done = done + np.maximum(idle, np.where(head, free, 0))
        number = pdf.groupby("queue_id").cumcount() + 1 + np.where(head, seq, 0)
        last = q == q.iloc[-1]
        service = int(s[last].sum()) + (service if head[-1] else 0)
        queue, free, seq, job = int(q.iloc[-1]), int(done.iloc[-1]), int(number.iloc[-1]), int(pdf["job_id"].iloc[-1])
        rows += len(pdf)
        if emit:
            yield pdf[["queue_id", "job_id", "arrival_us", "service_us"]].assign(
                seq=number, server=np.int32(1), start_us=done - s, completion_us=done)
    if not emit and rows:
        yield pd.DataFrame({"pid": [pid], "rows": [rows], "first_queue": [first_q], "last_queue": [queue],
                            "last_rows": [seq], "last_service": [service], "free": [[free]]})


def _chain(summaries: dict, servers: int) -> dict:
    """Carry each slice's end state into the next slice of the same queue.
    For one server the summaries are those of slices started idle."""
    incoming = {}
    carry = None
    for pid in sorted(summaries):
        s = summaries[pid]
        before = 0
        if carry is not None and carry[0] == s["first_queue"]:
            incoming[pid] = carry
            before = carry[2]
        seq_end = (before if s["first_queue"] == s["last_queue"] else 0) + s["last_rows"]
        free = tuple(s["free"])
        if servers == 1 and pid in incoming and s["first_queue"] == s["last_queue"]:
            free = (max(carry[1][0] + s["last_service"], free[0]),)
        carry = (s["last_queue"], free, seq_end)
    return incoming


def replay_ordered(ordered: DataFrame, servers: int) -> DataFrame:
    """First-come-first-served replay of every queue in ``ordered`` (the
    output of :func:`order_jobs`) on ``servers`` servers numbered from 1.

    Each job goes to the server free earliest (the lowest number on a tie,
    even when several are idle); it starts at the later of its arrival and
    that free time.  Returns ``queue_id, job_id, arrival_us, service_us, seq,
    server, start_us, completion_us`` with ``seq`` the job's 1-based position
    in its queue.
    """
    if servers < 1:
        raise ValueError("servers must be at least 1")
    if servers == 1:
        rows = ordered.mapInPandas(partial(_replay_single, incoming={}, emit=False), SUMMARY_SCHEMA).collect()
        incoming = _chain({r["pid"]: r.asDict() for r in rows}, 1)
        return ordered.mapInPandas(partial(_replay_single, incoming=incoming, emit=True), REPLAY_SCHEMA)
    return ordered.mapInPandas(partial(_replay_slice, servers=servers, incoming=_settled_starts(ordered, servers), emit=True),
                               REPLAY_SCHEMA)


def _settled_starts(ordered: DataFrame, servers: int) -> dict:
    """The exact state in which every slice that continues a queue starts."""
    summaries: dict = {}
    started: dict = {}   # the state that each slice was last replayed from
    replay = partial(_replay_slice, servers=servers, emit=False)
    chosen, heads, length = ordered, frozenset(), 0
    runs: list[list[int]] = []
    while True:
        for r in chosen.mapInPandas(partial(replay, incoming=started, heads=heads), SUMMARY_SCHEMA).collect():
            summaries[r["pid"]] = r.asDict()
        incoming = _chain(summaries, servers)
        # Slices within a run started where the one before them ended.
        started.update({p: incoming.get(p) for run in runs for p in run[1:]})
        order = sorted(summaries)
        stale = [p for p in order if incoming.get(p) != started.get(p)]
        if not stale:
            return incoming
        length = 2 * length or 1
        runs = _runs(order, set(stale), length)
        started.update({run[0]: incoming.get(run[0]) for run in runs})
        heads = frozenset(run[0] for run in runs)
        chosen = ordered.where(F.col(SLICE).isin([p for run in runs for p in run]))
        if length > 1:
            run_of = [0] * (order[-1] + 1)
            for i, run in enumerate(runs):
                for p in run:
                    run_of[p] = i
            chosen = (chosen.repartition(len(runs), F.element_at(F.lit(run_of), F.col(SLICE) + 1))
                      .sortWithinPartitions(SLICE, *JOB_KEY))


def _runs(order: list[int], stale: set[int], length: int) -> list[list[int]]:
    """The stale slices one by one if ``length`` is 1; else, of every stretch of
    neighbouring ones, the first ``length``."""
    runs: list[list[int]] = []
    for before, p in zip([None, *order], order):
        if p in stale and (length == 1 or before not in stale):
            runs.append([p])
        elif p in stale and len(runs[-1]) < length and runs[-1][-1] == before:
            runs[-1].append(p)
    return runs


def order_jobs(jobs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keep jobs with a known service time and order them for replay."""
    cols = jobs.select("queue_id", "job_id", "arrival_us", "service_us") \
        .where(F.col("service_us").isNotNull())
    return order_by_range(cols, JOB_KEY, partitions)


# ----------------------------------------------------------- running sums

PREFIX_SUMMARY = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("first_group", T.LongType()),
    T.StructField("last_group", T.LongType()),
    T.StructField("last_sum", T.LongType()),
])


def _slice_sums(batches, group: str, value: str):
    pid = None
    first = last = None
    total = 0
    for pdf in batches:
        if pdf.empty:
            continue
        if pid is None:
            pid = int(pdf[SLICE].iloc[0])
        g = pdf[group].to_numpy()
        v = pdf[value].fillna(0).to_numpy(dtype=np.int64)
        if first is None:
            first = int(g[0])
        tail_group = int(g[-1])
        tail = v[g == tail_group].sum()
        total = (total if tail_group == last else 0) + int(tail)
        last = tail_group
    if first is not None:
        yield pd.DataFrame({"pid": [pid], "first_group": [first],
                            "last_group": [last], "last_sum": [total]})


def _slice_running(batches, group: str, value: str, out: str, offsets: dict):
    carried = None
    prev_group = None
    prev_sum = 0
    for pdf in batches:
        if pdf.empty:
            continue
        if carried is None:
            carried = offsets.get(int(pdf[SLICE].iloc[0]), ())
        g = pdf[group].to_numpy()
        v = pdf[value].fillna(0).to_numpy(dtype=np.int64)
        run = pd.Series(v).groupby(g).cumsum().to_numpy(dtype=np.int64)
        # add what came before each group's first row in this batch
        start = np.zeros(len(g), dtype=np.int64)
        if prev_group is None and carried:
            prev_group, prev_sum = carried
        if prev_group is not None:
            start[g == prev_group] = prev_sum
        run = run + start
        last = g[-1]
        prev_group, prev_sum = last, int(run[-1])
        yield pdf.drop(columns=[SLICE]).assign(**{out: run})


def running_sum(ordered: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` within ``group`` in the order of ``ordered``
    (the output of :func:`order_by_range` on ``[group, ...]``); nulls add 0.
    Exact, with one summary pass and one output pass."""
    summ = ordered.mapInPandas(partial(_slice_sums, group=group, value=value),
                               PREFIX_SUMMARY).collect()
    offsets = {}
    carry = None
    for r in sorted(summ, key=lambda r: r["pid"]):
        before = 0
        if carry is not None and carry[0] == r["first_group"]:
            offsets[r["pid"]] = carry
            before = carry[1]
        end = (before if r["first_group"] == r["last_group"] else 0) + r["last_sum"]
        carry = (r["last_group"], end)
    schema = T.StructType([f for f in ordered.schema.fields if f.name != SLICE]
                          + [T.StructField(out, T.LongType())])
    return ordered.mapInPandas(
        partial(_slice_running, group=group, value=value, out=out, offsets=offsets), schema)


# ----------------------------------------------------------- busy periods

BUSY_SUMMARY = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("first_queue", T.LongType()),
    T.StructField("last_queue", T.LongType()),
    T.StructField("last_max", T.LongType()),
    T.StructField("last_start", T.LongType()),
    T.StructField("last_start_arrival", T.LongType()),
])


def _label_periods(pdf: pd.DataFrame, carry):
    """Busy-period starts of one sorted batch.

    ``carry`` is ``(queue, latest completion so far, seq of the current
    period's first job)`` for the queue the batch may continue.  A job starts
    a period when it arrives at or after every earlier completion of its
    queue.  Returns, per row, the seq and arrival of its period's first job
    (as seen from ``carry``), and the inclusive running maximum of
    completions.
    """
    q = pdf["queue_id"].to_numpy()
    done = pd.Series(pdf["completion_us"].to_numpy(), dtype="Int64")
    arr = pd.Series(pdf["arrival_us"].to_numpy(), dtype="Int64")
    seq = pd.Series(pdf["seq"].to_numpy(), dtype="Int64")
    running = done.groupby(q).cummax()
    before = running.groupby(q).shift(1)
    head = None
    if carry is not None:
        head = q == carry[0]
        before = before.mask(head & (before.isna() | (before < carry[1])), carry[1])
    opens = before.isna() | (arr >= before)
    first_seq = seq.where(opens).groupby(q).ffill()
    first_arr = arr.where(opens).groupby(q).ffill()
    if head is not None:
        first_seq = first_seq.mask(head & first_seq.isna(), carry[2])
        running = running.mask(head & (running < carry[1]), carry[1])
    return first_seq, first_arr, running


def _busy_pass(batches, incoming: dict, emit: bool):
    pid = None
    carry = None
    first = None
    last_arr = None
    for pdf in batches:
        if pdf.empty:
            continue
        if pid is None:
            pid = int(pdf[SLICE].iloc[0])
            carry = incoming.get(pid)
            first = int(pdf["queue_id"].iloc[0])
        first_seq, first_arr, running = _label_periods(pdf, carry)
        last_q = int(pdf["queue_id"].iloc[-1])
        if carry is None or carry[0] != last_q or not pd.isna(first_arr.iloc[-1]):
            last_arr = first_arr.iloc[-1]
        carry = (last_q, int(running.iloc[-1]), int(first_seq.iloc[-1]))
        if emit:
            yield pdf.drop(columns=[SLICE]).assign(
                first_seq=first_seq.to_numpy(dtype=np.int64))
    if not emit and pid is not None:
        yield pd.DataFrame({"pid": [pid], "first_queue": [first], "last_queue": [carry[0]],
                            "last_max": [carry[1]], "last_start": [carry[2]],
                            "last_start_arrival": [int(last_arr)]})


def busy_period_starts(replayed: DataFrame) -> DataFrame:
    """Label every replayed job with ``first_seq``, the ``seq`` of the job
    that opened its queue's busy period.

    A busy period is a maximal span during which the queue holds at least
    one job; a new one opens at a job arriving at or after the completion of
    every earlier job of its queue (so a period can have length zero).
    ``replayed`` is the output of :func:`replay_ordered`, still
    range-partitioned and sorted on the job order, so the labelling is one
    scan of each slice: a summary pass gives each slice's end state (latest
    completion and current period of its last queue), states are chained
    across slices on the driver, and an output pass labels the rows.  A
    slice's start state changes its rows only through the carried
    completion, so one summary pass is exact: the slice's last period opener
    is its own last candidate if that arrives at or after the carried
    completion, else the carried one.
    """
    ensure_checkpoint_dir(replayed.sparkSession)
    sliced = replayed.select("queue_id", "job_id", "seq", "arrival_us", "service_us",
                             "start_us", "completion_us",
                             F.spark_partition_id().alias(SLICE)).checkpoint(eager=True)
    summaries = sliced.mapInPandas(partial(_busy_pass, incoming={}, emit=False),
                                   BUSY_SUMMARY).collect()
    incoming = {}
    carry = None
    for r in sorted(summaries, key=lambda r: r["pid"]):
        if carry is not None and carry[0] == r["first_queue"]:
            incoming[r["pid"]] = carry
            if r["first_queue"] == r["last_queue"]:
                opener = (r["last_start"] if r["last_start_arrival"] >= carry[1]
                          else carry[2])
                carry = (carry[0], max(carry[1], r["last_max"]), opener)
                continue
        carry = (r["last_queue"], r["last_max"], r["last_start"])
    schema = T.StructType([f for f in sliced.schema.fields if f.name != SLICE]
                          + [T.StructField("first_seq", T.LongType())])
    return sliced.mapInPandas(partial(_busy_pass, incoming=incoming, emit=True), schema)
