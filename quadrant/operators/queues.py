"""Queue analysis of recorded job logs.

A log holds one row per job of many queues (runway groups): ``queue_id,
job_id, arrival_us, service_us`` in integer microseconds from the start of an
observation window, so every comparison is exact.  The jobs are replayed first
come first served on ``c`` servers (:mod:`quadrant.operators.sequential`) and
reported per job, per server and per queue, beside M/M/c theory computed from
each queue's estimated arrival and service rates.

Per-queue aggregates are plain ``groupBy`` aggregations with partial
aggregation, so a queue holding a large share of the jobs costs one partial
row per task.  Per-queue statistics needed back on every job (histogram edges,
density bandwidth) are joined on ``queue_id``; adaptive execution broadcasts
them when they are small and splits a skewed queue otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.functions.formats import (US_PER_HOUR, US_PER_MINUTE,
                                        duration_label, duration_label_us,
                                        elapsed_hour)
from quadrant.operators import sequential

HOUR_US = US_PER_HOUR


def distinct_jobs(log: DataFrame) -> DataFrame:
    """One row per job id among log rows with a known service time: the
    earliest recorded one (ties broken by the other columns), so a resent
    record never counts twice and a reused id resolves the same way on every
    run.  One aggregation on ``job_id``, which is never skewed."""
    cols = ["queue_id", "arrival_us", "service_us"]
    order = F.struct(*([F.col("recorded_at")] if "recorded_at" in log.columns else [])
                     + [F.col(c) for c in cols])
    first = F.min_by(F.struct(*cols), order)
    return (log.where(F.col("service_us").isNotNull())
            .groupBy("job_id").agg(first.alias("_j"))
            .select("_j.queue_id", "job_id", "_j.arrival_us", "_j.service_us"))


def assign_servers(jobs: DataFrame, servers: int = 2, ordered: DataFrame | None = None
                   ) -> DataFrame:
    """Replay every queue first come first served on ``servers`` servers.

    ``jobs`` holds one row per job (see :func:`distinct_jobs`); rows with an
    unknown service time are left out.  Returns the replay columns plus ``wait_us`` and ``system_us``.
    ``ordered`` reuses an earlier :func:`sequential.order_jobs` result, so
    several server counts can be replayed from one sort.
    """
    if ordered is None:
        ordered = sequential.order_jobs(jobs)
    out = sequential.replay_ordered(ordered, servers)
    return out.withColumns({
        "wait_us": F.col("start_us") - F.col("arrival_us"),
        "system_us": F.col("completion_us") - F.col("arrival_us"),
    })


def queue_durations(replayed: DataFrame) -> DataFrame:
    """The per-job results table: arrival, service, completion, server,
    elapsed hour, wait and time in system, all exact integers."""
    return replayed.select(
        "queue_id", "job_id", "arrival_us", "service_us", "completion_us", "server",
        elapsed_hour("arrival_us").alias("hour"), "wait_us", "system_us")


def job_timeline(replayed: DataFrame) -> DataFrame:
    """Jobs numbered in arrival order per queue, arrival and completion in
    hours: the data behind an arrivals-and-completions chart."""
    return replayed.select(
        "queue_id", "job_id", "seq",
        (F.col("arrival_us") / F.lit(float(HOUR_US))).alias("arrival_h"),
        (F.col("completion_us") / F.lit(float(HOUR_US))).alias("completion_h"))


def hourly_arrivals(replayed: DataFrame) -> DataFrame:
    """Arrivals and mean wait in minutes per queue and elapsed hour."""
    return (replayed.groupBy("queue_id", elapsed_hour("arrival_us").alias("hour"))
            .agg(F.count("*").alias("arrivals"),
                 F.avg(F.col("wait_us") / F.lit(float(US_PER_MINUTE))).alias("mean_wait_min")))


def hourly_lengths(replayed: DataFrame) -> DataFrame:
    """Per queue and hour in which a job waits or is served: the mean number of
    jobs waiting and in service, and the most waiting at one instant.

    Each job's spans are cut at the hours.  The number waiting is a running
    count within each hour, on top of what earlier hours leave, so no window
    holds more than an hour of one queue.
    """
    span = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), F.col(a).alias("a"), F.col(b).alias("b"))
    spans = (replayed.select("queue_id", F.inline(F.array(span("wait", "arrival_us", "start_us"), span("serve", "start_us", "completion_us"))))
             .where("b > a"))
    begins = F.col("hour") * HOUR_US
    spent = F.least("b", begins + HOUR_US) - F.greatest("a", begins)
    hours = (spans.withColumn("hour", F.explode(F.sequence(elapsed_hour("a"), elapsed_hour(F.col("b") - 1))))
             .groupBy("queue_id", "hour")
             .agg(F.sum(F.when(F.col("kind") == "wait", spent).otherwise(0)).alias("waiting"),
                  F.sum(F.when(F.col("kind") == "serve", spent).otherwise(0)).alias("serving")))
    moves = (spans.where("kind = 'wait'")
             .select("queue_id", F.inline(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("change")),
                                                  F.struct(F.col("b").alias("at"), F.lit(-1).alias("change")))))
             .union(hours.select("queue_id", begins, F.lit(0))).withColumn("hour", elapsed_hour("at")))
    within = F.sum("change").over(Window.partitionBy("queue_id", "hour").orderBy("at"))
    before = F.sum("net").over(Window.partitionBy("queue_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    levels = (moves.withColumn("level", within).groupBy("queue_id", "hour")
              .agg(F.max("level").alias("top"), F.sum("change").alias("net"))
              .select("queue_id", "hour", (F.col("top") + F.coalesce(before, F.lit(0))).alias("max_waiting")))
    return hours.join(levels, ["queue_id", "hour"]).select(
        "queue_id", "hour", (F.col("waiting") / HOUR_US).alias("mean_waiting"),
        (F.col("serving") / HOUR_US).alias("mean_in_service"), "max_waiting")


def server_utilization(replayed: DataFrame, horizon_us: int) -> DataFrame:
    """Per queue and server that served a job: jobs, total service minutes and
    total service over the horizon (service past the horizon counts, so this
    can exceed 1)."""
    return (replayed.groupBy("queue_id", "server")
            .agg(F.count("*").alias("jobs"),
                 F.sum("service_us").alias("_svc"))
            .select("queue_id", "server", "jobs",
                    (F.col("_svc") / F.lit(float(US_PER_MINUTE))).alias("total_service_min"),
                    (F.col("_svc") / F.lit(float(horizon_us))).alias("utilization")))


def _queue_stats(replayed: DataFrame) -> DataFrame:
    w = F.col("wait_us") / F.lit(float(US_PER_MINUTE))
    return (replayed.groupBy("queue_id")
            .agg(F.count("*").alias("jobs"),
                 F.avg(w).alias("mean_wait_min"),
                 F.max(w).alias("max_wait_min"),
                 F.sum("service_us").alias("total_service_us"),
                 F.avg("service_us").alias("mean_service_us")))


def busy_periods(replayed: DataFrame) -> DataFrame:
    """Per queue, the busy periods of the replay: maximal spans during which
    at least one job is waiting or in service, the unit in which waits build
    up.  Each row is one period: the queue position (``seq``) of its first
    job, its start (that job's arrival) and end (the latest completion),
    length, jobs, longest wait, total service and
    the mean number of busy servers over the period (null for a period of
    length zero).

    The jobs are labelled by one ordered scan split across tasks
    (:func:`sequential.busy_period_starts`), then the periods are a plain
    aggregation with partial aggregation, so a queue that never empties
    still spreads over every task that holds its jobs.
    """
    labelled = sequential.busy_period_starts(replayed)
    minute = F.lit(float(US_PER_MINUTE))
    per = (labelled.groupBy("queue_id", "first_seq")
           .agg(F.count(F.lit(1)).alias("jobs"),
                F.min("arrival_us").alias("start_us"),
                F.max("completion_us").alias("end_us"),
                F.max(F.col("start_us") - F.col("arrival_us")).alias("_max_wait"),
                F.sum("service_us").alias("_service")))
    length = F.col("end_us") - F.col("start_us")
    return per.select(
        "queue_id", "first_seq", "start_us", "end_us",
        (length / minute).alias("length_min"), "jobs",
        (F.col("_max_wait") / minute).alias("max_wait_min"),
        (F.col("_service") / minute).alias("service_min"),
        F.when(length > 0, F.col("_service") / length).alias("mean_busy_servers"))


def queue_summary(replayed: DataFrame, servers: int, horizon_us: int) -> DataFrame:
    """Per queue: jobs, jobs per hour, mean and maximum wait in minutes with
    their printed labels, and total service over ``servers * horizon``."""
    hours = horizon_us / HOUR_US
    s = _queue_stats(replayed)
    return s.select(
        "queue_id", "jobs",
        (F.col("jobs") / F.lit(hours)).alias("jobs_per_hour"),
        "mean_wait_min", "max_wait_min",
        duration_label("mean_wait_min").alias("mean_wait_label"),
        duration_label("max_wait_min").alias("max_wait_label"),
        (F.col("total_service_us") / F.lit(float(servers * horizon_us))).alias("utilization"))


# ------------------------------------------------------------------ M/M/c

def erlang_columns(lam: Column, mu: Column, servers) -> dict[str, Column]:
    """M/M/c formulas as columns, for rates per hour and a server count that
    is a literal or a column.

    Uses the Erlang B recursion ``B_k = a B_(k-1) / (k + a B_(k-1))``, which
    never forms ``a^c`` or ``c!`` and so holds for any c; then
    ``C = B / (1 - rho (1 - B))``, ``Lq = C rho / (1 - rho)``,
    ``P0 = (1 - rho) C c! / a^c`` in logarithms.  Unstable queues
    (``rho >= 1``) get null p0, lq and wq.
    """
    c = F.lit(servers) if isinstance(servers, int) else servers
    a = lam / mu
    rho = a / c
    b = F.aggregate(F.sequence(F.lit(1), c.cast("int")), F.lit(1.0),
                    lambda acc, k: a * acc / (k + a * acc))
    erl_c = b / (F.lit(1.0) - rho * (F.lit(1.0) - b))
    stable = rho < 1
    lq = erl_c * rho / (F.lit(1.0) - rho)
    log_fact = F.aggregate(F.sequence(F.lit(1), c.cast("int")), F.lit(0.0),
                           lambda acc, k: acc + F.log(k.cast("double")))
    p0 = F.exp(F.log((F.lit(1.0) - rho) * erl_c) + log_fact - c * F.log(a))
    none = F.lit(None).cast("double")
    return {
        "rho": rho,
        "stable": stable,
        "p0": F.when(stable, p0).otherwise(none),
        "lq": F.when(stable, lq).otherwise(none),
        "wq_min": F.when(stable, lq / lam * 60.0).otherwise(none),
    }


def queue_rates(replayed: DataFrame, horizon_us: int) -> DataFrame:
    """Per queue: jobs, arrival rate (jobs / horizon hours) and service rate
    (per hour, from the mean service time)."""
    hours = horizon_us / HOUR_US
    return (replayed.groupBy("queue_id")
            .agg(F.count("*").alias("jobs"), F.avg("service_us").alias("_ms"))
            .select("queue_id", "jobs",
                    (F.col("jobs") / F.lit(hours)).alias("lambda_per_hour"),
                    F.try_divide(F.lit(float(HOUR_US)), F.col("_ms")).alias("mu_per_hour")))


def erlang_c(replayed: DataFrame, servers: int, horizon_us: int) -> DataFrame:
    """M/M/c theory per queue from its estimated rates: load, stability,
    idle probability, mean queue length and mean wait in minutes."""
    r = queue_rates(replayed, horizon_us)
    cols = erlang_columns(F.col("lambda_per_hour"), F.col("mu_per_hour"), servers)
    return r.select("queue_id", "jobs", "lambda_per_hour", "mu_per_hour",
                    *[v.alias(k) for k, v in cols.items()])


def min_servers_for_wait(rates: DataFrame, target_min: float) -> DataFrame:
    """Per queue, the fewest servers whose M/M/c mean wait meets
    ``target_min``, and that wait.

    Candidates run from the least stable count ``floor(a) + 1`` upward.  The
    search is a small vectorised pandas loop over the aggregated rates (one
    row per queue): each step extends the Erlang B recursion by one server,
    so no bound on the answer is needed.
    """
    lam, mu = F.col("lambda_per_hour"), F.col("mu_per_hour")
    a = lam / mu
    start = (F.floor(a) + 1).cast("int")
    # Erlang B at the first stable count, then step until the wait is met.
    b0 = F.aggregate(F.sequence(F.lit(1), start), F.lit(1.0),
                     lambda acc, k: a * acc / (k + a * acc))
    return rates.select("queue_id", a.alias("_a"), lam.alias("_lam"), start.alias("_c0"),
                        b0.alias("_b0")).withColumn(
        "_res", _search_servers(F.col("_a"), F.col("_lam"), F.col("_c0"), F.col("_b0"),
                                target_min)).select(
        "queue_id", F.col("_res.servers").alias("servers"),
        F.col("_res.wq_min").alias("wq_min"))


def _wq_min(a: float, lam: float, c: int, b: float) -> float:
    rho = a / c
    erl = b / (1 - rho * (1 - b))
    return erl * rho / (1 - rho) / lam * 60.0


@F.pandas_udf(T.StructType([T.StructField("servers", T.IntegerType()),
                             T.StructField("wq_min", T.DoubleType())]))
def _search_servers_udf(a, lam, c0, b0, target):
    import pandas as pd
    out_c, out_w = [], []
    for ai, li, ci, bi, ti in zip(a, lam, c0, b0, target):
        if ai is None or li is None or ci is None or (isinstance(ai, float) and math.isnan(ai)):
            out_c.append(None)
            out_w.append(None)
            continue
        c, b = int(ci), float(bi)
        w = _wq_min(ai, li, c, b)
        while w > ti:
            c += 1
            b = ai * b / (c + ai * b)
            w = _wq_min(ai, li, c, b)
        out_c.append(c)
        out_w.append(w)
    return pd.DataFrame({"servers": pd.array(out_c, dtype="Int32"), "wq_min": out_w})


def _search_servers(a, lam, c0, b0, target_min: float) -> Column:
    return _search_servers_udf(a, lam, c0, b0, F.lit(float(target_min)))


# ------------------------------------------------------------------ reports

def flight_report_lines(replayed: DataFrame) -> DataFrame:
    """One printed line per job: sequence number, arrival, wait and
    departure as elapsed-time labels, and the server used."""
    line = F.concat(
        F.lit("Flight "), F.col("seq").cast("string"),
        F.lit(": Arrival at "), duration_label_us("arrival_us"),
        F.lit(", Waiting "), duration_label_us(F.col("start_us") - F.col("arrival_us")),
        F.lit(", Departure at "), duration_label_us("completion_us"),
        F.lit(", Runway "), F.col("server").cast("string"))
    return replayed.select("queue_id", "job_id", "seq", line.alias("line"))


def server_report_lines(utilization: DataFrame) -> DataFrame:
    """One printed line per queue and server: job count with one decimal, as
    the report prints it, and utilization as a two-decimal percentage."""
    line = F.concat(
        F.lit("Runway "), F.col("server").cast("string"), F.lit(": "),
        F.format_string("%.1f", F.col("jobs").cast("double")), F.lit(" flights, "),
        F.format_string("%.2f", F.col("utilization") * 100.0), F.lit("% utilization"))
    return utilization.select("queue_id", "server", line.alias("line"))


def arrivals_from_gaps(gaps: DataFrame, horizon_us: int, group: str = "queue_id",
                       order: str = "seq", gap: str = "gap_us") -> DataFrame:
    """Rebuild arrival times from inter-arrival gaps: the running sum of
    ``gap`` per ``group`` in ``order``, keeping arrivals strictly before the
    horizon.  Exact and split across tasks for large groups."""
    ordered = sequential.order_by_range(gaps, [group, order])
    summed = sequential.running_sum(ordered, group, gap, "arrival_us")
    return summed.where(F.col("arrival_us") < F.lit(horizon_us)).drop(gap)


def servers_what_if(jobs: DataFrame, server_counts, horizon_us: int) -> DataFrame:
    """Observed waits and M/M/c theory per queue for each server count in
    ``server_counts``, all replayed from one sort of the log."""
    ordered = sequential.order_jobs(distinct_jobs(jobs))
    parts = []
    for c in server_counts:
        rep = assign_servers(jobs, c, ordered=ordered)
        w = F.col("wait_us") / F.lit(float(US_PER_MINUTE))
        agg = (rep.groupBy("queue_id")
               .agg(F.count("*").alias("jobs"), F.avg(w).alias("mean_wait_min"),
                    F.max(w).alias("max_wait_min"),
                    F.sum("service_us").alias("_svc"), F.avg("service_us").alias("_ms")))
        lam = F.col("jobs") / F.lit(horizon_us / HOUR_US)
        mu = F.try_divide(F.lit(float(HOUR_US)), F.col("_ms"))
        th = erlang_columns(lam, mu, c)
        parts.append(agg.select(
            "queue_id", F.lit(c).alias("servers"), "mean_wait_min", "max_wait_min",
            (F.col("_svc") / F.lit(float(c * horizon_us))).alias("utilization"),
            th["rho"].alias("rho"), th["stable"].alias("stable"),
            th["wq_min"].alias("wq_min")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wait_minutes(replayed: DataFrame) -> DataFrame:
    return replayed.select("queue_id", (F.col("wait_us") / F.lit(float(US_PER_MINUTE)))
                           .alias("w"))


def wait_quantiles_approx(replayed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of waits (minutes) per
    queue in one pass with mergeable quantile sketches; each value is one of
    the queue's waits, within a rank error of 1/accuracy."""
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    return (wait_minutes(replayed).groupBy("queue_id").agg(q.alias("_q"))
            .select("queue_id", F.col("_q")[0].alias("p50_wait_min"),
                    F.col("_q")[1].alias("p90_wait_min"),
                    F.col("_q")[2].alias("p99_wait_min")))

