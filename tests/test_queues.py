import math
import os

import pytest
from pyspark.sql import functions as F

from quadrant.operators import distributions, queues, sequential
from quadrant.plans import queues as plans
from tests.compare import assert_same_rows

MIN = 60_000_000

# (job, arrival min, service min): a hand-made queue that pins tie-breaking.
SMALL = [(1, 0, 5), (2, 1, 4), (3, 2, 6), (4, 3, 2), (5, 61, 70)]


def small_jobs(spark, queue=7, dup=True):
    rows = [(queue, j, a * MIN, s * MIN) for j, a, s in SMALL]
    if dup:
        rows.append(rows[2])  # a resent record of job 3
    return spark.createDataFrame(rows, "queue_id long, job_id long, arrival_us long, service_us long")


def brute_force(rows, servers):
    """Plain sequential replay, job by job; a job id is its earliest record."""
    first = {}
    for q, j, a, s, rec in rows:
        if s is None:
            continue
        key = (rec, q, a, s)
        if j not in first or key < first[j][0]:
            first[j] = (key, q, a, s)
    by_q = {}
    for j, (_, q, a, s) in first.items():
        by_q.setdefault(q, []).append((a, j, s))
    out = {}
    for q, jobs in by_q.items():
        free = [0] * servers
        for n, (a, j, s) in enumerate(sorted(jobs), start=1):
            k = min(range(servers), key=lambda i: (free[i], i))
            st = max(a, free[k])
            free[k] = st + s
            out[j] = (q, k + 1, st, st + s, n)
    return out


def test_known_two_server_case(spark):
    rep = queues.assign_servers(small_jobs(spark), 2)
    got = {r.job_id: (r.server, r.start_us // MIN, r.completion_us // MIN, r.wait_us // MIN, r.seq)
           for r in rep.collect()}
    assert got == {1: (1, 0, 5, 0, 1), 2: (2, 1, 5, 0, 2), 3: (1, 5, 11, 3, 3),
                   4: (2, 5, 7, 2, 4), 5: (2, 61, 131, 0, 5)}
    util = {r.server: r.utilization for r in queues.server_utilization(rep, 120 * MIN).collect()}
    assert util == pytest.approx({1: 11 / 120, 2: 76 / 120})
    summ = queues.queue_summary(rep, 2, 120 * MIN).first()
    assert summ.jobs == 5 and summ.jobs_per_hour == pytest.approx(2.5)
    assert summ.mean_wait_min == pytest.approx(1.0) and summ.max_wait_min == pytest.approx(3.0)
    assert summ.utilization == pytest.approx(0.3625)


def test_known_single_server_case(spark):
    rep = queues.assign_servers(small_jobs(spark), 1)
    assert sorted(r.completion_us // MIN for r in rep.collect()) == [5, 9, 15, 17, 131]


@pytest.mark.parametrize("servers", [1, 2, 3])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_brute_force_across_many_slices(spark, data_root, servers, folder):
    log = spark.read.parquet(os.path.join(data_root, folder, "runway_log.parquet"))
    rows = [tuple(r) for r in log.select("queue_id", "job_id", "arrival_us", "service_us",
                                         "recorded_at").collect()]
    want = brute_force(rows, servers)
    # Many small slices, so busy queues are split across tasks mid-backlog.
    ordered = sequential.order_jobs(queues.distinct_jobs(log), partitions=37)
    rep = queues.assign_servers(log, servers, ordered=ordered)
    got = {r.job_id: (r.queue_id, r.server, r.start_us, r.completion_us, r.seq) for r in rep.collect()}
    assert got == want


def test_replay_does_not_depend_on_partitioning(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "runway_log.parquet"))
    jobs = queues.distinct_jobs(log)
    a = queues.assign_servers(jobs, 2, ordered=sequential.order_jobs(jobs, partitions=3))
    b = queues.assign_servers(jobs, 2, ordered=sequential.order_jobs(jobs, partitions=64))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_laws(spark, sf001):
    rep = plans._replayed(spark, sf001)
    assert rep.where(F.col("wait_us") < 0).count() == 0
    # jobs on one server never overlap
    w = __import__("pyspark.sql.window", fromlist=["Window"]).Window \
        .partitionBy("queue_id", "server").orderBy("seq")
    prev = rep.withColumn("prev_done", F.lag("completion_us").over(w))
    assert prev.where(F.col("prev_done") > F.col("start_us")).count() == 0


def test_histogram_and_density_known_case(spark):
    df = spark.createDataFrame([(1, w) for w in [0.0, 0.0, 3.0, 2.0, 0.0]], "queue_id long, w double")
    h = {r.bin: r.jobs for r in distributions.histogram(df, "w", "queue_id").collect()}
    assert len(h) == 15 and sum(h.values()) == 5
    assert (h[0], h[10], h[14]) == (3, 1, 1)
    d = distributions.kernel_density(df, "w", "queue_id").collect()
    assert len(d) == 200
    assert d[0].bandwidth == pytest.approx(1.024993, abs=1e-6)
    for r in d[::40]:
        kernels = sum(math.exp(-((r.x - w) / r.bandwidth) ** 2 / 2) for w in [0.0, 0.0, 3.0, 2.0, 0.0])
        assert r.density == pytest.approx(kernels / (5 * r.bandwidth * math.sqrt(2 * math.pi)))
        assert r.scaled == pytest.approx(r.density * 5 * 3 / 15)


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0)], "queue_id long, w double")
    rows = distributions.histogram(df, "w", "queue_id").orderBy("bin").collect()
    assert rows[0].bin_start == pytest.approx(1.5) and rows[-1].bin_end == pytest.approx(2.5)
    assert sum(r.jobs for r in rows) == 2
    assert distributions.kernel_density(df, "w", "queue_id").count() == 0


def test_erlang_c_known_values(spark):
    df = spark.createDataFrame([(10.0, 12.0)], "lam double, mu double")
    for c, check in [(2, None), (1, None), (25, None)]:
        cols = queues.erlang_columns(F.col("lam"), F.col("mu"), c)
        r = df.select(*[v.alias(k) for k, v in cols.items()]).first()
        if c == 2:
            assert r.rho == pytest.approx(5 / 12)
            assert r.p0 == pytest.approx(7 / 17)
            assert r.lq == pytest.approx(125 / 714)
            assert r.wq_min == pytest.approx(1.050420, abs=1e-6)
        if c == 1:
            rho = 10 / 12
            assert r.lq == pytest.approx(rho ** 2 / (1 - rho))
        if c == 25:
            assert r.stable and r.lq >= 0 and r.p0 == pytest.approx(math.exp(-10 / 12), rel=1e-9)
    cols = queues.erlang_columns(F.lit(30.0), F.lit(12.0), 2)
    r = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert r.stable is False and r.p0 is None and r.wq_min is None


def test_min_servers_meets_target(spark):
    rates = spark.createDataFrame([(1, 10.0, 12.0), (2, 50.0, 12.0), (3, 1.0, 12.0)],
                                  "queue_id long, lambda_per_hour double, mu_per_hour double")
    got = {r.queue_id: (r.servers, r.wq_min) for r in queues.min_servers_for_wait(rates, 2.0).collect()}
    assert got[1][0] == 2 and got[1][1] == pytest.approx(1.050420, abs=1e-6)
    assert got[3][0] == 1
    assert got[2][0] >= 5 and got[2][1] <= 2.0
    one_less = queues.erlang_columns(F.lit(50.0), F.lit(12.0), got[2][0] - 1)["wq_min"]
    assert spark.range(1).select(one_less).first()[0] > 2.0


def test_duration_labels(spark):
    from quadrant.functions.formats import duration_label
    df = spark.createDataFrame([(0.9,), (61.9,), (1440.0,), (2881.0,)], "m double")
    assert [r[0] for r in df.select(duration_label("m")).collect()] == [
        "0:00:00", "1:01:00", "1 day, 0:00:00", "2 days, 0:01:00"]


def test_report_lines(spark):
    rep = queues.assign_servers(small_jobs(spark), 2)
    lines = {r.job_id: r.line for r in queues.flight_report_lines(rep).collect()}
    assert lines[3] == "Flight 3: Arrival at 0:02:00, Waiting 0:03:00, Departure at 0:11:00, Runway 1"
    util = queues.server_utilization(rep, 120 * MIN)
    srv = {r.server: r.line for r in queues.server_report_lines(util).collect()}
    assert srv[2] == "Runway 2: 3.0 flights, 63.33% utilization"


def test_running_sum_across_slices(spark):
    rows = [(g, i, (i * 7 + g) % 5) for g in (1, 2, 3) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    ordered = sequential.order_by_range(df, ["g", "i"], partitions=9)
    got = {(r.g, r.i): r.s for r in sequential.running_sum(ordered, "g", "v", "s").collect()}
    acc = {}
    for g, i, v in rows:
        acc[g] = acc.get(g, 0) + v
        assert got[(g, i)] == acc[g]


def test_quantiles_within_rank_error(spark, sf001):
    rep = plans._replayed(spark, sf001)
    waits = {}
    for r in queues.wait_minutes(rep).collect():
        waits.setdefault(r.queue_id, []).append(r.w)
    for r in queues.wait_quantiles_approx(rep).collect():
        ws = waits[r.queue_id]
        n = len(ws)
        for q, v in [(0.5, r.p50_wait_min), (0.9, r.p90_wait_min), (0.99, r.p99_wait_min)]:
            assert v in ws
            assert sum(w < v for w in ws) / n <= q + 0.01
            assert sum(w <= v for w in ws) / n >= q - 0.01


def test_what_if_waits_fall_with_servers(spark, sf001):
    rows = plans.servers_what_if(spark, sf001).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r.queue_id, {})[r.servers] = r.mean_wait_min
    for q, m in by_q.items():
        assert m[1] >= m[2] >= m[3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erlang_c_matches_sql(spark, data_root, folder):
    from tests.compare import assert_same_rows
    d = os.path.join(data_root, folder)
    assert_same_rows(plans.erlang_c(spark, d), plans.MM2_THEORY_PER_QUEUE_SQL, d)


def test_hot_queue_split_across_many_slices(spark):
    # Made-up log: one queue holds far more than a third of all jobs, at high load.
    import random
    rng = random.Random(7)
    rows, t = [], 0
    for j in range(6000):
        t += int(rng.expovariate(1 / 50)) * 1_000_000
        rows.append((1, j, t, int(rng.expovariate(1 / 85)) * 1_000_000))
    for q in (2, 3):
        for j in range(500):
            rows.append((q, 10_000 * q + j, j * 90_000_000, 60_000_000))
    df = spark.createDataFrame(rows, "queue_id long, job_id long, arrival_us long, service_us long")
    ordered = sequential.order_jobs(df, partitions=24)
    slices = ordered.where("queue_id = 1").select("_slice").distinct().count()
    assert slices > 10
    got = {r.job_id: (r.queue_id, r.server, r.start_us, r.completion_us, r.seq)
           for r in queues.assign_servers(df, 2, ordered=ordered).collect()}
    want = brute_force([(q, j, a, s, 0) for q, j, a, s in rows], 2)
    assert got == want


try:
    from hypothesis import given, settings
    from hypothesis import strategies as st
except ImportError:  # hypothesis is optional
    given = None

if given is not None:
    jobs_strategy = st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 12)),
        min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(jobs=jobs_strategy, servers=st.integers(1, 3), parts=st.integers(1, 7))
    def test_replay_property(spark, jobs, servers, parts):
        rows = [(q, i, a * MIN, s * MIN) for i, (q, a, s) in enumerate(jobs)]
        df = spark.createDataFrame(rows, "queue_id long, job_id long, arrival_us long, service_us long")
        got = {r.job_id: (r.queue_id, r.server, r.start_us, r.completion_us, r.seq)
               for r in queues.assign_servers(df, servers,
                                              ordered=sequential.order_jobs(df, partitions=parts)).collect()}
        assert got == brute_force([(q, j, a, s, 0) for q, j, a, s in rows], servers)


def brute_force_periods(replay, arrivals):
    """Busy periods by a plain scan of each queue's replay in job order,
    keyed by (queue, seq of the period's first job)."""
    out = {}
    by_q = {}
    for j, (q, _srv, st, done, n) in replay.items():
        by_q.setdefault(q, []).append((n, j, st, done))
    for q, rows in by_q.items():
        latest = None
        cur = None
        for n, j, st, done in sorted(rows):
            arrival = arrivals[j]
            if latest is None or arrival >= latest:
                cur = n
                out[(q, cur)] = [arrival, 0, 0]
            p = out[(q, cur)]
            p[1] = max(p[1], done)
            p[2] += 1
            latest = done if latest is None else max(latest, done)
    return {k: (v[1], v[2]) for k, v in out.items()}


def test_busy_periods_known_case(spark):
    rep = queues.assign_servers(small_jobs(spark), 2)
    got = {(r.start_us // MIN, r.end_us // MIN, r.jobs, r.max_wait_min)
           for r in queues.busy_periods(rep).collect()}
    # jobs 1-4 overlap until minute 11; job 5 arrives to an empty queue
    assert got == {(0, 11, 4, 3.0), (61, 131, 1, 0.0)}


def test_busy_periods_touching_and_zero_length_jobs(spark):
    # Made-up queue: a job arriving exactly at the last completion opens a new
    # period; zero-length jobs make periods of length zero.
    rows = [(1, 1, 0, 10), (1, 2, 10, 0), (1, 3, 10, 5), (1, 4, 12, 1), (1, 5, 30, 0)]
    df = spark.createDataFrame([(q, j, a * MIN, s * MIN) for q, j, a, s in rows],
                               "queue_id long, job_id long, arrival_us long, service_us long")
    got = {(r.start_us // MIN, r.end_us // MIN, r.jobs, r.mean_busy_servers)
           for r in queues.busy_periods(queues.assign_servers(df, 1)).collect()}
    assert got == {(0, 10, 1, 1.0), (10, 10, 1, None), (10, 16, 2, 1.0), (30, 30, 1, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_busy_periods_match_brute_force_across_slices(spark, data_root, folder):
    log = spark.read.parquet(os.path.join(data_root, folder, "runway_log.parquet"))
    rows = [tuple(r) for r in log.select("queue_id", "job_id", "arrival_us", "service_us",
                                         "recorded_at").collect()]
    replay = brute_force(rows, 2)
    jobs = queues.distinct_jobs(log)
    want = brute_force_periods(replay, {r.job_id: r.arrival_us for r in jobs.collect()})
    ordered = sequential.order_jobs(jobs, partitions=29)
    got = {(r.queue_id, r.first_seq): (r.end_us, r.jobs)
           for r in queues.busy_periods(queues.assign_servers(jobs, 2, ordered=ordered)).collect()}
    assert got == want


def test_busy_periods_of_a_hot_queue_span_slices(spark):
    # Made-up log: one heavily loaded queue whose periods cross slice edges.
    import random
    rng = random.Random(11)
    rows, t = [], 0
    for j in range(4000):
        t += int(rng.expovariate(1 / 50)) * 1_000_000
        rows.append((1, j, t, int(rng.expovariate(1 / 95)) * 1_000_000))
    rows += [(2, 90_000 + j, j * 40_000_000, 0) for j in range(300)]
    df = spark.createDataFrame(rows, "queue_id long, job_id long, arrival_us long, service_us long")
    ordered = sequential.order_jobs(df, partitions=31)
    replay = brute_force([(q, j, a, s, 0) for q, j, a, s in rows], 2)
    want = brute_force_periods(replay, {j: a for _q, j, a, _s in rows})
    # small Arrow batches, so state also carries between batches of a slice
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {(r.queue_id, r.first_seq): (r.end_us, r.jobs)
               for r in queues.busy_periods(queues.assign_servers(df, 2, ordered=ordered)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want
    assert max(n for _e, n in got.values()) > 4000 // 31


if given is not None:
    @settings(max_examples=10, deadline=None)
    @given(jobs=jobs_strategy, servers=st.integers(1, 3), parts=st.integers(1, 7))
    def test_busy_periods_property(spark, jobs, servers, parts):
        rows = [(q, i, a * MIN, s * MIN) for i, (q, a, s) in enumerate(jobs)]
        df = spark.createDataFrame(rows, "queue_id long, job_id long, arrival_us long, service_us long")
        rep = queues.assign_servers(df, servers, ordered=sequential.order_jobs(df, partitions=parts))
        got = {(r.queue_id, r.first_seq): (r.end_us, r.jobs)
               for r in queues.busy_periods(rep).collect()}
        replay = brute_force([(q, j, a, s, 0) for q, j, a, s in rows], servers)
        assert got == brute_force_periods(replay, {j: a for _q, j, a, _s in rows})


def test_queue_lengths_by_hour_match_a_scan(spark, data_root):
    d = os.path.join(data_root, "odd")
    hour = 3_600_000_000
    jobs = plans.assign_servers(spark, d).collect()
    waits, serves, moves = {}, {}, {}
    for r in jobs:
        for spent, a, b in ((waits, r.start_us - r.wait_us, r.start_us), (serves, r.start_us, r.completion_us)):
            for h in range(a // hour, (b - 1) // hour + 1) if b > a else ():
                spent[r.queue_id, h] = spent.get((r.queue_id, h), 0) + min(b, (h + 1) * hour) - max(a, h * hour)
        if r.wait_us:
            moves.setdefault(r.queue_id, []).extend([(r.start_us - r.wait_us, 1), (r.start_us, -1)])
    most = {}
    for q, own in moves.items():
        own += [(h * hour, 0) for k, h in waits.keys() | serves.keys() if k == q]
        change = {}
        for at, c in own:
            change[at] = change.get(at, 0) + c
        level = 0
        for at in sorted(change):
            level += change[at]
            most[q, at // hour] = max(most.get((q, at // hour), 0), level)
    got = {(r.queue_id, r.hour): (r.mean_waiting, r.mean_in_service, r.max_waiting) for r in plans.queue_length_by_hour(spark, d).collect()}
    assert got == {k: (waits.get(k, 0) / hour, serves.get(k, 0) / hour, most.get(k, 0)) for k in waits.keys() | serves.keys()}


def test_job_tables_of_a_known_case(spark):
    # Made-up jobs on one server: the second waits an hour, the third arrives when it leaves.
    hour, minute = 3_600_000_000, 60_000_000
    jobs = spark.createDataFrame([(1, 7, 0, 2 * hour), (1, 8, hour, hour), (1, 9, 3 * hour, 30 * minute)],
                                 "queue_id long, job_id long, arrival_us long, service_us long")
    replayed = queues.assign_servers(jobs, 1)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(queues.queue_durations(replayed)) == [
        (1, 7, 0, 2 * hour, 2 * hour, 1, 0, 0, 2 * hour), (1, 8, hour, hour, 3 * hour, 1, 1, hour, 2 * hour),
        (1, 9, 3 * hour, 30 * minute, 3 * hour + 30 * minute, 1, 3, 0, 30 * minute)]
    assert rows(queues.job_timeline(replayed)) == [(1, 7, 1, 0.0, 2.0), (1, 8, 2, 1.0, 3.0), (1, 9, 3, 3.0, 3.5)]
    assert rows(queues.hourly_arrivals(replayed)) == [(1, 0, 1, 0.0), (1, 1, 1, 60.0), (1, 3, 1, 0.0)]
    assert rows(queues.hourly_lengths(replayed)) == [(1, 0, 0.0, 1.0, 0), (1, 1, 1.0, 1.0, 1), (1, 2, 0.0, 1.0, 0), (1, 3, 0.0, 0.5, 0)]


@pytest.mark.parametrize("slices,rounds", [(12, 6), (64, 9)])
def test_busy_queue_needs_few_replays(spark, monkeypatch, slices, rounds):
    # Made-up queue that never empties, on two servers: work stays in proportion to the slices.
    jobs = spark.range(3000).selectExpr("1L AS queue_id", "id AS job_id", "id * 10 AS arrival_us", "30 + id % 7 AS service_us")
    ordered = sequential.order_jobs(jobs, slices)
    replays, where = [], type(ordered).where
    monkeypatch.setattr(type(ordered), "where", lambda df, cond: replays.append(str(cond)) or where(df, cond))
    got = {r.job_id: r.completion_us for r in sequential.replay_ordered(ordered, 2).collect()}
    free = [0, 0]
    for i in range(3000):
        k = free.index(min(free))
        free[k] = max(free[k], 10 * i) + 30 + i % 7
        assert got[i] == free[k]
    assert slices + sum(c.count(",") for c in replays) <= 3 * slices + len(replays)
    assert len(replays) < rounds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exponential_times_equal_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(plans.mmc_assumption_test(spark, d), plans.EXPONENTIAL_TIMES_SQL, d)


def test_exponential_times_across_slices(spark, sf001):
    """The same result when every queue is spread over many slices."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        jobs = queues.distinct_jobs(spark.read.parquet(os.path.join(sf001, "runway_log.parquet")))
        ordered = sequential.order_by_range(jobs, ["queue_id", "arrival_us", "job_id"])
        assert ordered.select("_slice").distinct().count() > 10
        assert_same_rows(plans.mmc_assumption_test(spark, sf001), plans.EXPONENTIAL_TIMES_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exponential_test_of_small_samples(spark):
    rows = [("one", 5), ("none", 0), ("none", 0), ("two", 1), ("two", 3), ("two", None)]
    got = {r.k: r for r in distributions.exponential_test(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()}
    assert (got["one"].n, got["one"].cv) == (1, None) and got["one"].ks == pytest.approx(1 - math.exp(-1))
    assert (got["none"].n, got["none"]["mean"], got["none"].ks, got["none"].exponential) == (2, 0, None, None)
    assert got["two"].n == 2 and got["two"].cv == pytest.approx(math.sqrt(2) / 2)
    assert got["two"].ks == pytest.approx(max(1 - math.exp(-0.5), math.exp(-0.5) - 0.5, 1 - math.exp(-1.5) - 0.5, math.exp(-1.5)))
