import datetime as dt
import tempfile

from quadrant.runtime import scratch_path
from quadrant.streaming import runway


def made_up_log():
    """Made-up log in recorded order: 60 jobs a minute apart across two
    hours, every third resent 10 minutes to 43 hours later, one with no
    service time, one with no arrival time, and a heartbeat row."""
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for j in range(60):
        first = t0 + dt.timedelta(minutes=j)
        arrival = None if j == 12 else j * 2 * 60_000_000
        rec = (j, j % 4, f"F{j}", arrival, None if j == 7 else 90_000_000)
        rows.append(rec + (first,))
        if j % 3 == 0:
            rows.append(rec + (first + dt.timedelta(minutes=10 + 45 * j),))
    rows.append((None, None, None, None, None, t0 + dt.timedelta(days=4)))
    return sorted(rows, key=lambda r: r[-1])


def stream_in_pieces(spark, rows, job):
    """Land the rows in four files, running the job after each and once more
    with nothing new; returns the last result."""
    source = tempfile.mkdtemp(prefix="landing-")
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    cuts = [0, 25, 50, 70, len(rows)]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        spark.createDataFrame(rows[a:b], runway.LOG_SCHEMA).coalesce(1) \
            .write.parquet(f"{source}/part={i:04d}")
        job(spark, source, sink, ckpt)
    return job(spark, source, sink, ckpt)


def test_ingest_keeps_first_records_across_restarts(spark):
    rows = made_up_log()
    got = stream_in_pieces(spark, rows, runway.ingest_log)
    want = {}
    for r in rows:
        if r[0] is not None and (r[0] not in want or r[-1] < want[r[0]][-1]):
            want[r[0]] = r
    assert sorted(tuple(r) for r in got.collect()) == sorted(want.values())


def test_hourly_arrivals_count_each_job_once(spark):
    rows = made_up_log()
    got = {(r.queue_id, r.hour): r.arrivals
           for r in stream_in_pieces(spark, rows, runway.hourly_arrivals).collect()}
    want = {}
    for j, q, _f, a, _s, _t in rows:
        if j is not None:
            want.setdefault((q, None if a is None else a // 3_600_000_000), set()).add(j)
    assert got == {k: len(v) for k, v in want.items()}


def test_records_past_the_delay_bound_are_reported(spark):
    # Made-up log: job 2 arrived before job 1 but is logged five days later.
    t0, hour = dt.datetime(2024, 1, 1), 3_600_000_000
    rows = [(1, 1, "F1", 2 * hour, 60, t0 + dt.timedelta(hours=3)),
            (None, None, None, None, None, t0 + dt.timedelta(days=5)),
            (2, 1, "F2", hour, 60, t0 + dt.timedelta(days=5, hours=2)),
            (3, 1, "F3", 119 * hour, 60, t0 + dt.timedelta(days=5, hours=3)),
            (None, None, None, None, None, t0 + dt.timedelta(days=10))]
    source, sink, ckpt = tempfile.mkdtemp(prefix="landing-"), scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    for i, part in enumerate([rows[:2], rows[2:]]):
        spark.createDataFrame(part, runway.LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        got = runway.assign_servers(spark, source, sink, ckpt)
    assert sorted((r.job_id, r.server, r.start_us) for r in got.collect()) == [(1, 1, 2 * hour), (3, 2, 119 * hour)]
    assert [(r.job_id, r.placed) for r in runway.late_records(spark, sink).collect()] == [(2, False)]


def test_only_jobs_whose_place_is_open_are_stored_to_wait(spark):
    # Made-up log: job 3 arrived within the last 96 hours of its batch, jobs 1 and 2 before.
    t0, hour = dt.datetime(2024, 1, 1), 3_600_000_000
    rows = [(1, 1, "F1", hour, 9 * hour, t0 + dt.timedelta(hours=11)), (2, 1, "F2", 2 * hour, 200 * hour, t0 + dt.timedelta(hours=12)),
            (3, 1, "F3", 120 * hour, 60, t0 + dt.timedelta(hours=121)), (None, None, None, None, None, t0 + dt.timedelta(hours=130)),
            (4, 1, "F4", 119 * hour, 2 * hour, t0 + dt.timedelta(hours=131)), (None, None, None, None, None, t0 + dt.timedelta(days=20))]
    source, sink, ckpt = tempfile.mkdtemp(prefix="landing-"), scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    done = []
    for i, part in enumerate([rows[:4], rows[4:]]):
        spark.createDataFrame(part, runway.LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
        got = runway.assign_servers(spark, source, sink, ckpt)
        done.append(sorted((r.job_id, r.server, r.start_us) for r in got.collect()))
        if i == 0:
            assert [r.job_id for r in runway._assignment_tables(spark, sink)["placed"].read().collect()] == [3]
    assert done[0] == [(1, 1, hour), (2, 2, 2 * hour)]
    assert done[1] == [*done[0], (3, 1, 121 * hour), (4, 1, 119 * hour)]
