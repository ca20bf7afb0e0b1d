"""Runway queue jobs over a folder holding ``runway_log``.

The log has one row per recorded flight operation on a runway group (a queue),
in microseconds after the window start; resent records repeat a job.  Every
job with a known service time is replayed first come first served on two
runways over a 720-hour window unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators import distributions, queues
from quadrant.runtime import read_table, scratch_path
from quadrant.sources import versioned

RUNWAYS = 2
HORIZON_US = 720 * 3_600_000_000
WAIT_TARGET_MIN = 2.0
WHAT_IF_SERVERS = (1, 2, 3)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runway_log")


def _replayed(spark: SparkSession, data_dir: str, servers: int = RUNWAYS) -> DataFrame:
    return queues.assign_servers(_jobs(spark, data_dir), servers)


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.distinct_jobs(_log(spark, data_dir))


def assign_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replayed(spark, data_dir).select(
        "queue_id", "job_id", "server", "start_us", "completion_us", "wait_us")


def assign_single_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replayed(spark, data_dir, 1).select(
        "queue_id", "job_id", "start_us", "completion_us", "wait_us")


def queue_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.queue_durations(_replayed(spark, data_dir))


def job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.job_timeline(_replayed(spark, data_dir))


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.hourly_arrivals(_replayed(spark, data_dir))


def server_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.server_utilization(_replayed(spark, data_dir), HORIZON_US)


def queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.queue_summary(_replayed(spark, data_dir), RUNWAYS, HORIZON_US)


def erlang_c(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.erlang_c(_jobs(spark, data_dir), RUNWAYS, HORIZON_US)


def min_servers_for_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = queues.queue_rates(_jobs(spark, data_dir), HORIZON_US)
    return queues.min_servers_for_wait(rates, WAIT_TARGET_MIN)


def servers_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.servers_what_if(_log(spark, data_dir), WHAT_IF_SERVERS, HORIZON_US)


def queue_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.busy_periods(_replayed(spark, data_dir))


def _staged(df: DataFrame) -> DataFrame:
    """``df`` written once, for jobs that read a replay several times."""
    path = scratch_path(df.sparkSession, "replayed-jobs")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def queue_length_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.hourly_lengths(_staged(_replayed(spark, data_dir)))


def wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(_staged(queues.wait_minutes(_replayed(spark, data_dir))),
                                   "w", "queue_id", bins=15)


def wait_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.kernel_density(_staged(queues.wait_minutes(_replayed(spark, data_dir))),
                                        "w", "queue_id", points=200, bins=15)


def wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.wait_quantiles_approx(_replayed(spark, data_dir))


def flight_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return queues.flight_report_lines(_replayed(spark, data_dir))


def server_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    util = queues.server_utilization(_replayed(spark, data_dir), HORIZON_US)
    return queues.server_report_lines(util)


def queue_report(log: DataFrame, out_dir: str, servers: int = RUNWAYS,
                 horizon_us: int = HORIZON_US) -> DataFrame:
    """Replay the log once, write the per-job, per-server, histogram,
    density and report-line tables as one committed run under ``out_dir``,
    and return one row per queue with observed and theoretical waits.

    The per-job table is written first and every other table is derived from
    what was written, so the replay runs once and later stages recompute
    from the written table, not from the log.
    """
    jobs = _staged(queues.assign_servers(queues.distinct_jobs(log), servers))
    util = queues.server_utilization(jobs, horizon_us)
    waits = queues.wait_minutes(jobs)
    _write_concurrently({
        "queue_job_table": queues.queue_durations(jobs),
        "server_utilization": util,
        "wait_histogram": distributions.histogram(waits, "w", "queue_id"),
        "wait_density": distributions.kernel_density(waits, "w", "queue_id"),
        "flight_report_lines": queues.flight_report_lines(jobs),
        "server_report_lines": queues.server_report_lines(util),
    }, out_dir)
    summary = queues.queue_summary(jobs, servers, horizon_us)
    theory = queues.erlang_c(jobs, servers, horizon_us)
    return summary.join(theory.select("queue_id", "rho", "wq_min"), "queue_id").select(
        "queue_id", "jobs", "jobs_per_hour", "mean_wait_min", "max_wait_min",
        "utilization", "rho", F.col("wq_min").alias("wq_theory_min"))


def _write_concurrently(tables: dict[str, DataFrame], out_dir: str, parallel: int = 6) -> None:
    """Write independent report tables as concurrent Spark jobs, then commit
    them as one run."""
    from concurrent.futures import ThreadPoolExecutor

    run = versioned.Run(next(iter(tables.values())).sparkSession, out_dir)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda kv: run.write(*kv), tables.items()))
    run.commit()


def runway_queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_report(_log(spark, data_dir), scratch_path(spark, "runway-report"))


def mmc_assumption_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each queue's arrival gaps and service times are exponential, as
    the M/M/c theory assumes."""
    jobs = _jobs(spark, data_dir)
    samples = (distributions.arrival_gaps(jobs).select("queue_id", F.lit("gap").alias("measure"), F.col("gap_us").alias("us"))
               .unionByName(jobs.select("queue_id", F.lit("service").alias("measure"), F.col("service_us").alias("us"))))
    return distributions.exponential_test(samples, ["queue_id", "measure"], "us").select(
        "queue_id", "measure", "n", (F.col("mean") / 60_000_000).alias("mean_min"), "cv", "ks", "statistic", "exponential")


def arrivals_from_gaps(gaps: DataFrame) -> DataFrame:
    """Arrival times rebuilt from ``queue_id, job_id, seq, gap_us`` rows."""
    return queues.arrivals_from_gaps(gaps, HORIZON_US).select(
        "queue_id", "job_id", "arrival_us")



# Reference SQL (DuckDB) for the M/M/2 theory per queue: one row per job id
# (its earliest record among rows with a known service time), rates from the
# 720-hour window, closed-form Erlang C for two servers.
MM2_THEORY_PER_QUEUE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id
            ORDER BY recorded_at, queue_id, arrival_us, service_us) AS rn
  FROM runway_log WHERE service_us IS NOT NULL),
jobs AS (SELECT * FROM ranked WHERE rn = 1),
rates AS (
  SELECT queue_id, count(*) AS jobs, count(*) / 720.0 AS lam,
         3600000000.0 / avg(service_us) AS mu
  FROM jobs GROUP BY queue_id),
theory AS (
  SELECT *, lam / mu AS a, lam / mu / 2 AS rho FROM rates)
SELECT queue_id, jobs, lam AS lambda_per_hour, mu AS mu_per_hour, rho, rho < 1 AS stable,
       CASE WHEN rho < 1 THEN 1 / (1 + a + a * a / (2 * (1 - rho))) END AS p0,
       CASE WHEN rho < 1 THEN (1 / (1 + a + a * a / (2 * (1 - rho)))) * a * a * rho
                              / (2 * (1 - rho) * (1 - rho)) END AS lq,
       CASE WHEN rho < 1 THEN (1 / (1 + a + a * a / (2 * (1 - rho)))) * a * a * rho
                              / (2 * (1 - rho) * (1 - rho)) / lam * 60 END AS wq_min
FROM theory
"""


# Reference SQL (DuckDB) for the test of exponential gaps and service times.
EXPONENTIAL_TIMES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id
            ORDER BY recorded_at, queue_id, arrival_us, service_us) AS rn
  FROM runway_log WHERE service_us IS NOT NULL),
jobs AS (SELECT * FROM ranked WHERE rn = 1),
samples AS (
  SELECT queue_id, 'service' AS measure, service_us AS us FROM jobs
  UNION ALL
  SELECT queue_id, 'gap', arrival_us - lag(arrival_us, 1, 0) OVER (
         PARTITION BY queue_id ORDER BY arrival_us, job_id) FROM jobs),
placed AS (
  SELECT *, count(*) OVER g AS n, avg(us) OVER g AS mean, stddev_samp(us) OVER g AS sd,
         cume_dist() OVER (g ORDER BY us) AS upto,
         (rank() OVER (g ORDER BY us) - 1) / count(*) OVER g AS below
  FROM samples WINDOW g AS (PARTITION BY queue_id, measure)),
tested AS (
  SELECT queue_id, measure, n, mean, sd / nullif(mean, 0) AS cv,
         max(CASE WHEN mean > 0 THEN greatest(upto - 1 + exp(-us / mean), 1 - exp(-us / mean) - below) END) AS ks
  FROM placed GROUP BY queue_id, measure, n, mean, sd)
SELECT queue_id, measure, n, mean / 60000000 AS mean_min, cv, ks,
       (ks - 0.2 / n) * (sqrt(n) + 0.26 + 0.5 / sqrt(n)) AS statistic,
       (ks - 0.2 / n) * (sqrt(n) + 0.26 + 0.5 / sqrt(n)) <= 1.094 AS exponential
FROM tested
"""
