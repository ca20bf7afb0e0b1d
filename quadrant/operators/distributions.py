"""Per-group distributions of a numeric column: equal-width histograms and
Gaussian kernel densities, as tables rather than plots, and a test for the
exponential distribution.

The first two need per-group statistics (least and greatest value, count, standard
deviation) back on every row.  These come from one partial-aggregated
``groupBy`` and are joined on the group key: one row per group, broadcast by
adaptive execution when small.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.operators import sequential


def _range_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(value).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.stddev_samp(value).alias("_sd"))


def histogram(df: DataFrame, value: str, group: str, bins: int = 15) -> DataFrame:
    """Counts of ``value`` per ``group`` in ``bins`` equal-width bins from the
    least to the greatest value, empty bins included.

    Edges are ``e_i = lo + i * (hi - lo) / bins``; bin i holds ``e_i <= v <
    e_(i+1)`` and the last bin also holds ``hi``.  When all values are equal
    the range is widened by 0.5 each way.  The bin index is computed from the
    scaled value and then corrected against the edges themselves, so rounding
    never puts a value on the wrong side of an edge.
    """
    st = _range_stats(df.where(F.col(value).isNotNull()), group, value).select(
        group,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
        .otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
        .otherwise(F.col("_max")).alias("_hi"))
    lo, hi, v = F.col("_lo"), F.col("_hi"), F.col(value)

    def edge(i):
        return lo + i * (hi - lo) / F.lit(bins)

    raw = F.floor((v - lo) / (hi - lo) * F.lit(bins)).cast("int")
    i0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    idx = (F.when(v < edge(i0), i0 - 1)
           .when((v >= edge(i0 + 1)) & (i0 < bins - 1), i0 + 1)
           .otherwise(i0))
    counts = (df.where(v.isNotNull()).join(st, group)
              .groupBy(group, idx.alias("bin")).agg(F.count("*").alias("_c")))
    every = st.select(group, "_lo", "_hi",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (every.join(counts, [group, "bin"], "left")
            .select(group, F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin")).alias("bin_start"),
                    edge(F.col("bin") + 1).alias("bin_end"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("jobs")))


def kernel_density(df: DataFrame, value: str, group: str, points: int = 200,
                   bins: int = 15) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group`` on ``points``
    evenly spaced points from the least to the greatest value, with Scott's
    bandwidth ``h = s * n^(-1/5)`` (s the sample standard deviation), and the
    curve scaled to a ``bins``-bin histogram's counts.

    Groups with fewer than two values or zero variance give no rows.  Values
    are first counted per distinct value (partial aggregation); each distinct
    value then contributes to every point and the contributions are combined
    by a partial aggregation, so the shuffle carries ``points`` rows per
    group and task, not per value.
    """
    st = (_range_stats(df.where(F.col(value).isNotNull()), group, value)
          .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
          .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    # Equal values contribute equal kernels: weight each distinct value by how
    # often it occurs, so the explode is over distinct values, not rows.
    distinct = (df.where(F.col(value).isNotNull())
                .groupBy(group, value).agg(F.count(F.lit(1)).alias("_w")))
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    z = (x - F.col(value)) / F.col("_h")
    sums = (distinct.join(st, group)
            .select(group, value, "_w", "_min", "_max", "_h",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .groupBy(group, "point").agg(F.sum(F.col("_w") * F.exp(-0.5 * z * z)).alias("_k")))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    dens = F.col("_k") / norm
    return (sums.join(st, group)
            .select(group, F.col("point").cast("int").alias("point"),
                    (F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min"))
                     / F.lit(points - 1)).alias("x"),
                    F.col("_h").alias("bandwidth"),
                    dens.alias("density"),
                    (dens * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(bins))
                    .alias("scaled")))


def arrival_gaps(jobs: DataFrame) -> DataFrame:
    """``queue_id`` and ``gap_us``, the time since the queue's previous arrival
    (since 0 for its first job).  Queues are split into range slices."""
    ordered = sequential.order_by_range(jobs.select("queue_id", "arrival_us", "job_id"), ["queue_id", "arrival_us", "job_id"])
    slices = sequential.before_slice(ordered, ["queue_id"], F.max("arrival_us"), lambda w: F.lag("_end").over(w))
    own = F.lag("arrival_us").over(Window.partitionBy("queue_id", sequential.SLICE).orderBy("arrival_us", "job_id"))
    return slices.select("queue_id", (F.col("arrival_us") - F.coalesce(own, "_before", F.lit(0))).alias("gap_us"))


def exponential_test(samples: DataFrame, keys: list[str], value: str, limit: float = 1.094) -> DataFrame:
    """Per group of ``keys``: ``n``, ``mean``, ``cv`` (sample deviation / mean),
    ``ks`` (largest distance between the sample's distribution and the
    exponential one of that mean), Stephens's ``statistic`` for an estimated
    mean, and ``exponential``, whether it stays within ``limit`` (5% level).

    Values are not negative; nulls are left out.  Where the mean is 0, all but
    ``n`` and ``mean`` are null.  Equal values are counted first, and the
    running counts are split into range slices.
    """
    known = samples.where(F.col(value).isNotNull())
    stats = known.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd"))
    jumps = sequential.order_by_range(known.groupBy(*keys, value).agg(F.count("*").alias("_c")), [*keys, value])
    slices = sequential.before_slice(jumps, keys, F.sum("_c"), lambda w: F.sum("_end").over(w) - F.col("_end"))
    own = F.sum("_c").over(Window.partitionBy(*keys, sequential.SLICE).orderBy(value))
    names = [F.col(k).alias(f"_{i}") for i, k in enumerate(keys)]
    steps = slices.select(*names, F.col(value).alias("_x"), "_c", (own + F.col("_before")).alias("_upto"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)])
    expected = 1 - F.exp(-F.col("_x") / F.when(F.col("mean") > 0, F.col("mean")))
    apart = F.greatest(F.col("_upto") / F.col("n") - expected, expected - (F.col("_upto") - F.col("_c")) / F.col("n"))
    root = F.sqrt("n")
    statistic = (F.col("ks") - 0.2 / F.col("n")) * (root + 0.26 + 0.5 / root)
    return (steps.join(stats, same).groupBy(*keys, "n", "mean", "_sd").agg(F.max(apart).alias("ks"))
            .select(*keys, "n", "mean", (F.col("_sd") / F.when(F.col("mean") > 0, F.col("mean"))).alias("cv"), "ks",
                    statistic.alias("statistic"), (statistic <= limit).alias("exponential")))
