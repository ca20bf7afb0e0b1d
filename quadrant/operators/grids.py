"""Gridded daily rainfall as long tables.

A slice is one time step of one gridded file: ``source_file, step,
time_days, longitude[], latitude[], rainfall[], fill_value`` with the values
laid out longitude fastest (``cell = lat_index * n_lon + lon_index``).  The
jobs here flatten slices into one row per cell, mask fill markers, keep valid
readings, attach dates, labels and animation frame numbers, and compute the
colour intensity and the in-between frames of an animation.

Work that only needs a slice's arrays (a day's validity, its date) is done on
the compact slice rows before any explode; the explode runs inside the scan
stage, so the long table is never shuffled except where a result needs it
(frame ranking joins a one-row-per-day table; tweening groups by cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions.formats import date_label, offset_to_date, sqrt_scale
from quadrant.runtime import bounded_broadcast

# Longest plausible calendar of days, for the size-checked broadcast of the
# day table (one row per distinct date).
MAX_DAYS = 200_000

# Repeated slices whose keys are broadcast, some 10 MB.
MAX_REPEATS = 100_000


def distinct_slices(slices: DataFrame) -> DataFrame:
    """Each ``(source_file, step)`` once; repeated deliveries are exact copies.

    The repeated keys are found first, from the key columns alone, so that only
    their slices are shuffled.  Where more than ``MAX_REPEATS`` keys repeat, all
    slices are.
    """
    key = ["source_file", "step"]
    again = slices.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").select(*[F.col(k).alias(f"_{k}") for k in key])
    repeats = again.limit(MAX_REPEATS + 1).count()
    if repeats == 0:
        return slices
    if repeats > MAX_REPEATS:
        return slices.dropDuplicates(key)
    again = F.broadcast(again)
    same = F.col("source_file").eqNullSafe(F.col("_source_file")) & F.col("step").eqNullSafe(F.col("_step"))
    return slices.join(again, same, "left_anti").union(slices.join(again, same, "left_semi").dropDuplicates(key))


def slice_steps(slices: DataFrame, first: int = 1, last: int | None = None) -> DataFrame:
    """Slices whose 1-based step lies in ``first..last``, to the end of the
    time axis if there is no ``last``."""
    chosen = slices.where(F.col("step") >= first)
    return chosen if last is None else chosen.where(F.col("step") <= last)


def with_dates(slices: DataFrame) -> DataFrame:
    """Adds the slice's calendar ``date`` and printed ``date_label``."""
    return slices.withColumn("date", offset_to_date("time_days")) \
                 .withColumn("date_label", date_label("date"))


def masked_value(value: Column, fill: Column) -> Column:
    """NULL where the stored value is NaN or equals the file's fill marker
    (compared as stored doubles); otherwise the value, negatives included."""
    return F.when(F.isnan(value) | (fill.isNotNull() & (value == fill)),
                  F.lit(None).cast("double")).otherwise(value)


def is_valid(value: Column, fill: Column) -> Column:
    """A present, non-negative reading that is not a fill marker or NaN."""
    return (value.isNotNull() & ~F.isnan(value)
            & (fill.isNull() | (value != fill)) & (value >= 0))


def cells(slices: DataFrame, keep: list[str]) -> DataFrame:
    """One row per slice and cell: ``keep`` columns, ``cell`` (0-based),
    ``longitude``, ``latitude`` and the stored ``value``."""
    n = F.size("longitude")
    exploded = slices.select(*keep, "longitude", "latitude", "fill_value",
                             F.posexplode("rainfall").alias("cell", "value"))
    return exploded.select(
        *keep, F.col("cell").cast("int").alias("cell"),
        F.element_at("longitude", (F.col("cell") % n) + 1).alias("longitude"),
        F.element_at("latitude", F.floor(F.col("cell") / n).cast("int") + 1).alias("latitude"),
        "value", "fill_value")


def mask_fill(slices: DataFrame) -> DataFrame:
    """Per slice and cell, the reading with fill markers and NaN as NULL."""
    c = cells(distinct_slices(slices), ["source_file", "step"])
    return c.select("source_file", "step", "cell",
                    masked_value(F.col("value"), F.col("fill_value")).alias("rainfall"))


def valid_readings(masked: DataFrame) -> DataFrame:
    """Rows of :func:`mask_fill` holding a present, non-negative reading."""
    return masked.where(F.col("rainfall").isNotNull() & (F.col("rainfall") >= 0))


def intensity(masked: DataFrame, lo: float = 0.0, hi: float = 200.0) -> DataFrame:
    """Colour intensity of every masked reading on a square-root scale."""
    return masked.select("source_file", "step", "cell",
                         sqrt_scale("rainfall", lo, hi).alias("intensity"))


def grid_coordinates(slices: DataFrame) -> DataFrame:
    """Every longitude with every latitude of each file, longitude fastest,
    with the flattening cell number.  Two nested explodes of one slice's
    axes per file, so no join is needed."""
    axes = slices.groupBy("source_file").agg(
        F.min_by(F.struct("longitude", "latitude"), "step").alias("_ax"))
    lat = axes.select("source_file", F.col("_ax.longitude").alias("lons"),
                      F.posexplode("_ax.latitude").alias("lat_i", "latitude"))
    both = lat.select("source_file", "lat_i", "latitude", F.size("lons").alias("_n"),
                      F.posexplode("lons").alias("lon_i", "longitude"))
    return both.select("source_file",
                       (F.col("lat_i") * F.col("_n") + F.col("lon_i")).cast("int").alias("cell"),
                       "longitude", "latitude")


def grid_to_long(slices: DataFrame) -> DataFrame:
    """Every stored slice flattened, repeats kept, values as stored."""
    c = cells(slices, ["source_file", "step"])
    return c.select("source_file", "step", "longitude", "latitude",
                    F.col("value").alias("rainfall"))


def slice_dates(slices: DataFrame) -> DataFrame:
    """Each distinct slice with its date and printed label."""
    return with_dates(slices.select("source_file", "step", "time_days")
                      .dropDuplicates(["source_file", "step"])).drop("time_days")


def _study_slices(slices: DataFrame, first: int, last: int | None) -> DataFrame:
    return with_dates(slice_steps(distinct_slices(slices), first, last))


def frame_days(slices: DataFrame, first: int = 1, last: int | None = None) -> DataFrame:
    """The distinct dates (with labels) that hold at least one valid reading,
    numbered 1, 2, ... in date order.

    A day's validity is tested on the slice arrays with ``exists``, so this
    never explodes cells; the ranking runs over one row per day.
    """
    s = with_dates(slice_steps(slices, first, last))  # repeated slices add no date
    has_valid = F.exists("rainfall", lambda v: is_valid(v, F.col("fill_value")))
    days = s.where(has_valid).select("date", "date_label").distinct()
    return days.withColumn("frame", F.dense_rank().over(Window.orderBy("date")).cast("int"))


def rainfall_frames(slices: DataFrame, first: int = 1, last: int | None = None,
                    lo: float = 0.0, hi: float = 200.0) -> DataFrame:
    """The long table of valid readings in steps ``first..last``: longitude,
    latitude, date, label, reading, frame number and colour intensity."""
    s = _study_slices(slices, first, last)
    c = cells(s, ["date", "date_label"]).where(is_valid(F.col("value"), F.col("fill_value")))
    days = bounded_broadcast(frame_days(slices, first, last).select("date", "frame"), MAX_DAYS)
    return c.join(days, "date").select(
        "longitude", "latitude", "date", "date_label", F.col("value").alias("rainfall"),
        "frame", sqrt_scale(F.col("value"), lo, hi).alias("intensity"))


def study_readings(slices: DataFrame, first: int = 1, last: int | None = None) -> DataFrame:
    """``longitude, latitude, date, rainfall`` of the valid readings in steps
    ``first..last``."""
    c = cells(_study_slices(slices, first, last), ["date"])
    return c.where(is_valid(F.col("value"), F.col("fill_value"))).select("longitude", "latitude", "date", F.col("value").alias("rainfall"))


def monthly_totals(slices: DataFrame, first: int = 1, last: int | None = None) -> DataFrame:
    """Per grid cell and calendar month: days with a
    valid reading, wet days (reading above 0), total, mean and largest daily
    rainfall.  One explode in the scan stage and one aggregation whose
    partial step folds a task's days together before the shuffle; cells and
    months are many and even, so no key is hot."""
    s = _study_slices(slices, first, last)
    c = cells(s, ["date"]).where(is_valid(F.col("value"), F.col("fill_value")))
    v = F.col("value")
    return (c.groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                      "longitude", "latitude")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count(F.when(v > 0, F.lit(1))).alias("wet_days"),
                 F.sum(v).alias("total_mm"), F.avg(v).alias("mean_mm"),
                 F.max(v).alias("max_mm")))


def _readings(slices: DataFrame) -> DataFrame:
    """Every valid reading as ``date, longitude, latitude, value``."""
    c = cells(with_dates(distinct_slices(slices)), ["date"])
    return c.where(is_valid(F.col("value"), F.col("fill_value"))).drop("cell", "fill_value")


def yearly_extremes(slices: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """Per grid cell and calendar year: days with a reading, rain on wet days,
    the heaviest day and five consecutive days, mean rain of a wet day, days of
    10 and 20 mm or more, and the longest dry and wet spells.

    A day without a reading ends a spell.  All windows are one cell's year, at
    most 366 rows, and share one shuffle.
    """
    year = ["longitude", "latitude", "year"]
    days = _readings(slices).select("longitude", "latitude", F.year("date").alias("year"), F.dayofyear("date").alias("day"),
                                    "value", (F.col("value") >= wet_mm).alias("wet"))
    five = Window.partitionBy(*year).orderBy("day").rangeBetween(-4, 0)
    alike = F.row_number().over(Window.partitionBy(*year, "wet").orderBy("day"))
    spells = (days.withColumns({"five": F.when(F.count("*").over(five) == 5, F.sum("value").over(five)), "spell": F.col("day") - alike})
              .groupBy(*year, "wet", "spell")
              .agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.max("value").alias("most"), F.max("five").alias("five"),
                   F.count_if(F.col("value") >= 10).alias("ten"), F.count_if(F.col("value") >= 20).alias("twenty")))
    wet = F.col("wet")
    rain, wet_days = F.coalesce(F.sum(F.when(wet, F.col("total"))), F.lit(0.0)), F.sum(F.when(wet, F.col("n")))
    longest = lambda kind: F.coalesce(F.max(F.when(kind, F.col("n"))), F.lit(0)).cast("long")
    return spells.groupBy(*year).agg(
        F.sum("n").alias("days"), rain.alias("wet_total"), F.max("most").alias("max_1day"), F.max("five").alias("max_5day"),
        (rain / wet_days).alias("intensity"), F.sum("ten").alias("days_10mm"), F.sum("twenty").alias("days_20mm"),
        longest(~wet).alias("longest_dry"), longest(wet).alias("longest_wet"))


def regional_days(slices: DataFrame, lon=(68.0, 98.0), lat=(8.0, 38.0), wet_mm: float = 1.0) -> DataFrame:
    """Per date, over the cells of a box: readings, mean rainfall, the wet share
    of the area, and the sum of daily means since 1 January.

    Cells weigh by their area, the cosine of their latitude.  The running sum
    is over one row per day.
    """
    weight = F.cos(F.radians("latitude"))
    days = clip_bbox(_readings(slices), lon, lat).groupBy("date").agg(
        F.count("*").alias("cells"), (F.sum(weight * F.col("value")) / F.sum(weight)).alias("mean_mm"),
        (F.sum(F.when(F.col("value") >= wet_mm, weight).otherwise(0.0)) / F.sum(weight)).alias("wet_share"))
    so_far = Window.partitionBy(F.year("date")).orderBy("date")
    return days.withColumn("year_to_date_mm", F.sum("mean_mm").over(so_far))


def file_counts(slices: DataFrame) -> DataFrame:
    """Per file of an archive read with its errors: ``steps``, ``first_date`` and
    ``last_date``; over all cells ``valid``, ``missing`` and ``negative`` readings;
    ``total_mm`` of the valid ones; and ``error``, why it could not be read to the
    end.

    NaN readings are missing.  The cells are counted within the slices' arrays.
    """
    missing, negative = (F.size(F.filter("rainfall", test)) for test in (F.isnan, lambda v: ~F.isnan(v) & (v < 0)))
    total = F.aggregate("rainfall", F.lit(0.0), lambda so_far, v: so_far + F.when(~F.isnan(v) & (v >= 0), v).otherwise(0.0))
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    day = offset_to_date("time_days")
    return (slices.select("source_file", "step", day.alias("day"), "error", F.size("rainfall").alias("cells"),
                          missing.alias("missing"), negative.alias("negative"), total.alias("total"))
            .groupBy("source_file")
            .agg(F.count("step").alias("steps"), F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                 number(F.col("cells") - F.col("missing") - F.col("negative")).alias("valid"), number("missing").alias("missing"),
                 number("negative").alias("negative"), F.sum("total").alias("total_mm"), F.min("error").alias("error")))


def sort_by_date(frames: DataFrame) -> DataFrame:
    """Rows in ascending date order (cells in coordinate order within a
    day), a range-partitioned global sort."""
    return frames.orderBy("date", "longitude", "latitude")


def stack_slices(tables: list[DataFrame]) -> DataFrame:
    """Append slice or long tables from several sources, keeping repeats."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def clip_bbox(frames: DataFrame, lon=(68.0, 98.0), lat=(8.0, 38.0)) -> DataFrame:
    """Rows inside a longitude/latitude box, both ends included."""
    return frames.where(F.col("longitude").between(*lon) & F.col("latitude").between(*lat))


def interpolate_frames(frames: DataFrame, steps: int = 4) -> DataFrame:
    """Linear in-between values for each cell from one day's reading to the
    next calendar day's: ``steps`` rows per bridged day, k = 0..steps-1.
    Days without a reading are not bridged.  A window per cell (one row per
    day at most) finds the next reading."""
    w = Window.partitionBy("longitude", "latitude").orderBy("date")
    nxt = frames.select("longitude", "latitude", "date", "rainfall",
                        F.lead("date").over(w).alias("_nd"),
                        F.lead("rainfall").over(w).alias("_nv"))
    pairs = nxt.where(F.col("_nd") == F.date_add("date", 1))
    k = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k")
    out = pairs.select("longitude", "latitude", "date", "rainfall", "_nv", k)
    return out.select("longitude", "latitude", "date", F.col("k").cast("int").alias("k"),
                      (F.col("rainfall") + (F.col("_nv") - F.col("rainfall"))
                       * F.col("k") / F.lit(float(steps))).alias("rainfall"))
