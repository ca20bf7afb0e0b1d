"""Rainfall grid jobs over a folder holding ``rain_slices``.

``rain_slices`` holds one row per time step of each gridded daily rainfall
file, as decoded (see :mod:`quadrant.sources.netcdf` for reading the files
themselves).  The study keeps steps 1 to 365, masks each file's fill marker,
keeps valid readings and numbers the days as animation frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators import grids
from quadrant.runtime import bounded_broadcast, read_table, scratch_path
from quadrant.sources import netcdf, versioned

FIRST_STEP, LAST_STEP = 1, 365
LON_BOX, LAT_BOX = (68.0, 98.0), (8.0, 38.0)
TWEEN_STEPS = 4


def _slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rain_slices")


def mask_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.mask_fill(_slices(spark, data_dir))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.valid_readings(grids.mask_fill(_slices(spark, data_dir)))


def sqrt_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.intensity(grids.mask_fill(_slices(spark, data_dir)))


def grid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.grid_coordinates(_slices(spark, data_dir))


def grid_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.grid_to_long(_slices(spark, data_dir))


def slice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.slice_dates(_slices(spark, data_dir))


def slice_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    s = grids.slice_steps(_slices(spark, data_dir), FIRST_STEP, LAST_STEP)
    return grids.slice_dates(s).select("source_file", "step", "date")


def frame_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.frame_days(_slices(spark, data_dir), FIRST_STEP, LAST_STEP)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_index(spark, data_dir).select("date", "date_label")


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.rainfall_frames(_slices(spark, data_dir), FIRST_STEP, LAST_STEP)


def clip_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.clip_bbox(_frames(spark, data_dir), LON_BOX, LAT_BOX)


def interpolate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.interpolate_frames(grids.study_readings(_slices(spark, data_dir), FIRST_STEP, LAST_STEP), TWEEN_STEPS)


def rainfall_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.monthly_totals(_slices(spark, data_dir))


def rainfall_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.yearly_extremes(_slices(spark, data_dir))


def regional_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.regional_days(_slices(spark, data_dir), LON_BOX, LAT_BOX)


def write_frames(frames: DataFrame, out_dir: str) -> str:
    """Write the long table partitioned by year and month as one committed
    run under ``out_dir``; returns the written path."""
    parted = frames.withColumns({"year": F.year("date"), "month": F.month("date")})
    paths = versioned.write_tables({"rainfall_frames": parted}, out_dir,
                                   partition_by={"rainfall_frames": ["year", "month"]})
    return paths["rainfall_frames"]


def rainfall_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and writes the long table, then returns it in date order, read
    back from what was written."""
    path = write_frames(_frames(spark, data_dir), scratch_path(spark, "rainfall-frames"))
    cols = ["longitude", "latitude", "date", "date_label", "rainfall", "frame", "intensity"]
    return grids.sort_by_date(spark.read.parquet(path).select(*cols))


def ingest_archive(spark: SparkSession, folder: str, out_dir: str, **names: str) -> dict[str, DataFrame]:
    """Load the gridded files under ``folder`` into tables below ``out_dir``, which
    become visible together, and return these:

    * ``readings``: ``longitude, latitude, date, rainfall`` and ``source_file`` of
      every valid reading, by year;
    * ``attributes``: every attribute of every variable, per file;
    * ``files``: dates, counts and total of every file that was read;
    * ``unreadable``: every other file, with the reason.

    Cells that hold the variable's fill value or its ``missing_value``, as stored,
    are missing.  A file that breaks off midway is unreadable as a whole.
    ``names`` are those of the files' variables, as for :func:`netcdf.read_grid`.
    """
    slices = netcdf.read_grid(spark, folder, masked=True, errors=True, **names)
    run = versioned.Run(spark, out_dir)
    counts = spark.read.parquet(run.write("counts", grids.file_counts(slices)))
    broken = counts.where("error IS NOT NULL").select("source_file", "error")
    run.write("unreadable", broken)
    run.write("files", counts.where("error IS NULL").drop("error"))
    run.write("attributes", netcdf.grid_attributes(spark, folder, errors=True))
    whole = slices.where("step IS NOT NULL").join(bounded_broadcast(broken), "source_file", "left_anti")
    cells = grids.cells(grids.with_dates(whole), ["source_file", "date"])
    readings = cells.where(grids.is_valid(F.col("value"), F.lit(None))).select(
        "longitude", "latitude", "date", F.col("value").alias("rainfall"), "source_file", F.year("date").alias("year"))
    run.write("readings", readings, ["year"])
    run.commit()
    return {name: spark.read.parquet(path) for name, path in run.paths.items() if name != "counts"}


# Reference SQL (DuckDB) for the grid jobs.

_DISTINCT_SLICES = "SELECT DISTINCT ON (source_file, step) * FROM rain_slices"

_CELLS = """
SELECT source_file, step, time_days, fill_value,
       generate_subscripts(rainfall, 1) - 1 AS cell, unnest(rainfall) AS v,
       longitude, latitude
FROM ({src})
"""

_MASKED = ("CASE WHEN isnan(v) OR (fill_value IS NOT NULL AND v = fill_value) "
           "THEN NULL ELSE v END")

MASKED_CELLS_SQL = f"""
SELECT source_file, step, CAST(cell AS INTEGER) AS cell, {_MASKED} AS rainfall
FROM ({_CELLS.format(src=_DISTINCT_SLICES)})
"""

VALID_CELLS_SQL = f"""
SELECT * FROM ({MASKED_CELLS_SQL}) WHERE rainfall IS NOT NULL AND rainfall >= 0
"""

CELL_INTENSITY_SQL = f"""
SELECT source_file, step, cell,
       CASE WHEN rainfall IS NOT NULL
            THEN sqrt(greatest(least(rainfall, 200), 0)) / sqrt(200) END AS intensity
FROM ({MASKED_CELLS_SQL})
"""

FLATTENED_SLICES_SQL = f"""
SELECT source_file, step, longitude[cell % len(longitude) + 1] AS longitude,
       latitude[cell // len(longitude) + 1] AS latitude, v AS rainfall
FROM ({_CELLS.format(src="SELECT * FROM rain_slices")})
"""

FILE_GRID_CELLS_SQL = """
WITH axes AS (
  SELECT source_file, arg_min(longitude, step) AS lons, arg_min(latitude, step) AS lats
  FROM rain_slices GROUP BY source_file),
lat AS (
  SELECT source_file, lons, generate_subscripts(lats, 1) - 1 AS lat_i, unnest(lats) AS latitude
  FROM axes)
SELECT source_file, CAST(lat_i * len(lons) + generate_subscripts(lons, 1) - 1 AS INTEGER) AS cell,
       unnest(lons) AS longitude, latitude
FROM lat
"""

SLICE_DATES_SQL = """
SELECT DISTINCT source_file, step,
       DATE '1900-12-31' + CAST(floor(time_days) AS INTEGER) AS date,
       strftime(DATE '1900-12-31' + CAST(floor(time_days) AS INTEGER), '%B %d, %Y') AS date_label
FROM rain_slices
"""

STUDY_STEPS_SQL = f"""
SELECT source_file, step, date FROM ({SLICE_DATES_SQL}) WHERE step BETWEEN 1 AND 365
"""

def _valid_cells(slices: str) -> str:
    return f"""
SELECT DATE '1900-12-31' + CAST(floor(time_days) AS INTEGER) AS date,
       longitude[cell % len(longitude) + 1] AS lon,
       latitude[cell // len(longitude) + 1] AS lat, v
FROM ({_CELLS.format(src=slices)})
WHERE v IS NOT NULL AND NOT isnan(v) AND (fill_value IS NULL OR v <> fill_value) AND v >= 0
"""


_VALID_STUDY_CELLS = _valid_cells(_DISTINCT_SLICES + " WHERE step BETWEEN 1 AND 365")

FRAME_NUMBERS_SQL = f"""
SELECT date, strftime(date, '%B %d, %Y') AS date_label,
       CAST(dense_rank() OVER (ORDER BY date) AS INTEGER) AS frame
FROM (SELECT DISTINCT date FROM ({_VALID_STUDY_CELLS}))
"""

DAYS_WITH_READINGS_SQL = f"""
SELECT date, date_label FROM ({FRAME_NUMBERS_SQL})
"""

LONG_RAINFALL_TABLE_SQL = f"""
SELECT c.lon AS longitude, c.lat AS latitude, c.date, f.date_label, c.v AS rainfall, f.frame,
       sqrt(least(c.v, 200)) / sqrt(200) AS intensity
FROM ({_VALID_STUDY_CELLS}) c JOIN ({FRAME_NUMBERS_SQL}) f ON c.date = f.date
"""

BOXED_RAINFALL_SQL = f"""
SELECT * FROM ({LONG_RAINFALL_TABLE_SQL})
WHERE longitude BETWEEN 68 AND 98 AND latitude BETWEEN 8 AND 38
"""

DAY_TO_DAY_TWEEN_SQL = f"""
WITH r AS (SELECT longitude, latitude, date, rainfall FROM ({LONG_RAINFALL_TABLE_SQL})),
p AS (
  SELECT a.longitude, a.latitude, a.date, a.rainfall AS v0, b.rainfall AS v1,
         unnest([0, 1, 2, 3]) AS k
  FROM r a
  JOIN r b ON a.longitude = b.longitude AND a.latitude = b.latitude AND b.date = a.date + 1)
SELECT longitude, latitude, date, CAST(k AS INTEGER) AS k, v0 + (v1 - v0) * k / 4.0 AS rainfall
FROM p
"""

MONTHLY_CELL_RAINFALL_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       lon AS longitude, lat AS latitude, count(*) AS days,
       count(*) FILTER (WHERE v > 0) AS wet_days, sum(v) AS total_mm, avg(v) AS mean_mm,
       max(v) AS max_mm
FROM ({_valid_cells(_DISTINCT_SLICES)})
GROUP BY ALL
"""

CELL_YEAR_EXTREMES_SQL = f"""
WITH d AS (
  SELECT lon, lat, year(date) AS y, date, v, v >= 1 AS wet FROM ({_valid_cells(_DISTINCT_SLICES)})),
five AS (
  SELECT a.lon, a.lat, a.y, a.date, sum(b.v) AS total FROM d a
  JOIN d b ON a.lon = b.lon AND a.lat = b.lat AND a.y = b.y AND b.date BETWEEN a.date - 4 AND a.date
  GROUP BY ALL HAVING count(*) = 5),
runs AS (
  SELECT lon, lat, y, wet, count(*) AS n FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY lon, lat, y, wet ORDER BY date) AS INTEGER) AS run FROM d)
  GROUP BY lon, lat, y, wet, run)
SELECT lon, lat, y, count(*), coalesce(sum(v) FILTER (WHERE wet), 0), max(v),
       (SELECT max(total) FROM five f WHERE f.lon = d.lon AND f.lat = d.lat AND f.y = d.y),
       avg(v) FILTER (WHERE wet), count(*) FILTER (WHERE v >= 10), count(*) FILTER (WHERE v >= 20),
       coalesce((SELECT max(n) FROM runs r WHERE r.lon = d.lon AND r.lat = d.lat AND r.y = d.y AND NOT wet), 0),
       coalesce((SELECT max(n) FROM runs r WHERE r.lon = d.lon AND r.lat = d.lat AND r.y = d.y AND wet), 0)
FROM d GROUP BY lon, lat, y
"""

REGION_BY_DAY_SQL = f"""
WITH c AS (
  SELECT date, v, cos(radians(lat)) AS w FROM ({_valid_cells(_DISTINCT_SLICES)})
  WHERE lon BETWEEN 68 AND 98 AND lat BETWEEN 8 AND 38),
days AS (
  SELECT date, count(*) AS cells, sum(w * v) / sum(w) AS mean_mm,
         coalesce(sum(w) FILTER (WHERE v >= 1), 0) / sum(w) AS wet_share
  FROM c GROUP BY date)
SELECT a.date, a.cells, a.mean_mm, a.wet_share, sum(b.mean_mm)
FROM days a JOIN days b ON year(a.date) = year(b.date) AND b.date <= a.date GROUP BY ALL
"""
