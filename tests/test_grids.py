import datetime as dt
import os

import pytest

from quadrant.operators import grids
from quadrant.plans import grids as plans
from tests.compare import assert_same_rows

CASES = [
    (plans.mask_fill, plans.MASKED_CELLS_SQL),
    (plans.valid_readings, plans.VALID_CELLS_SQL),
    (plans.sqrt_scale, plans.CELL_INTENSITY_SQL),
    (plans.grid_to_long, plans.FLATTENED_SLICES_SQL),
    (plans.grid_coordinates, plans.FILE_GRID_CELLS_SQL),
    (plans.slice_dates, plans.SLICE_DATES_SQL),
    (plans.slice_steps, plans.STUDY_STEPS_SQL),
    (plans.frame_index, plans.FRAME_NUMBERS_SQL),
    (plans.distinct_dates, plans.DAYS_WITH_READINGS_SQL),
    (plans.rainfall_frames, plans.LONG_RAINFALL_TABLE_SQL),
    (plans.clip_bbox, plans.BOXED_RAINFALL_SQL),
    (plans.interpolate_frames, plans.DAY_TO_DAY_TWEEN_SQL),
    (plans.rainfall_monthly_totals, plans.MONTHLY_CELL_RAINFALL_SQL),
    (plans.rainfall_extremes, plans.CELL_YEAR_EXTREMES_SQL),
    (plans.regional_daily_rainfall, plans.REGION_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grid_job_matches_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def slice_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, step int, time_days double, "
                                       "longitude array<double>, latitude array<double>, "
                                       "rainfall array<double>, fill_value double")


def test_edge_slice(spark):
    nan = float("nan")
    s = slice_df(spark, [("f", 1, 44561.0, [70.0, 71.0, 72.0], [10.0, 11.0],
                          [0.0, -999.0, 50.0, -1.0, nan, 250.0], -999.0)])
    rows = sorted((r.longitude, r.latitude, r.rainfall, r.date_label, r.intensity, r.frame)
                  for r in grids.rainfall_frames(s).collect())
    assert rows == [(70.0, 10.0, 0.0, "January 01, 2023", 0.0, 1),
                    (72.0, 10.0, 50.0, "January 01, 2023", pytest.approx(0.5), 1),
                    (72.0, 11.0, 250.0, "January 01, 2023", 1.0, 1)]
    masked = {r.cell: r.rainfall for r in grids.mask_fill(s).collect()}
    assert masked[1] is None and masked[4] is None and masked[3] == -1.0


def test_no_fill_marker_masks_only_nan(spark):
    s = slice_df(spark, [("f", 1, 44926.5, [1.0], [2.0, 3.0], [0.0, float("nan")], None)])
    got = {r.cell: r.rainfall for r in grids.mask_fill(s).collect()}
    assert got == {0: 0.0, 1: None}
    d = grids.slice_dates(s).first()
    assert d.date == dt.date(2024, 1, 1) and d.date_label == "January 01, 2024"


def test_frames_follow_dates_not_spelling(spark):
    rows = [("f", i + 1, 44561.0 + off, [1.0], [1.0], [1.0], None)
            for i, off in enumerate([90, 30, 0])]  # April 01, January 31, January 01
    frames = {r.date_label: r.frame for r in grids.frame_days(slice_df(spark, rows)).collect()}
    assert frames == {"January 01, 2023": 1, "January 31, 2023": 2, "April 01, 2023": 3}


def test_tween_skips_missing_days(spark):
    rows = [("f", i + 1, 44561.0 + off, [1.0], [1.0], [v], None)
            for i, (off, v) in enumerate([(0, 0.0), (1, 8.0), (3, 4.0)])]
    out = sorted((r.date.day, r.k, r.rainfall)
                 for r in grids.interpolate_frames(grids.rainfall_frames(slice_df(spark, rows))).collect())
    assert out == [(1, 0, 0.0), (1, 1, 2.0), (1, 2, 4.0), (1, 3, 6.0)]


def test_monthly_totals_known_case(spark):
    nan = float("nan")
    # Made-up two-cell grid: January 30 and 31, February 1, and a repeated
    # delivery of January 31 that must count once.
    rows = [("f", 30, 44590.0, [70.0, 71.0], [10.0], [0.0, 4.0], -1.0),
            ("f", 31, 44591.0, [70.0, 71.0], [10.0], [2.5, -1.0], -1.0),
            ("f", 31, 44591.0, [70.0, 71.0], [10.0], [2.5, -1.0], -1.0),
            ("f", 32, 44592.0, [70.0, 71.0], [10.0], [nan, 7.0], -1.0),
            ("f", 400, 44960.0, [70.0, 71.0], [10.0], [9.0, 9.0], -1.0)]  # a leap year's and later steps count too
    got = {(r.month, r.longitude): (r.days, r.wet_days, r.total_mm, r.max_mm)
           for r in grids.monthly_totals(slice_df(spark, rows)).collect()}
    assert got == {(1, 70.0): (2, 1, 2.5, 2.5), (1, 71.0): (1, 1, 4.0, 4.0),
                   (2, 70.0): (1, 1, 9.0, 9.0),
                   (2, 71.0): (1, 1, 7.0, 7.0)}


def test_extremes_end_spells_at_missing_days(spark):
    # Made-up cell: wet 1 to 3 January and 5 to 10 January, dry on the 11th.
    rain = {1: 2.0, 2: 12.0, 3: 1.0, 5: 1.0, 6: 1.0, 7: 25.0, 8: 1.0, 9: 1.0, 10: 3.0, 11: 0.5}
    rows = [("f", d, 44560.0 + d, [70.0], [10.0], [v], None) for d, v in rain.items()]
    got = grids.yearly_extremes(slice_df(spark, rows)).first()
    assert tuple(got) == (70.0, 10.0, 2023, 10, 47.0, 25.0, 31.0, pytest.approx(47 / 9), 2, 1, 1, 6)


@pytest.mark.parametrize("most", [0, 5, 100_000])
def test_repeated_slices_count_once(spark, monkeypatch, most):
    # Made-up deliveries: some slices come twice or three times, one has no step.
    monkeypatch.setattr(grids, "MAX_REPEATS", most)
    keys = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 1), ("b", 1), ("b", None), ("b", None)]
    s = slice_df(spark, [(f, i, 44561.0, [1.0], [1.0], [float(i or 0)], None) for f, i in keys])
    assert sorted((tuple(r)[:2] for r in grids.distinct_slices(s).collect()), key=str) == sorted(set(keys), key=str)


def test_long_table_comes_in_date_order(spark, data_root):
    rows = [(r.date, r.longitude, r.latitude) for r in plans.rainfall_frames(spark, os.path.join(data_root, "sf0.01")).select("date", "longitude", "latitude").collect()]
    assert len({r[0] for r in rows}) > 1 and rows == sorted(rows)
