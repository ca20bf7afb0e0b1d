import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrant.operators import regression, survey
from quadrant.plans import survey as plans
from tests.compare import assert_same_rows


def tiny(spark):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    return spark.createDataFrame(rows, "row_id long, x double, y double")


def test_known_least_squares_case(spark):
    df = tiny(spark)
    fit = regression.ols_fit(df, "y", ["x"]).withColumn("model", F.lit("m"))
    r = fit.first()
    assert r.coef == pytest.approx([2.2, 0.6])
    assert r.std_err == pytest.approx([0.938083, 0.282843], abs=1e-6)
    assert r.t_value == pytest.approx([2.345208, 2.121320], abs=1e-6)
    assert r.p_value == pytest.approx([0.100743, 0.124027], abs=1e-6)
    assert r.r_squared == pytest.approx(0.6)
    assert r.adj_r_squared == pytest.approx(0.466667, abs=1e-6)
    assert r.f_statistic == pytest.approx(4.5)
    assert r.f_pvalue == pytest.approx(0.124027, abs=1e-6)
    assert r.log_likelihood == pytest.approx(-5.259770, abs=1e-6)
    assert r.aic == pytest.approx(14.519539, abs=1e-6)
    assert r.bic == pytest.approx(13.738415, abs=1e-6)
    assert r.condition_number == pytest.approx(8.365746, abs=1e-6)
    # 95% interval from the t quantile with 3 degrees of freedom (3.182446)
    assert r.ci_low[1] == pytest.approx(0.6 - 3.182446 * 0.282843, abs=1e-5)
    resid = regression.predictions(df.withColumn("model", F.lit("m")), fit, "y", ["x"], keys=["model"])
    d = regression.residual_diagnostics(resid, fit, ["model"], ["row_id"]).first()
    assert d.skew == pytest.approx(0.288675, abs=1e-6)
    assert d.kurtosis == pytest.approx(1.45, abs=1e-6)
    assert d.jarque_bera == pytest.approx(0.569965, abs=1e-6)
    assert d.durbin_watson == pytest.approx(2.016667, abs=1e-6)
    assert d.omnibus is None


def test_distribution_functions():
    assert regression.t_quantile(0.975, 3) == pytest.approx(3.182446, abs=1e-6)
    assert regression.t_quantile(0.975, 1e6) == pytest.approx(1.959966, abs=1e-5)
    assert regression.t_two_sided_p(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert regression.f_upper_p(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)


def test_omnibus_matches_published_formula():
    # n = 20, skew 0.5, kurtosis 4: K^2 computed by hand from the test statistics
    k2, p = regression._omnibus(20.0, 0.5, 4.0)
    assert k2 > 0 and 0 < p < 1 and p == pytest.approx(math.exp(-k2 / 2))


def numpy_fit(X, y):
    A = np.column_stack([np.ones(len(y)), X])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    return coef


@pytest.mark.parametrize("model", ["base", "extended"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_match_numpy(spark, data_root, model, folder):
    d = os.path.join(data_root, folder)
    got = {(r.term): r.coef for r in plans.ols_models(spark, d).where(F.col("model") == model).collect()}
    flagged, _ = plans.flagged_sample(spark.read.parquet(os.path.join(d, "labour_survey.parquet")))
    terms = plans.MODELS[model]
    pdf = plans.model_rows(flagged, terms).toPandas()
    want = numpy_fit(pdf[terms].to_numpy(float), pdf["log_wage"].to_numpy(float))
    assert [got[t] for t in ["const"] + terms] == pytest.approx(list(want), rel=1e-7, abs=1e-9)


def test_rank_deficient_least_length(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 1 + 2 * x + rng.normal(size=50)
    rows = [(i, float(a), 1.0, 0.0, float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "row_id long, x double, one double, zero double, y double")
    r = regression.ols_fit(df, "y", ["x", "one", "zero"]).first()
    want = numpy_fit(np.column_stack([x, np.ones(50), np.zeros(50)]), y)
    assert r.coef == pytest.approx(list(want), abs=1e-9)
    assert r.rank == 2 and r.df_resid == 48


def test_fit_by_group_matches_numpy(spark, sf001):
    got = {}
    for r in plans.ols_fit_by_group(spark, sf001).collect():
        got.setdefault((r.sector_code, r.social_group_code), {})[r.term] = (r.coef, r.n_obs)
    flagged, _ = plans.flagged_sample(spark.read.parquet(os.path.join(sf001, "labour_survey.parquet")))
    pdf = plans.model_rows(flagged, plans.BASE_TERMS, keep=["row_id", "sector_code", "social_group_code"]).toPandas()
    groups = pdf.groupby(["sector_code", "social_group_code"], dropna=False)
    n_groups = 0
    for (s, g), part in groups:
        key = (None if s != s else int(s), None if g != g else int(g))
        if len(part) < 5:
            assert key not in got
            continue
        n_groups += 1
        want = numpy_fit(part[plans.BASE_TERMS].to_numpy(float), part["log_wage"].to_numpy(float))
        assert [got[key][t][0] for t in ["const"] + plans.BASE_TERMS] == pytest.approx(list(want), rel=1e-6, abs=1e-8)
        assert got[key]["const"][1] == len(part)
    assert n_groups == len(got)


def test_residuals_orthogonal(spark, sf001):
    pdf = plans.wage_predictions(spark, sf001).toPandas()
    assert abs(pdf.residual.sum()) < 1e-6
    rows = plans.complete_cases(spark, sf001).toPandas()
    assert len(rows) == len(pdf)


def test_durbin_watson_across_slices(spark, sf001):
    diag = {r.model: r for r in plans.ols_diagnostics(spark, sf001).collect()}
    pdf = plans.wage_predictions(spark, sf001).toPandas().sort_values(["row_id", "residual"])
    e = pdf.residual.to_numpy()
    assert diag["base"].durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2), rel=1e-9)


def test_edge_rows(spark):
    # Made-up survey rows covering missing and boundary values.
    rows = [(1, None, 30, 10.0, 1.5, "9", "99"), (2, 1, 15, 10.0, 0.0, "10", "100"),
            (3, 2, 60, 10.0, None, "x", "399"), (4, 1, 61, 10.0, 1.0, "NaN", "400"),
            (5, 2, 14, 10.0, 1.0, "10d", "1e2"), (6, 1, None, 10.0, 1.0, " 12 ", "inf"),
            (7, 3, 30, 10.0, 1.0, "-inf", "0711"), (8, 2, 40, 10.0, -1.0, "Infinity", ".5")]
    df = spark.createDataFrame(rows, "row_id long, sex int, age int, edu_years double, log_wage double, "
                                     "workers_raw string, occupation_raw string")
    kept = {r.row_id: r for r in survey.working_age_sample(df).collect()}
    assert sorted(kept) == [1, 3, 8]
    assert kept[1].gender is None and kept[3].gender == "Female"
    nums = {r.row_id: (r.w, r.o) for r in df.select(
        "row_id", survey.to_number("workers_raw").alias("w"),
        survey.to_number("occupation_raw").alias("o")).collect()}
    assert nums[1] == (9.0, 99.0) and nums[2] == (10.0, 100.0)
    assert nums[3][0] is None and nums[4][0] is None and nums[5] == (None, 100.0)
    assert nums[6] == (12.0, float("inf")) and nums[7] == (float("-inf"), 711.0)
    assert nums[8] == (float("inf"), 0.5)
    flagged, missing = survey.derive_features(df.withColumn("sector_code", F.lit(None).cast("int"))
                                              .withColumn("social_group_code", F.lit(1)))
    assert missing == []
    f = {r.row_id: (r.gender_dummy, r.firm_size, r.occupation, r.sector) for r in flagged.collect()}
    assert f[1] == (0, 0, 0, 0) and f[2] == (1, 1, 1, 0) and f[3] == (0, 0, 1, 0)
    assert f[4] == (1, 0, 0, 0) and f[6] == (1, 1, 0, 0)


def test_missing_source_column_warns(spark):
    df = spark.createDataFrame([(1, 1, 30, 10.0, 1.0)], "row_id long, sex int, age int, edu_years double, log_wage double")
    with pytest.warns(UserWarning):
        flagged, missing = survey.derive_features(df)
    assert set(missing) == {"sector_code", "social_group_code", "workers_raw", "occupation_raw"}
    fits = plans.fit_models(flagged, missing)
    assert set(fits) == {"base"}


CASES = [(plans.working_age_sample, plans.WORKING_AGE_SAMPLE_SQL),
         (plans.to_number, plans.PARSED_SURVEY_NUMBERS_SQL),
         (plans.derive_features, plans.STUDY_FLAGS_SQL),
         (plans.complete_cases, plans.BASE_MODEL_ROWS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_steps_match_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), sql, d)


def test_gap_labels(spark, sf001):
    rows = {r.model: r for r in plans.percent_effect(spark, sf001).collect()}
    assert rows["base"].label == f"Gender wage gap (Model 1): {rows['base'].gap_pct:.2f}%"
    assert rows["extended"].label.startswith("Gender wage gap (Model 2): ")
    study = {r.model: r for r in plans.wage_gap_study(spark, sf001).collect()}
    assert study["base"].gap_pct == pytest.approx(rows["base"].gap_pct)
    assert study["base"].gap_pct == pytest.approx((math.exp(study["base"].gender_coef) - 1) * 100)


def test_moments_stay_accurate_far_from_zero(spark):
    # Made-up data: values near a million with unit spread, where sums of raw
    # squares would lose the variance to rounding.
    rng = np.random.default_rng(3)
    x = 1e6 + rng.normal(size=5000)
    y = 2e6 + 3 * (x - 1e6) + rng.normal(size=5000)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    m = regression.ols_moments(df, "y", ["x"]).first()
    want = np.cov(np.vstack([x, y]), bias=True)
    assert m.n == 5000
    assert np.allclose(m.means, [x.mean(), y.mean()], rtol=1e-12)
    assert np.allclose(m.cov, [want[0, 0], want[0, 1], want[1, 1]], rtol=1e-8)
    fit = regression.ols_fit(df, "y", ["x"]).first()
    assert abs(fit.coef[1] - np.polyfit(x - 1e6, y, 1)[0]) < 1e-8


def test_regressor_that_is_constant_in_a_group(spark):
    rows = [("a", float(i), 10.1, 3.0 + 0.5 * i) for i in range(9)] + [("b", float(i), 7.3 * i * i, 1.0 + i) for i in range(9)]
    fit = regression.ols_fit(spark.createDataFrame(rows, "g string, x double, z double, y double"), "y", ["x", "z"], ["g"])
    coef = {r.g: r.coef for r in fit.collect()}
    a = np.array([[1.0, x, z] for g, x, z, _ in rows if g == "a"])
    want = np.linalg.lstsq(a, [y for g, _, _, y in rows if g == "a"], rcond=None)[0]
    assert np.allclose(coef["a"], want, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_parts_add_up_to_the_gap(spark, data_root, folder):
    flagged, _ = plans.flagged_sample(plans._survey(spark, os.path.join(data_root, folder)))
    terms = ["age", "edu_years", "sector", "social_group", "firm_size", "occupation"]
    rows = plans.model_rows(flagged, plans.BASE_TERMS, keep=terms[2:]).toPandas()
    got = {r.term: r for r in plans.gap_decomposition(flagged).collect()}
    assert set(got) == {"const", *terms}
    mean = rows.groupby("gender_dummy")["log_wage"].mean()
    assert sum(r.explained + r.unexplained for r in got.values()) == pytest.approx(mean[1] - mean[0])
    for group, coef in ((1, "coef_male"), (0, "coef_other")):
        own = rows[rows.gender_dummy == group]
        x = np.column_stack([np.ones(len(own)), own[terms].to_numpy(float)])
        want = np.linalg.lstsq(x, own["log_wage"].to_numpy(float), rcond=None)[0]
        assert [got[t][coef] for t in ["const", *terms]] == pytest.approx(want.tolist(), abs=1e-7)


def test_omnibus_columns_equal_the_formula(spark):
    cases = [(20.0, 0.5, 4.0), (1000.0, -0.1, 2.9), (8.0, 0.2, 1.7), (7.0, 0.5, 4.0)]
    df = spark.createDataFrame(cases, "n double, skew double, kurtosis double")
    k2, p = regression.omnibus_columns(F.col("n"), F.col("skew"), F.col("kurtosis"))
    got = df.select(k2.alias("k2"), p.alias("p")).collect()
    assert got[3].k2 is None and got[3].p is None
    for case, r in zip(cases[:3], got):
        assert (r.k2, r.p) == pytest.approx(regression._omnibus(*case))


def test_large_survey_files_are_read_by_several_tasks(spark, tmp_path):
    # Made-up survey rows under the export's headers.
    names = {v: k for k, v in plans.SURVEY_HEADERS.items()}
    columns = [c.split()[0] for c in plans.SURVEY_SCHEMA.split(",")]
    lines = [",".join(names.get(c, c) for c in columns), *(",".join([str(i)] + ["1"] * (len(columns) - 1)) for i in range(60_000))]
    (tmp_path / "survey.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        read = plans.read_survey_csv(spark, str(tmp_path / "survey.csv"))
        assert read.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(r.row_id for r in read.select("row_id").collect()) == list(range(60_000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
