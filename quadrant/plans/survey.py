"""The wage study over a folder holding ``labour_survey``.

Raw survey rows are cut to the working-age wage sample, given the study's 0/1
flags, and two log-wage models are fitted by ordinary least squares:

* ``base``: log wage on age, years of education and the male flag;
* ``extended``: the base terms plus urban sector, disadvantaged social group,
  large firm and professional occupation.

Each model is fitted on its own complete rows, repeated rows counting as often
as they are stored.  The male coefficient, turned into a percentage, is the
gender wage gap: the premium of men over everyone else kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.functions.formats import percent_label
from quadrant.operators import regression, survey
from quadrant.runtime import read_table

RESPONSE = "log_wage"
BASE_TERMS = ["age", "edu_years", "gender_dummy"]
EXTENDED_TERMS = BASE_TERMS + ["sector", "social_group", "firm_size", "occupation"]
MODELS = {"base": BASE_TERMS, "extended": EXTENDED_TERMS}
MODEL_LABELS = {"base": "Gender wage gap (Model 1): ",
                "extended": "Gender wage gap (Model 2): "}
GROUP_MIN_ROWS = 5


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labour_survey")


def flagged_sample(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Working-age sample with every flag whose source column exists, and
    the list of missing source columns."""
    return survey.derive_features(survey.working_age_sample(raw))


def model_rows(flagged: DataFrame, terms: list[str], keep=("row_id",)) -> DataFrame:
    """A model's complete cases: its terms and the response, none missing,
    with age as a double."""
    cols = list(keep) + terms + [RESPONSE]
    rows = flagged.select(*[F.col(c).cast("double").alias(c) if c == "age" else F.col(c)
                            for c in cols])
    return rows.dropna(subset=terms + [RESPONSE])


def fit_models(flagged: DataFrame, missing: list[str], models=None) -> dict[str, DataFrame]:
    """Fit every model whose terms are all present, all in one pass over the
    sample; one fit row per model."""
    models = MODELS if models is None else models
    present = {n: t for n, t in models.items() if all(c in flagged.columns for c in t)}
    if not present:
        return {}
    fit = regression.ols_fit_models(flagged, RESPONSE, present)
    return {name: fit.where(F.col("model") == name) for name in present}


def _fits(spark: SparkSession, data_dir: str, models=None) -> tuple[DataFrame, dict]:
    flagged, missing = flagged_sample(_survey(spark, data_dir))
    return flagged, fit_models(flagged, missing, models)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _coefficients(fits: dict) -> DataFrame:
    return _union([regression.coefficient_table(f, MODELS[m], ["model"])
                   for m, f in fits.items()])


def working_age_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.working_age_sample(_survey(spark, data_dir)).select(
        "row_id", "sex", "gender", "age", "edu_years", "log_wage")


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _survey(spark, data_dir)
    return raw.select("row_id", survey.to_number("workers_raw").alias("workers"),
                      survey.to_number("occupation_raw").alias("occupation"))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, missing = flagged_sample(_survey(spark, data_dir))
    cols = ["row_id", "gender_dummy"] + [c for c in EXTENDED_TERMS[3:] if c in flagged.columns]
    return flagged.select(*cols)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, _ = flagged_sample(_survey(spark, data_dir))
    return model_rows(flagged, BASE_TERMS)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _fits(spark, data_dir, {"base": BASE_TERMS})
    return _coefficients(fits).select("model", "term", "coef", "n_obs")


def ols_models(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _fits(spark, data_dir)
    return _coefficients(fits).select("model", "term", "coef", "n_obs")


def ols_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _fits(spark, data_dir)
    return _coefficients(fits).select("model", "term", "coef", "std_err", "t_value",
                                      "p_value", "ci_low", "ci_high")


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _fits(spark, data_dir)
    return _union(list(fits.values())).select(
        "model", "n_obs", "df_model", "df_resid", "r_squared", "adj_r_squared",
        "f_statistic", "f_pvalue", "log_likelihood", "aic", "bic")


def model_diagnostics(flagged: DataFrame, fits: dict) -> DataFrame:
    """Residual diagnostics of every fitted model from one pass: each row
    yields one residual per model it is complete for (the few coefficients
    are inlined as literals), then all models are summarised together."""
    entries = []
    for name, fit in fits.items():
        terms = MODELS[name]
        coef = fit.select("coef").first()[0]
        fitted = F.lit(coef[0])
        for b, t in zip(coef[1:], terms):
            fitted = fitted + F.lit(b) * F.col(t).cast("double")
        ok = regression.complete(terms + [RESPONSE])
        entries.append(F.when(ok, F.struct(F.lit(name).alias("model"),
                                           (F.col(RESPONSE) - fitted).alias("residual"))))
    resid = (flagged.select("row_id", F.explode(F.array_compact(F.array(*entries))).alias("_r"))
             .select("row_id", "_r.model", "_r.residual"))
    return regression.residual_diagnostics(resid, _union(list(fits.values())), ["model"],
                                           ["row_id"])


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, fits = _fits(spark, data_dir)
    return model_diagnostics(flagged, fits)


def _gaps(fits: dict) -> DataFrame:
    labels = F.create_map(*[x for k, v in MODEL_LABELS.items() for x in (F.lit(k), F.lit(v))])
    coefs = _coefficients(fits).where(F.col("term") == "gender_dummy")
    gap = regression.percent_effect(F.col("coef"))
    return coefs.select("model", F.col("coef").alias("gender_coef"), gap.alias("gap_pct"),
                        percent_label("", gap).alias("_pct"), labels[F.col("model")].alias("_pre"))


def percent_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _fits(spark, data_dir)
    return _gaps(fits).select("model", "gap_pct",
                              F.concat(F.col("_pre"), F.col("_pct")).alias("label"))


def wage_study(raw: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """The whole study: per model its size, male coefficient, gap and R
    squared; the coefficient tables with inference; and the missing source
    columns (already warned about)."""
    flagged, missing = flagged_sample(raw)
    fits = fit_models(flagged, missing)
    stats = _union([f.select("model", "n_obs", "r_squared") for f in fits.values()])
    summary = _gaps(fits).join(stats, "model").select(
        "model", "n_obs", "gender_coef", "gap_pct", "r_squared")
    return summary, _coefficients(fits), missing


def wage_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    summary, _, _ = wage_study(_survey(spark, data_dir))
    return summary


def ols_fit_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, _ = flagged_sample(_survey(spark, data_dir))
    keys = ["sector_code", "social_group_code"]
    rows = model_rows(flagged, BASE_TERMS, keep=["row_id"] + keys)
    fit = regression.ols_fit(rows, RESPONSE, BASE_TERMS, by=keys, min_rows=GROUP_MIN_ROWS)
    return regression.coefficient_table(fit, BASE_TERMS, keys).select(
        *keys, "term", "coef", "n_obs")


def gap_decomposition(flagged: DataFrame) -> DataFrame:
    """The gap in mean log wage between men and all others, by term: the part
    ``explained`` by different means, at men's returns, and the part due to
    different returns.  Without rows in both groups there is no result."""
    terms = [t for t in EXTENDED_TERMS if t != "gender_dummy"]
    rows = model_rows(flagged, BASE_TERMS, keep=["row_id", *EXTENDED_TERMS[len(BASE_TERMS):]])
    group = ["gender_dummy"]
    coefs = regression.coefficient_table(regression.ols_fit(rows, RESPONSE, terms, by=group), terms, group)
    mean = lambda term, value: F.struct(F.lit(term).alias("term"), value.alias("mean"))
    means = (rows.groupBy(*group).agg(*[F.avg(t).alias(t) for t in terms])
             .select(*group, F.inline(F.array(mean(regression.CONST, F.lit(1.0)), *[mean(t, F.col(t)) for t in terms]))))
    of = lambda value, male: F.max(F.when(F.col("gender_dummy") == male, F.col(value)))
    both = coefs.join(means, [*group, "term"]).groupBy("term").agg(
        of("mean", 1).alias("mean_male"), of("mean", 0).alias("mean_other"),
        of("coef", 1).alias("coef_male"), of("coef", 0).alias("coef_other")).dropna()
    return both.withColumns({"explained": F.expr("(mean_male - mean_other) * coef_male"),
                             "unexplained": F.expr("mean_other * (coef_male - coef_other)")})


def wage_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, _ = flagged_sample(_survey(spark, data_dir))
    return gap_decomposition(flagged)


def wage_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, fits = _fits(spark, data_dir, {"base": BASE_TERMS})
    rows = model_rows(flagged, BASE_TERMS)
    return regression.predictions(rows, fits["base"], RESPONSE, BASE_TERMS).select(
        "row_id", "log_wage", "fitted", "residual")


# Reference SQL (DuckDB) for the sample and its parsed and flagged columns.

WORKING_AGE_SAMPLE_SQL = """
SELECT row_id, sex,
       CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Other' END AS gender,
       age, edu_years, log_wage
FROM labour_survey
WHERE log_wage IS DISTINCT FROM 0 AND sex IS DISTINCT FROM 3 AND age BETWEEN 15 AND 60
"""


def _parse_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN {t} LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END END")


PARSED_SURVEY_NUMBERS_SQL = f"""
SELECT row_id, {_parse_sql('workers_raw')} AS workers,
       {_parse_sql('occupation_raw')} AS occupation
FROM labour_survey
"""

STUDY_FLAGS_SQL = f"""
WITH p AS (
  SELECT row_id, sex, sector_code, social_group_code,
         {_parse_sql('workers_raw')} AS workers, {_parse_sql('occupation_raw')} AS occ
  FROM labour_survey
  WHERE log_wage IS DISTINCT FROM 0 AND sex IS DISTINCT FROM 3 AND age BETWEEN 15 AND 60)
SELECT row_id,
       CASE WHEN sex = 1 THEN 1 ELSE 0 END AS gender_dummy,
       CASE WHEN sector_code = 2 THEN 1 ELSE 0 END AS sector,
       CASE WHEN social_group_code IN (1, 2, 3) THEN 1 ELSE 0 END AS social_group,
       CASE WHEN workers >= 10 THEN 1 ELSE 0 END AS firm_size,
       CASE WHEN occ >= 100 AND occ < 400 THEN 1 ELSE 0 END AS occupation
FROM p
"""

BASE_MODEL_ROWS_SQL = """
SELECT row_id, CAST(age AS DOUBLE) AS age, edu_years,
       CASE WHEN sex = 1 THEN 1 ELSE 0 END AS gender_dummy, log_wage
FROM labour_survey
WHERE log_wage IS DISTINCT FROM 0 AND sex IS DISTINCT FROM 3 AND age BETWEEN 15 AND 60
  AND edu_years IS NOT NULL AND log_wage IS NOT NULL
"""


# The survey file's original headers and the names used here.
SURVEY_HEADERS = {
    "Sex": "sex",
    "Age": "age",
    "No. of years in Formal Education": "edu_years",
    "Log(Wages)": "log_wage",
    "Sector": "sector_code",
    "Social Group": "social_group_code",
    "(Principal) No. Of Workers In The Enterprise": "workers_raw",
    "Occupation Code (NCO)": "occupation_raw",
}

SURVEY_SCHEMA = "row_id bigint, hh_id bigint, person_no int, sex int, age int, " \
    "edu_years double, log_wage double, sector_code int, social_group_code int, " \
    "workers_raw string, occupation_raw string"


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """The survey as exported to CSV with its original headers.  No field holds a
    line break, so large files are read by several tasks."""
    from pyspark.sql.types import _parse_datatype_string
    from quadrant.sources.csv import read_csv
    return read_csv(spark, path, SURVEY_HEADERS, _parse_datatype_string(SURVEY_SCHEMA), multi_line=False)
