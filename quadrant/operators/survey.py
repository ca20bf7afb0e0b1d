"""Labour-survey preparation: the working-age wage sample and its 0/1 flags.

Missing values follow the study's two-valued comparisons: a missing sex or
log wage is not excluded by ``!= value`` tests, and every flag computed from a
missing value is 0, never NULL.  Plain Spark ``!=`` would drop such rows and a
boolean cast would leave NULL flags, so both are spelled out.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels of the survey's sex codes.
GENDER_LABELS = {1: "Male", 2: "Female", 3: "Other"}

# A number as text: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent; or inf / infinity / nan in any case.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_PATTERN = r"(?i)^[+-]?(inf|infinity|nan)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def recode(col, mapping: dict) -> Column:
    """Map codes to labels; any other code, or a missing one, gives NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, _c(col))


def exclude_values(df: DataFrame, col: str, values) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values``; missing values stay."""
    cond = F.lit(True)
    for v in values:
        cond = cond & ~F.col(col).eqNullSafe(F.lit(v))
    return df.where(cond)


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; a missing value fails."""
    return df.where(F.col(col).between(lo, hi))


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_equals(col, value) -> Column:
    return flag(_c(col) == F.lit(value))


def flag_in(col, values) -> Column:
    return flag(_c(col).isin(list(values)))


def flag_at_least(col, bound) -> Column:
    # NaN >= bound is true in Spark; parsed numbers never hold NaN (to_number
    # turns it into NULL), but guard anyway.
    c = _c(col)
    return flag((c >= F.lit(bound)) & ~F.isnan(c))


def flag_range(col, lo, hi) -> Column:
    c = _c(col)
    return flag((c >= F.lit(lo)) & (c < F.lit(hi)) & ~F.isnan(c))


def to_number(col) -> Column:
    """Parse text to a double after trimming white space; anything that is
    not a plain decimal number or inf/infinity is NULL (``10d``, ``x``,
    ``nan``).  ``0711`` is 711 and ``1e2`` is 100."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    low = F.lower(t)
    sign = F.when(t.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return (F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
            .when(t.rlike(SPECIAL_PATTERN) & ~low.rlike("nan"),
                  sign * F.lit(float("inf")))
            .otherwise(F.lit(None).cast("double")))


def working_age_sample(survey: DataFrame, lo: int = 15, hi: int = 60) -> DataFrame:
    """Rows with a wage (log wage not 0), sex not 3, age ``lo``..``hi``; adds
    ``gender``.  Missing log wage or sex pass the first two tests."""
    s = exclude_values(survey, "log_wage", [0.0])
    s = exclude_values(s, "sex", [3])
    s = filter_between(s, "age", lo, hi)
    return s.withColumn("gender", recode("sex", GENDER_LABELS))


@dataclass(frozen=True)
class FeatureRule:
    name: str
    source: str
    build: callable


# The study's flags: name, the survey column each needs, and how it is built.
FEATURE_RULES = (
    FeatureRule("sector", "sector_code", lambda c: flag_equals(c, 2)),
    FeatureRule("social_group", "social_group_code", lambda c: flag_in(c, [1, 2, 3])),
    FeatureRule("firm_size", "workers_raw", lambda c: flag_at_least(to_number(c), 10)),
    FeatureRule("occupation", "occupation_raw", lambda c: flag_range(to_number(c), 100, 400)),
)


def derive_features(sample: DataFrame, rules=FEATURE_RULES) -> tuple[DataFrame, list[str]]:
    """Add ``gender_dummy`` and each rule's flag whose source column exists.

    Returns the frame and the list of missing source columns, after warning
    about them; flags that cannot be built are simply not added.
    """
    missing = [r.source for r in rules if r.source not in sample.columns]
    if missing:
        warnings.warn(f"survey columns not found, flags skipped: {missing}", stacklevel=2)
    cols = {"gender_dummy": flag_equals("sex", 1)}
    cols.update({r.name: r.build(r.source) for r in rules if r.source in sample.columns})
    return sample.withColumns(cols), missing


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` and drop rows missing any of them."""
    return df.select(*cols).dropna()
