"""Length of stay (LOS) statistics. Inputs are clean admissions; null and negative LOS are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, least, lit, try_divide

from wardlight.exports import ADMISSION_TYPE
from wardlight.functions.cells import read_number
from wardlight.functions.clinical import AGE_BANDS, age_band, inpatient_label
from wardlight.functions.dates import year_month
from wardlight.operators.distributions import (
    approximate_quantiles,
    describe,
    gaussian_density,
    value_counts,
)
from wardlight.operators.frames import constant_table, explode_variants
from wardlight.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_GROUP_KEYS = ("dimension", "label")


def filter_valid_stays(admissions: DataFrame) -> DataFrame:
    """Return admissions with a non-null, non-negative LOS."""
    return admissions.where("final_los >= 0")


def los_summary(admissions: DataFrame, alias: str, group: Column) -> DataFrame:
    """Compute the stay count, mean LOS and exact quartiles by ``group``, which is output as ``alias``."""
    counts = value_counts(
        filter_valid_stays(admissions).select(group.alias(alias), "final_los"),
        [alias],
        "final_los",
    )
    return describe(counts, [alias], "final_los", QUARTILES).selectExpr(
        alias, "count AS stays", "mean", "median", "q1", "q3", "q3 - q1 AS iqr"
    )


def los_by_age_band(admissions: DataFrame) -> DataFrame:
    """Summarise LOS for all eight age bands, including empty ones. Ages without a band are excluded."""
    bands = constant_table(admissions.sparkSession, ["age_band"], zip(AGE_BANDS))
    summary = los_summary(admissions, "age_band", inpatient_label(age_band(col("age"))))
    # Safe to broadcast: at most one row per band, plus one for all other ages.
    return bands.join(broadcast(summary), "age_band", "left").fillna({"stays": 0})


def los_by_admission_type(admissions: DataFrame) -> DataFrame:
    """Summarise LOS by admission type, grouping on the exact string value."""
    return los_summary(admissions, "admission_type", inpatient_label(ADMISSION_TYPE))


def los_by_outcome(admissions: DataFrame) -> DataFrame:
    """Summarise LOS by normalised outcome."""
    return los_summary(admissions, "outcome", inpatient_label("outcome_norm"))


def capped_los_counts(admissions: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Count stays by ``dimension``, ``label`` and LOS, capping LOS at a global percentile.

    The ``cap`` keeps outliers from distorting chart scales. The admissions are scanned once;
    the result is small and can feed both :func:`capped_summary` and :func:`capped_density`.
    """
    groups = explode_variants(
        {"dimension": "admission_type", "label": inpatient_label(ADMISSION_TYPE)},
        {"dimension": "outcome", "label": inpatient_label("outcome_norm")},
    )
    counts = materialize(
        value_counts(
            filter_valid_stays(admissions).select(groups, "final_los"),
            _GROUP_KEYS,
            "final_los",
        )
    )
    overall_counts = value_counts(
        counts.where("dimension = 'outcome'"), [], "final_los", weight="n"
    )
    cap = lit(
        describe(overall_counts, [], "final_los", {"cap": percentile}).first()["cap"]
    ).cast("double")
    capped = counts.withColumn("los", least("final_los", cap))
    return value_counts(capped, _GROUP_KEYS, "los", weight="n").withColumn("cap", cap)


def capped_summary(counts: DataFrame) -> DataFrame:
    """Compute the min, max, mean and median LOS for each group in :func:`capped_los_counts`."""
    return describe(counts, [*_GROUP_KEYS, "cap"], "los", {"median": 0.5}).selectExpr(
        *_GROUP_KEYS,
        "count AS stays",
        "cap",
        *[f"{stat} AS {stat}_los" for stat in ("min", "max", "mean", "median")],
    )


def capped_density(counts: DataFrame, num_points: int = 100) -> DataFrame:
    """Estimate the Gaussian kernel density of each group in :func:`capped_los_counts`, e.g. for a violin plot."""
    return gaussian_density(
        counts.drop("cap"), _GROUP_KEYS, "los", num_points
    ).withColumnRenamed("x", "los")


def approximate_los_quantiles(admissions: DataFrame) -> DataFrame:
    """Compute approximate LOS quartiles and the 95th percentile, per ward and overall."""
    scopes = explode_variants(
        {"scope": "ward", "label": inpatient_label("ward")},
        {"scope": "all", "label": "all"},
    )
    stays = filter_valid_stays(admissions).select(scopes, "final_los")
    summary = approximate_quantiles(
        stays, ["scope", "label"], "final_los", {**QUARTILES, "p95": 0.95}
    )
    return summary.withColumnRenamed("count", "stays")


def icu_utilisation(admissions: DataFrame) -> DataFrame:
    """Compute ICU utilisation by ward and admission month.

    Every stay with a valid LOS counts towards ``stays`` and ``bed_days``. ICU durations that do not parse
    as a number between 0 and the LOS are excluded from ``icu_days`` and counted in ``unknown_icu_stays``.
    """
    reported_icu_days = read_number(col("duration_of_intensive_unit_stay"))
    return (
        filter_valid_stays(admissions)
        .where("d_o_a IS NOT NULL")
        .withColumn("icu_days", reported_icu_days)
        .withColumn(
            "icu_days", expr("if(icu_days BETWEEN 0 AND final_los, icu_days, NULL)")
        )
        .groupBy(
            inpatient_label("ward").alias("ward"),
            year_month(col("d_o_a")).alias("year_month"),
        )
        .agg(
            count("*").alias("stays"),
            expr("count_if(icu_days > 0) AS icu_stays"),
            expr("count_if(icu_days IS NULL) AS unknown_icu_stays"),
            expr("coalesce(sum(icu_days), 0) AS icu_days"),
            F.sum("final_los").alias("bed_days"),
        )
        .withColumn("icu_share", try_divide("icu_days", "bed_days"))
    )
