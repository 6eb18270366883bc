"""Binary classification metrics: ROC curves, AUC and threshold metrics.

Inputs have a non-null numeric score and a label of 1 (positive) or 0 (negative). A row is
predicted positive when its score is at or above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from wardlight.functions.numeric import magnitude_bin, ratio_or_zero
from wardlight.operators.frames import explode_variants
from wardlight.operators.joins import join_null_safe
from wardlight.operators.ordering import with_running_totals
from wardlight.sources.scratch import materialize

# The cells of a confusion matrix as (actual class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def confusion_by_threshold(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` with each distinct score as the ``threshold``."""
    counts = df.groupBy(col(score_col).alias("threshold")).agg(
        *_class_counts(label_col)
    )
    return with_running_totals(
        counts, [], "threshold", ["positives", "negatives"]
    ).selectExpr(
        "threshold",
        "negatives_below AS tn",
        "negatives_total - negatives_below AS fp",
        "positives_below AS fn",
        "positives_total - positives_below AS tp",
    )


def confusion_counts(
    df: DataFrame, prediction_col: str, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per key from the predicted and actual classes."""
    counts = [
        expr(
            f"count_if(`{label_col}` = {actual} AND `{prediction_col}` = {predicted})"
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return df.groupBy(*keys).agg(*counts)


def confusion_matrix(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per key, with ``actual``, ``predicted`` and ``row_count``."""
    cells = [
        {"actual": actual, "predicted": predicted, "row_count": col(name)}
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return confusion.select(*keys, explode_variants(*cells))


def with_threshold_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision`` and ``recall`` to confusion counts; 0 on a zero denominator."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return confusion.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
        }
    )


def roc_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one ROC point (``threshold``, ``tp``, ``fp``, ``tpr``, ``fpr``) per distinct score.

    The curve starts at (0, 0), with a threshold 1 above the highest score. A rate is null if its
    class is empty.
    """
    counts = df.groupBy(col(score_col).alias("score")).agg(*_class_counts(label_col))
    totals = with_running_totals(counts, [], "score", ["positives", "negatives"])
    is_highest = "positives_below + positives + negatives_below + negatives = positives_total + negatives_total"
    return (
        totals.withColumn(
            "is_start",
            expr(f"explode(if({is_highest}, array(true, false), array(false)))"),
        )
        .withColumns(
            {
                "tp": expr("if(is_start, 0, positives_total - positives_below)"),
                "fp": expr("if(is_start, 0, negatives_total - negatives_below)"),
            }
        )
        .selectExpr(
            "if(is_start, score + 1, score) AS threshold",
            "tp",
            "fp",
            "try_divide(tp, positives_total) AS tpr",
            "try_divide(fp, negatives_total) AS fpr",
        )
    )


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's disjoint score ranges into one.

    ``wins`` counts the concordant pairs in a range, where the positive outscores the negative.
    Merging adds the pairs that span two ranges, so pairs are counted without being enumerated.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "beaten", coalesce(F.sum("negatives").over(preceding_window), lit(0))
        )
        .groupBy(*keys)
        .agg(
            expr("sum(wins + double(positives) * beaten)").alias("wins"),
            expr("coalesce(sum(positives), 0)").alias("positives"),
            expr("coalesce(sum(negatives), 0)").alias("negatives"),
            *extra_aggs,
        )
    )


_HALF_OF_PAIRS = "0.5D * positives * negatives"
_AUC = "try_divide(wins, double(positives) * negatives) AS auc"


def roc_auc(
    df: DataFrame, score_col: str, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per key.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as half. It is null unless both classes are present.
    """
    score_counts = (
        df.groupBy(*keys, score_col)
        .agg(*_class_counts(label_col))
        .withColumns(
            {"wins": expr(_HALF_OF_PAIRS), "_block": magnitude_bin(col(score_col))}
        )
    )
    blocks = _merge_score_ranges(score_counts, [*keys, "_block"], score_col)
    return _merge_score_ranges(blocks, keys, "_block").selectExpr(
        *keys, "positives", "negatives", _AUC
    )


def approximate_auc(
    df: DataFrame, score_col: str, label_col: str, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Approximate :func:`roc_auc` from a score histogram, with an error of at most ``tolerance``.

    Pairs in the same bin count as ties, so the error is at most half their fraction of all pairs.
    That bound is computed with the estimate, and keys where it exceeds ``tolerance`` are recomputed exactly.
    """
    bins = (
        df.groupBy(*keys, magnitude_bin(col(score_col), resolution=256).alias("_bin"))
        .agg(
            *_class_counts(label_col),
            (F.min(score_col) < F.max(score_col)).alias("mixed"),
        )
        .withColumn("wins", expr(_HALF_OF_PAIRS))
    )
    error_bound = expr("sum(if(mixed, wins, 0))").alias("doubt")
    estimates = materialize(_merge_score_ranges(bins, keys, "_bin", error_bound))
    exceeds_tolerance = col("doubt") > lit(tolerance) * col("positives") * col(
        "negatives"
    )
    accepted = estimates.where(~exceeds_tolerance).selectExpr(
        *keys, "positives", "negatives", _AUC
    )
    rejected = estimates.where(exceeds_tolerance)
    if rejected.isEmpty():
        return accepted
    return accepted.unionByName(
        roc_auc(
            join_null_safe(df, rejected, keys, "left_semi"), score_col, label_col, keys
        )
    )


def calibration(
    df: DataFrame,
    probability_col: str,
    label_col: str,
    num_bins: int = 10,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean predicted probability and observed rate for each non-empty, equal-width bin."""
    bin_expr = expr(
        f"least(floor(`{probability_col}` * {num_bins}) + 1, {num_bins})"
    ).alias("bin")
    return df.groupBy(*keys, bin_expr).agg(
        count("*").alias("row_count"),
        avg(probability_col).alias("mean_probability"),
        avg(label_col).alias("observed_rate"),
    )
