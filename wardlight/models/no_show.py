"""Fit, score, explain, save and evaluate the logistic no-show model."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last, exp, expr, when

from wardlight.exports import ROW_ORDER
from wardlight.models.features import (
    CATEGORIES,
    LABEL,
    NUMERIC_FEATURES,
    FeatureEncoder,
    Scale,
    weighted_examples,
    model_rows,
    small_categories,
    standardise,
    with_level_values,
)
from wardlight.models.logistic import CERTAIN_LOGIT, LogisticFit, fit_logistic
from wardlight.operators.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    roc_auc,
    with_threshold_metrics,
)
from wardlight.operators.frames import constant_table, union_all
from wardlight.operators.ordering import with_position
from wardlight.operators.sampling import (
    DEFAULT_SEED,
    stratified_folds,
    stratified_split,
)
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore

MODEL_TABLE = "no_show_model"

_SINGLE_CLASS_CONDITION = "no_shows IN (0, rows)"
_EXCLUDED_INDEX = -1
_INDEX_COLUMNS = tuple(f"{category}_index" for category in CATEGORIES)


@dataclass(frozen=True)
class NoShowModel:
    """A fitted model, stored as a human-readable, engine-independent table of ``terms``.

    Each term has a ``kind`` (``intercept``, ``numeric``, ``level`` or ``baseline``), a ``feature``
    name, the ``weight`` used for scoring and, where defined, the maximum-likelihood
    ``estimate`` and its ``standard_error``. Numeric terms also have a ``mean`` and ``deviation``.
    """

    terms: DataFrame
    intercept: float
    slopes: Mapping[str, float]
    scales: Mapping[str, Scale]
    small: Collection[str]

    @classmethod
    def fit(cls, appointments: DataFrame, ridge: float = 0.0) -> NoShowModel:
        """Fit on all :func:`model_rows` of the cleaned appointments. Scans the input once."""
        return cls.fit_examples(weighted_examples(model_rows(appointments)), ridge)

    @classmethod
    def fit_examples(cls, examples: DataFrame, ridge: float = 0.0) -> NoShowModel:
        """Fit scaling, levels and coefficients on the output of :func:`weighted_examples`.

        Each category's most frequent level is its baseline. A level seen with only one class has
        no finite estimate. Its rows are excluded from the fit, which matches the limit of the
        likelihood, and it is scored with a probability close to 0 or 1.

        Args:
            ridge: L2 penalty strength, for data too sparse for an unpenalised fit.
        """
        encoder = FeatureEncoder.fit(examples)
        fit = fit_logistic(
            _build_design_matrix(examples, encoder),
            NUMERIC_FEATURES,
            _INDEX_COLUMNS,
            encoder.width,
            ridge,
        )
        slopes = dict(
            zip(
                NUMERIC_FEATURES,
                np.nan_to_num(fit.coefficients[: len(NUMERIC_FEATURES)]).tolist(),
            )
        )
        return cls(
            materialize(_build_terms(encoder, fit)),
            fit.intercept,
            slopes,
            encoder.scales,
            encoder.small,
        )

    @classmethod
    def load(cls, store: TableStore, name: str = MODEL_TABLE) -> NoShowModel:
        terms = store.load(name)
        fixed_terms = terms.where("kind IN ('intercept', 'numeric')")
        results = run_concurrently(
            store.spark,
            {"fixed": fixed_terms.collect, "small": partial(small_categories, terms)},
        )
        by_feature = {row.feature: row for row in results["fixed"]}
        slopes = {feature: by_feature[feature].weight for feature in NUMERIC_FEATURES}
        scales = {
            feature: Scale(by_feature[feature].mean, by_feature[feature].deviation)
            for feature in NUMERIC_FEATURES
        }
        return cls(
            terms, by_feature["intercept"].weight, slopes, scales, results["small"]
        )

    def save(self, store: TableStore, name: str = MODEL_TABLE) -> None:
        store.save(name, self.terms)

    def score(self, appointments: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` and ``predicted`` to a batch or streaming DataFrame of typed appointments.

        Null numeric features are imputed with the training mean, and unseen levels score as the baseline.
        """
        levels = self.terms.where("kind IN ('level', 'baseline')")
        effects = [
            f"{self.scales[name].sql(name)} * ({slope!r}D)"
            for name, slope in self.slopes.items()
            if slope
        ]
        effects += [f"coalesce({category}_weight, 0D)" for category in CATEGORIES]
        # Two extreme feature values can overflow to opposite infinities, which sum to NaN.
        logit = expr(f"nanvl({' + '.join(effects)}, 0D)") + self.intercept
        return (
            with_level_values(appointments, levels, "weight", self.small)
            .select(*appointments.columns, (1 / (1 + exp(-logit))).alias("probability"))
            .withColumn("predicted", (col("probability") >= threshold).cast("long"))
        )

    def odds_ratios(self, confidence: float = 0.95) -> DataFrame:
        """Return each feature's coefficient, odds ratio and logit-scale Wald interval, ranked by descending odds ratio.

        Numeric effects are per standard deviation, and level effects are relative to the baseline.
        """
        margin = col("standard_error") * NormalDist().inv_cdf((1 + confidence) / 2)
        effects = self.terms.where("kind IN ('numeric', 'level')").select(
            "feature",
            col("estimate").alias("coef_logit"),
            exp("estimate").alias("odds_ratio"),
            (col("estimate") - margin).alias("ci_low"),
            (col("estimate") + margin).alias("ci_high"),
        )
        return with_position(effects, [desc_nulls_last("odds_ratio"), "feature"])


def _build_design_matrix(examples: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Standardise and index the examples, excluding single-class levels. Baseline levels get a null index."""
    index_expr = when(expr(_SINGLE_CLASS_CONDITION), _EXCLUDED_INDEX).when(
        ~col("index").isin(*encoder.baselines), col("index")
    )
    indexed = with_level_values(
        examples, encoder.levels.withColumn("index", index_expr), "index", encoder.small
    )
    included = indexed.where(
        " AND ".join(f"NOT {index} <=> {_EXCLUDED_INDEX}" for index in _INDEX_COLUMNS)
    )
    return standardise(included, encoder.scales).withColumnRenamed(LABEL, "label")


def _build_terms(encoder: FeatureEncoder, fit: LogisticFit) -> DataFrame:
    spark = encoder.levels.sparkSession
    scales = [encoder.scales[name] for name in NUMERIC_FEATURES]
    fixed_terms = pa.table(
        {
            "index": np.arange(-1, len(NUMERIC_FEATURES)),
            "kind": ["intercept"] + ["numeric"] * len(NUMERIC_FEATURES),
            "feature": ["intercept", *NUMERIC_FEATURES],
            "mean": pa.array([None, *(scale.mean for scale in scales)], pa.float64()),
            "deviation": pa.array(
                [None, *(scale.deviation for scale in scales)], pa.float64()
            ),
        }
    )
    level_terms = encoder.levels.select(
        "index",
        when(col("index").isin(*encoder.baselines), "baseline")
        .otherwise("level")
        .alias("kind"),
        "feature",
        expr(
            f"if({_SINGLE_CLASS_CONDITION}, if(no_shows = 0, -1, 1) * {CERTAIN_LOGIT}D, NULL) AS certainty"
        ),
    )
    estimates = pa.table(
        {
            "index": np.arange(-1, encoder.width),
            "estimate": pa.array(
                np.append(fit.intercept, fit.coefficients), from_pandas=True
            ),
            "standard_error": pa.array(
                np.append(np.nan, fit.standard_errors), from_pandas=True
            ),
        }
    )
    return (
        union_all([spark.createDataFrame(fixed_terms), level_terms])
        .join(spark.createDataFrame(estimates), "index")
        .withColumn("weight", expr("coalesce(certainty, estimate, 0D)"))
        .select(
            "kind",
            "feature",
            "mean",
            "deviation",
            "weight",
            "estimate",
            "standard_error",
        )
    )


def fit_with_holdout(
    df: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[NoShowModel, DataFrame]:
    """Fit on a stratified 75% split of :func:`model_rows` and return the model and scores for all rows.

    Splitting, fitting and scoring each scan ``df``, so it should come from a saved table.
    """
    df = stratified_split(df, ROW_ORDER, LABEL, seed=seed)
    model = NoShowModel.fit_examples(weighted_examples(df.where("split = 'train'")))
    return model, model.score(df).select(
        ROW_ORDER, LABEL, "split", "probability", "predicted"
    )


def holdout_metrics(scores: DataFrame) -> DataFrame:
    """Compute confusion counts, threshold metrics and AUC for the ``test`` rows and for ``all`` rows."""
    scoped = scores.withColumn(
        "scope", expr("explode(if(split = 'test', array('test', 'all'), array('all')))")
    )
    count_cols = tuple(CONFUSION_CELLS)
    # Safe to broadcast: each aggregate has at most two rows, one per scope.
    per_scope = (
        constant_table(scores.sparkSession, ["scope"], [("test",), ("all",)])
        .join(
            broadcast(confusion_counts(scoped, "predicted", LABEL, ["scope"])),
            "scope",
            "left",
        )
        .join(
            broadcast(roc_auc(scoped, "probability", LABEL, ["scope"])), "scope", "left"
        )
        .fillna(0, count_cols)
    )
    total_exprs = ("tn + fp + fn + tp AS row_count", "fn + tp AS no_shows")
    metric_cols = ("accuracy", "precision", "recall", "auc")
    return with_threshold_metrics(per_scope).selectExpr(
        "scope", *total_exprs, *count_cols, *metric_cols
    )


def cross_validate(
    df: DataFrame, num_folds: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each row's out-of-fold probability and its fold's AUC. Expects a saved table of :func:`model_rows`."""
    df = stratified_folds(df, ROW_ORDER, LABEL, num_folds, seed)
    examples = weighted_examples(df, "fold")

    def score_fold(fold: int) -> DataFrame:
        model = NoShowModel.fit_examples(examples.where(f"fold != {fold}"))
        return model.score(df.where(f"fold = {fold}")).select(
            ROW_ORDER, LABEL, "fold", "probability"
        )

    by_fold = run_concurrently(
        df.sparkSession,
        {fold: partial(score_fold, fold) for fold in range(1, num_folds + 1)},
    )
    scores = materialize(union_all(by_fold.values()))
    fold_aucs = roc_auc(scores, "probability", LABEL, ["fold"]).selectExpr(
        "fold", "auc AS fold_auc"
    )
    # Safe to broadcast: one row per fold.
    return scores.join(broadcast(fold_aucs), "fold").select(*scores.columns, "fold_auc")
