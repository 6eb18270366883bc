"""Feature engineering for the no-show model: scale and encode cleaned appointments."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, substring_index

from wardlight.operators.frames import explode_variants
from wardlight.operators.joins import broadcast_limit, join_dimension
from wardlight.operators.ordering import with_position
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize

# Input columns, in feature vector order, and the label column.
NUMERIC_FEATURES = (
    "waitingdays",
    "age",
    "scholarship",
    "sms_received",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handcap",
)
CATEGORIES = ("gender", "neighbourhood")
FEATURES = NUMERIC_FEATURES + CATEGORIES
LABEL = "no_show_flag"

# Level name for null values. It is a missing-value marker, so it cannot collide with a real level.
NULL_LEVEL = "nan"

WEIGHT = "weight"
"""Sample weight column: the number of appointments an *example* represents. All fitting uses weighted examples."""

# Variance computed from sums of squares is accurate to 12 digits if variance / mean square exceeds this.
_CONDITIONING_THRESHOLD = 1e-4


def model_rows(appointments: DataFrame) -> DataFrame:
    """Filter to appointments with a label and at least one non-null feature."""
    has_any_feature = " OR ".join(f"{name} IS NOT NULL" for name in FEATURES)
    return appointments.where(f"{LABEL} IS NOT NULL AND ({has_any_feature})")


def weighted_examples(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize one count-weighted example per distinct combination of features, label and ``keys``.

    The features have low cardinality (days, years and flags), so the number of combinations
    plateaus as the table grows. Iterative fitting is much cheaper on these than on the raw rows.
    """
    return materialize(
        df.groupBy(*keys, *FEATURES, LABEL).agg(F.count("*").alias(WEIGHT))
    )


def unit_weight_examples(df: DataFrame) -> DataFrame:
    """Give each row a weight of 1, for estimators that make too few passes to justify pre-aggregation."""
    return df.withColumn(WEIGHT, lit(1))


class Scale(NamedTuple):
    """Standardisation parameters for a numeric feature. ``mean`` is None if it had no non-null training values."""

    mean: float | None
    deviation: float

    def sql(self, name: str) -> str:
        """Return a SQL expression that standardises the column. Nulls are mean-imputed and so become 0."""
        return (
            "0D"
            if self.mean is None
            else f"coalesce(({name} - ({self.mean!r}D)) / {self.deviation!r}D, 0D)"
        )


def _moments(
    examples: DataFrame, scales: Mapping[str, Scale]
) -> dict[str, list[float | None]]:
    """Compute each feature's raw min and max, and its weighted mean and mean square after scaling."""
    agg_exprs = []
    for name, scale in scales.items():
        value = scale.sql(name)
        non_null_weight = f"sum(if({name} IS NULL, NULL, {WEIGHT}))"
        means = f"sum({WEIGHT} * {value}) / {non_null_weight}, sum({WEIGHT} * {value} * {value}) / {non_null_weight}"
        agg_exprs.append(f"array(min({name}), max({name}), {means}) AS {name}")
    return examples.selectExpr(*agg_exprs).first().asDict() if agg_exprs else {}


def fit_scales(examples: DataFrame) -> dict[str, Scale]:
    """Compute each numeric feature's mean and population standard deviation (1 for a constant feature).

    MLlib's scaler uses the sample standard deviation and cannot skip nulls, and ``stddev_pop`` does
    not support weights. Features affected by overflow or catastrophic cancellation are rescaled by
    their range and aggregated again.
    """
    scales, range_scales = {}, {}
    for name, (low, high, mean, mean_sq) in _moments(
        examples, dict.fromkeys(NUMERIC_FEATURES, Scale(0.0, 1.0))
    ).items():
        if low == high:
            scales[name] = Scale(low, 1.0)
        elif mean_sq - mean * mean > _CONDITIONING_THRESHOLD * mean_sq:
            scales[name] = Scale(mean, math.sqrt(mean_sq - mean * mean))
        else:
            range_scales[name] = Scale(low / 2 + high / 2, high / 2 - low / 2 or 1.0)
    for name, (_, _, mean, mean_sq) in _moments(examples, range_scales).items():
        midpoint, half_range = range_scales[name]
        scales[name] = Scale(
            midpoint + half_range * mean,
            half_range * math.sqrt(max(mean_sq - mean * mean, 0.0)) or 1.0,
        )
    return {name: scales[name] for name in NUMERIC_FEATURES}


def standardise(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace the numeric features with their standardised values."""
    return df.withColumns(
        {name: expr(scale.sql(name)) for name, scale in scales.items()}
    )


def level_name(category: str) -> Column:
    """Build the one-hot feature name for a row's value of ``category``, such as ``gender_F``."""
    return expr(f"concat('{category}_', coalesce({category}, '{NULL_LEVEL}'))")


def fit_levels(examples: DataFrame) -> DataFrame:
    """Return one row per level, with ``category``, ``feature``, vector ``index``, ``rows`` and ``no_shows``.

    Levels are indexed after the numeric features, in code point order within each category, nulls
    last. They stay in a DataFrame, whereas ``StringIndexer`` would collect them to the driver.
    """
    exploded_levels = explode_variants(
        *[
            {
                "rank": rank,
                "category": name,
                "is_null": col(name).isNull(),
                "feature": level_name(name),
            }
            for rank, name in enumerate(CATEGORIES)
        ]
    )
    levels = (
        examples.select(exploded_levels, LABEL, WEIGHT)
        .groupBy("rank", "category", "is_null", "feature")
        .agg(
            F.sum(WEIGHT).alias("rows"),
            expr(f"sum(if({LABEL} = 1, {WEIGHT}, 0)) AS no_shows"),
        )
    )
    indexed = with_position(
        levels, ["rank", "is_null", "feature"], "index", start=len(NUMERIC_FEATURES)
    )
    return indexed.drop("rank", "is_null")


def _lookup_bytes() -> Column:
    return F.sum(octet_length("feature") + 24)


def small_categories(levels: DataFrame) -> frozenset[str]:
    """Return the categories whose level lookup tables fit within the broadcast threshold."""
    sizes = dict(
        levels.groupBy(substring_index("feature", "_", 1))
        .agg(_lookup_bytes())
        .collect()
    )
    return frozenset(
        name
        for name in CATEGORIES
        if sizes.get(name, 0) <= broadcast_limit(levels.sparkSession)
    )


def with_level_values(
    df: DataFrame, levels: DataFrame, value_col: str, broadcastable: Collection[str]
) -> DataFrame:
    """Join ``levels`` to add ``<category>_feature`` and ``<category>_<value_col>``, both null for unseen levels.

    Each category is joined separately, so the ``broadcastable`` ones avoid a shuffle even if another is large.
    """
    for category in CATEGORIES:
        join_key = f"{category}_feature"
        output_col = f"{category}_{value_col}"
        lookup = (
            levels.where(f"startswith(feature, '{category}_')")
            .select("feature", value_col)
            .toDF(join_key, output_col)
        )
        df = join_dimension(
            df.withColumn(join_key, level_name(category)),
            lookup,
            join_key,
            small=category in broadcastable,
        )
        df = df.withColumn(
            join_key, expr(f"if({output_col} IS NULL, NULL, {join_key})")
        )
    return df


@dataclass(frozen=True)
class FeatureEncoder:
    """Scaling parameters and categorical levels fitted on training data.

    Attributes:
        level_counts: Number of levels of each category.
        baselines: Vector index of each category's most frequent level, with ties going to the lowest index.
        small: The categories whose levels can be broadcast.
    """

    scales: Mapping[str, Scale]
    levels: DataFrame
    level_counts: Mapping[str, int]
    baselines: tuple[int, ...]
    small: Collection[str]

    @classmethod
    def fit(cls, examples: DataFrame) -> FeatureEncoder:
        """Fit the encoder on weighted examples. Scans the input twice."""
        spark = examples.sparkSession
        fitted = run_concurrently(
            spark,
            {
                "scales": partial(fit_scales, examples),
                "levels": partial(fit_levels, examples),
            },
        )
        levels = fitted["levels"]
        baseline = expr("min(struct(-rows, index)).index AS baseline")
        agg_exprs = (
            F.count("*").alias("levels"),
            _lookup_bytes().alias("bytes"),
            baseline,
        )
        category_stats = levels.groupBy("category").agg(*agg_exprs).collect()
        return cls(
            scales=fitted["scales"],
            levels=levels,
            level_counts=dict.fromkeys(CATEGORIES, 0)
            | {row.category: row.levels for row in category_stats},
            baselines=tuple(sorted(row.baseline for row in category_stats)),
            small=set(CATEGORIES)
            - {
                row.category
                for row in category_stats
                if row.bytes > broadcast_limit(spark)
            },
        )

    @property
    def width(self) -> int:
        """Length of the feature vector."""
        return len(NUMERIC_FEATURES) + sum(self.level_counts.values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise, look up each ``<category>_index`` and ``<category>_feature``, and assemble the feature vector."""
        return self.assemble(
            with_level_values(
                standardise(df, self.scales), self.levels, "index", self.small
            )
        )

    def assemble(self, indexed: DataFrame) -> DataFrame:
        """Add the sparse vector ``features`` to standardised, indexed rows. A null index encodes as all zeros."""
        codes, first_index = {}, len(NUMERIC_FEATURES)
        for category, count in self.level_counts.items():
            if count:
                # Null indexes map to an extra last code, which OneHotEncoder drops.
                # Setting the cardinality in the column metadata saves the encoder a scan.
                code = expr(
                    f"double(coalesce({category}_index - {first_index}, {count}))"
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
                codes[f"_{category}_code"] = code.alias(
                    f"_{category}_code", metadata=metadata
                )
            first_index += count
        one_hot_cols = [f"{name}_indicators" for name in codes]
        encoded = indexed.select("*", *codes.values())
        if codes:
            encoded = (
                OneHotEncoder(inputCols=list(codes), outputCols=one_hot_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(encoded).drop(*codes, *one_hot_cols)
