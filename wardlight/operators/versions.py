"""Build a type 2 slowly changing dimension (SCD2) from timestamped attribute observations.

Non-skewed keys are shuffled and sorted once, and all windows reuse that order. A hot key may hold a
large share of all rows, so its windows are partitioned by key and day, and one summary row per day
carries the state forward. Both paths produce the same versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from wardlight.functions.dates import to_utc_date
from wardlight.operators.dedup import first_per_key
from wardlight.operators.skew import find_hot_keys
from wardlight.sources.formats import HIGH_COMPRESSION_CODEC
from wardlight.sources.scratch import materialize


def _versions_by_key(
    observations: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build versions for keys whose observations fit in a single task."""
    key_window = Window.partitionBy(key).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled = observations.select(
        key,
        "valid_from",
        struct(
            *[last(c, True).over(running_window).alias(c) for c in attributes]
        ).alias("state"),
        row_number().over(key_window).alias("place"),
        count("*").over(full_window).alias("total"),
    )
    changes = filled.withColumn("before", lag("state").over(key_window)).where(
        "NOT state <=> before"
    )
    return changes.select(
        key,
        row_number().over(key_window).cast("long").alias("version"),
        "valid_from",
        lead("valid_from").over(key_window).alias("valid_to"),
        "state.*",
        (
            coalesce(lead("place").over(key_window), col("total") + 1) - col("place")
        ).alias("observations"),
    )


def _changes(observations: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return rows whose forward-filled ``state`` changed, with the per-key row number (``place``) and ``total``."""
    key_window = Window.partitionBy(key).orderBy("day")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_values = [
        max_by(c, when(col(c).isNotNull(), col("valid_from"))).alias(c)
        for c in attributes
    ]
    day_start_states = (
        observations.groupBy(key, "day")
        .agg(count("*").alias("rows"), *latest_values)
        .select(
            key,
            "day",
            F.sum("rows").over(prior_days_window).alias("earlier"),
            F.sum("rows")
            .over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("total"),
            struct(
                *[last(c, True).over(prior_days_window).alias(c) for c in attributes]
            ).alias("morning"),
        )
    )
    day_window = Window.partitionBy(key, "day").orderBy("valid_from")
    filled_cols = [
        coalesce(last(c, True).over(day_window), col("morning")[c]).alias(c)
        for c in attributes
    ]
    prev_state = coalesce(
        lag("state").over(day_window), when(col("earlier") > 0, col("morning"))
    )
    return (
        observations.join(day_start_states, [key, "day"])
        .withColumn("state", struct(*filled_cols))
        .withColumns(
            {
                "before": prev_state,
                "place": coalesce("earlier", lit(0)) + row_number().over(day_window),
            }
        )
        .where("NOT state <=> before")
        .select(key, "day", "valid_from", "state", "place", "total")
    )


def _versions_by_day(
    observations: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build the same versions as :func:`_versions_by_key` for keys of any size, at the cost of several shuffles."""
    with_day = observations.select(
        key, to_utc_date(col("valid_from")).alias("day"), "valid_from", *attributes
    )
    changes = materialize(_changes(materialize(with_day), key, attributes))
    version_start = struct("valid_from", "place")
    key_window = Window.partitionBy(key).orderBy("day")
    day_boundaries = (
        changes.groupBy(key, "day")
        .agg(count("*").alias("rows"), F.min(version_start).alias("start"))
        .select(
            key,
            "day",
            F.sum("rows").over(key_window) - col("rows"),
            lead("start").over(key_window),
        )
        .toDF(key, "day", "earlier", "next_day")
    )
    day_window = Window.partitionBy(key, "day").orderBy("valid_from")
    return (
        changes.join(day_boundaries, [key, "day"])
        .withColumn("version", col("earlier") + row_number().over(day_window))
        .withColumn("next", coalesce(lead(version_start).over(day_window), "next_day"))
        .selectExpr(
            key,
            "version",
            "valid_from",
            "next.valid_from AS valid_to",
            "state.*",
            "coalesce(next.place, total + 1) - place AS observations",
        )
    )


def build_scd2_versions(
    observations: DataFrame,
    key: str,
    time: str,
    attributes: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive observations with equal attributes into SCD2 rows, forward-filling nulls.

    ``key`` and ``time`` must be non-null. Each row has a ``version`` starting at 1, ``valid_from``, an
    exclusive ``valid_to`` (null for the current version), the attributes and a count of ``observations``.

    Args:
        ties: Tie-breaker columns for deduplicating observations with the same key and time; the first
            in sort order is kept. If empty, the combination of ``key`` and ``time`` must be unique.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, [key, "valid_from"], ties) if ties else df

    staged = materialize(
        observations.select(key, col(time).alias("valid_from"), *ties, *attributes),
        HIGH_COMPRESSION_CODEC,
    )
    is_hot = col(key).isin(find_hot_keys(staged, key))
    # Repartition by key alone so that no further shuffle is needed after deduplication.
    non_skewed_versions = _versions_by_key(
        deduplicate(staged.where(~is_hot).repartition(key)), key, attributes
    )
    return non_skewed_versions.unionByName(
        _versions_by_day(deduplicate(staged.where(is_hot)), key, attributes)
    )
