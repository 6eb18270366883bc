"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's cumulative word count, including the document, divided by the source's target. Sorting by that
time interleaves the queues so that every prefix of the mix has the target proportions, and the mix
is the longest prefix within the budget. Only ids and sizes are sorted; texts are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardlight.operators.joins import broadcast_if_small, join_null_safe
from wardlight.sources.scratch import materialize

_DOCUMENT_KEYS = ["id", "source"]


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for the mix.

    Args:
        budget: Word budget for the mix. Defaults to the corpus's word count.
        max_epochs: Maximum number of times a document can be sampled.
    """

    budget: int | None = None
    max_epochs: int = 3
    seed: int = 42


def _with_cumulative_words(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``words_so_far``, the inclusive running total of ``size``, globally ordered by ``sort_cols``.

    Each range partition computes its own running total and is materialized, so retries cannot change the
    sampled partition bounds. Only one total per partition is collected to the driver.
    """

    def add_running_total(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_total = 0
        for batch in batches:
            running_totals = pc.cumulative_sum(batch["size"], start=previous_total)
            previous_total = running_totals[-1].as_py()
            yield batch.append_column("words_so_far", running_totals)

    partitioned = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("range", spark_partition_id())
    )
    partitioned = materialize(
        partitioned.mapInArrow(
            add_running_total, f"{partitioned.schema.toDDL()}, words_so_far long"
        )
    )
    totals = dict(partitioned.groupBy("range").max("words_so_far").collect())
    partition_offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[range]"
    )
    return partitioned.withColumn(
        "words_so_far", expr(f"{offset_sql} + words_so_far")
    ).drop("range")


def document_sizes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Materialize the ``id``, ``source`` and ``size`` (word count) of every row. A null text has size 0."""
    word_count = coalesce(
        regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("long")
    return materialize(
        docs.select(id_col, source_col, word_count).toDF("id", "source", "size")
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and the ``target`` number of words to sample from it.

    The budget is allocated in proportion to ``weight``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources. Duplicate entries in ``weights`` are
    summed. A source whose weight is missing, null, non-finite or non-positive gets a target of 0.
    """
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    valid_weights = valid_weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_null_safe(sources, valid_weights, ["source"], "left").fillna({"weight": 0})
    )
    budget = (
        settings.budget
        if settings.budget is not None
        else sources.groupBy().sum("source_size").first()[0] or 0
    )

    cap = col("source_size") * settings.max_epochs
    weight = col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_rate


def schedule_draws(
    sizes: DataFrame, targets: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per draw: ``id``, ``source``, zero-based ``epoch``, ``size`` and the sort key ``word_offset``.

    Documents are never split, so a source can miss its target by about one document. Ties in finish
    time are broken by source. Documents with no words are never sampled. Rows with the same id and
    source, including nulls, are treated as one document with their sizes summed.
    """
    documents = (
        sizes.groupBy(*_DOCUMENT_KEYS)
        .agg(F.sum("size").alias("size"))
        .where("size > 0")
    )
    eligible = join_null_safe(
        documents, broadcast_if_small(targets.where("target > 0")), ["source"]
    )
    with_epochs = eligible.withColumn(
        "epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1)))
    )
    shuffled = with_epochs.withColumn(
        "draw", xxhash64(lit(settings.seed), "epoch", "id")
    ).drop("source_size")
    cumulative = _with_cumulative_words(shuffled, ["source", "epoch", "draw", "id"])

    source_offsets = materialize(
        cumulative.groupBy("source").agg(
            expr("min(words_so_far - size) AS of_other_sources")
        )
    )
    finish_times = join_null_safe(
        cumulative, broadcast_if_small(source_offsets), ["source"]
    )
    finish_times = finish_times.selectExpr(
        *_DOCUMENT_KEYS,
        "epoch",
        "size",
        "(words_so_far - of_other_sources) / target AS finish",
    )
    budget = round(targets.groupBy().sum("target").first()[0] or 0)
    draws = _with_cumulative_words(
        finish_times, ["finish", "source", "epoch", "id"]
    ).where(col("words_so_far") <= budget)
    return draws.selectExpr(
        *_DOCUMENT_KEYS, "epoch", "size", "words_so_far - size AS word_offset"
    )


def sampled_word_counts(
    sizes: DataFrame, targets: DataFrame, draws: DataFrame
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words sampled across all epochs) to every row of ``sizes``."""
    with_counts = join_null_safe(
        sizes, draws.groupBy(*_DOCUMENT_KEYS).count(), _DOCUMENT_KEYS, "left"
    )
    with_targets = join_null_safe(with_counts, broadcast_if_small(targets), ["source"])
    return with_targets.selectExpr(
        *_DOCUMENT_KEYS,
        "size",
        "source_size",
        "target",
        "size * coalesce(count, 0) AS taken",
    )


def sampled_documents(
    docs: DataFrame,
    draws: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the mix: each row of ``docs`` once per draw, with that draw's ``epoch`` and ``word_offset``.

    These two columns replace any with the same names, and all others pass through. Sort by ``word_offset``
    to read the mix in order. An empty input produces an empty mix.
    """
    keyed_docs = docs.select(
        col(id_col).alias("id"),
        col(source_col).alias("source"),
        struct("*").alias("row"),
    )
    sampled = join_null_safe(
        keyed_docs, broadcast_if_small(draws.drop("size")), _DOCUMENT_KEYS
    )
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("word_offset", col("word_offset"))
    )
    return sampled.select(row.alias("row")).select("row.*")
