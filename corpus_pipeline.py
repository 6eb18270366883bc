"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII masking and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlight.llm import decontamination, mixing, pii, quality, simhash, tables
from wardlight.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the quality labels.

    Null and empty texts are scored as having no words, and duplicate rows get the same prediction.
    If there are no labels, all documents are kept.
    """
    return quality.fit_quality_classifier(
        docs, tables.training_labels(spark, sf_dir)
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each SimHash cluster.

    Exact duplicate rows are also removed. All null and empty texts count as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_leaks(
        docs, tables.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped; null text stays null and gets a null ``n_chars``."""
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mix, returning one row per document draw with its ``epoch`` and ``word_offset``.

    Null is treated as a separate source. Null and empty texts are never sampled; duplicate rows are sampled together.
    """
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, tables.cycling_weights(sizes))
    return mixing.sampled_documents(docs, mixing.schedule_draws(sizes, targets))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
