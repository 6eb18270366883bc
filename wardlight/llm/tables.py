"""Corpus table schemas, readers, holdout splits and source weights shared by queries and pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32

from wardlight.operators.ordering import with_position

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which should have at least the columns in ``SCHEMAS``, with the same or wider types."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``doc_id`` is in ``fold``. Uses CRC-32 of the id string so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def is_classifier_holdout() -> Column:
    """Return a predicate for the 25% of documents held out of classifier training for evaluation."""
    return in_fold(2, 4)


def is_language_model_holdout() -> Column:
    """Return a predicate for the 20% of documents held out of n-gram model training."""
    return in_fold(1, 5)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the classifier holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_classifier_holdout())


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign the standard mix weights (1, 2, 3, repeating) to sources in code point order, nulls last."""
    ranked_sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")], start=0
    )
    return ranked_sources.selectExpr("source", "position % 3 + 1 AS weight")
