"""Named queries that take ``(spark, data_dir)`` and apply one operator to a whole corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wardlight.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    neighbours,
    ngrams,
    pii,
    quality,
    simhash,
    tables,
)
from wardlight.llm.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_labels(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the similarity score of its best-matching notice.

    The ``base`` columns count only exact matches of the four common notices; ``labels`` covers all matches.
    """
    scanned = licenses.find_notices(_read_texts(spark, data_dir))
    common_phrases = [notice.phrase for notice in licenses.COMMON_NOTICES]
    exact_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(common_phrases),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return scanned.withColumn("exact", exact_matches).select(
        "doc_id",
        "n_words",
        size("exact").cast("long").alias("n_base"),
        array_min("exact.word").alias("first_word"),
        array_max("exact.word").alias("last_word"),
        _format_labels(col("exact")).alias("base_labels"),
        _format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", tables.is_classifier_holdout()
    )
    model = language.fit_language_identifier(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good with a model fitted on the training labels."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality_classifier(
        docs, tables.training_labels(spark, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", tables.is_classifier_holdout().alias("held_out"), "score", predicted
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under n-gram and unigram models fitted on the training split."""
    docs = _read_texts(spark, data_dir)
    held_out = tables.is_language_model_holdout()
    model = ngrams.fit_ngram_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.training_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _format_spans(spans: Column, field: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[field], span["start"], span["end"])
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a checksum for ``pii.STRICT_KINDS``."""
    scanned = pii.find_personal_data(_read_texts(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.STRICT_KINDS
        ],
        sha2(_format_spans(filter_spans(*pii.STRICT_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, tables.cycling_weights(sizes))
    sampled_counts = mixing.sampled_word_counts(
        sizes, targets, mixing.schedule_draws(sizes, targets)
    )
    return sampled_counts.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with verbatim or reparameterised benchmark items and report the highest-coverage item."""
    docs = _read_texts(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.min(
        struct(
            -col("coverage"), "item_id", "matched_tokens", "coverage", "reparameterised"
        )
    )
    summary = leaks.groupBy("doc_id").agg(
        F.sum("copies").alias("n_items"), best_match.alias("strongest")
    )
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "strongest.item_id",
            "coalesce(strongest.matched_tokens, 0) AS matched_tokens",
            "coalesce(strongest.coverage, 0) AS coverage",
            "coalesce(strongest.reparameterised, false) AS reparameterised",
        )
    )
