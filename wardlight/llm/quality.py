"""Document quality classification using gradient-boosted trees on text statistics.

The features are structural and vocabulary-independent, so one model works for all languages
that separate words with spaces.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct

from wardlight.llm.batches import annotate
from wardlight.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from wardlight.llm.tokens import Tokens, extend_hashes, mix64
from wardlight.operators.sampling import exact_samples
from wardlight.sources.scratch import scratch_scope

THRESHOLD = 0.7

# Each pattern defines a feature: the fraction of a text's words or lines that match it.
_WORD_PATTERNS = {
    "lettered_words": r"\pL",
    "numeric_words": r"\pN",
    "symbol_words": r"[#$%&*+<=>@\\^_{|}~]",
    "exclaimed_words": r"[!?]$",
    "stopped_words": r"[.,;:]$",
}
_LINE_PATTERNS = {"finished_lines": r"[.!?\"”]\s*$", "bullet_lines": r"^\s*[-*•]"}

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "upper_words",
    "title_words",
    *_WORD_PATTERNS,
    *_LINE_PATTERNS,
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_fours",
    "repeated_lines",
)

# Prior probability that a document is good.
_PRIOR_GOOD = 0.9


def _count_repeated_ngrams(tokens: Tokens, n: int) -> np.ndarray:
    """Count the n-grams in each text that duplicate an earlier n-gram in the same text."""
    token_hashes = mix64(tokens.codes.astype(np.uint64) + 1)
    ngram_hashes = token_hashes
    for shift in range(1, n):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], token_hashes[shift:])
    text_ids = tokens.owners[: len(ngram_hashes)]
    id_bits = tokens.n_texts.bit_length()
    keys = (text_ids.astype(np.uint64) << (64 - id_bits)) | (ngram_hashes >> id_bits)
    keys = np.sort(keys[text_ids == tokens.owners[n - 1 :]])
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicates >> (64 - id_bits)).astype(np.int64), minlength=tokens.n_texts
    )


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix of ``STATISTICS`` with one row per text. Texts with no words get all zeros."""
    words = Tokens.words(texts)
    lines = Tokens.lines(texts)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    per_word = {
        "word_length": words.total(pc.utf8_length(words.vocabulary)),
        "upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "title_words": words.total(pc.utf8_is_title(words.vocabulary)),
        **{
            name: words.total(pc.match_substring_regex(words.vocabulary, regex))
            for name, regex in _WORD_PATTERNS.items()
        },
        "stuttered_words": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
        "repeated_words": _count_repeated_ngrams(words, 1),
        "repeated_pairs": _count_repeated_ngrams(words, 2),
        "repeated_fours": _count_repeated_ngrams(words, 4),
    }
    per_line = {
        "line_length": words.sizes(),
        **{
            name: lines.total(pc.match_substring_regex(lines.vocabulary, regex))
            for name, regex in _LINE_PATTERNS.items()
        },
        "repeated_lines": _count_repeated_ngrams(lines, 1) * (words.sizes() > 0),
    }
    columns = {"words": words.sizes()}
    columns |= {
        name: total / words.sizes().clip(min=1) for name, total in per_word.items()
    }
    columns |= {
        name: total / lines.sizes().clip(min=1) for name, total in per_line.items()
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add a column for each feature in ``STATISTICS``."""
    return annotate(
        docs,
        text_col,
        lambda texts: compute_statistics(texts).T,
        ", ".join(f"{n} double" for n in STATISTICS),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Its size, a few kilobytes, depends only on its settings."""

    trees: BoostedTrees

    def score(
        self, docs: DataFrame, *, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability that each text is good, replacing any existing ``score_col`` column.

        The score depends only on the text, which is never truncated. Null and empty texts are scored
        as texts with no words. Duplicate rows get identical scores, and other columns pass through.
        """
        trees = self.trees
        return annotate(
            docs,
            text_col,
            lambda texts: [trees.probabilities(compute_statistics(texts))],
            f"`{score_col}` double",
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, *, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows whose :meth:`score` is at least ``threshold``, leaving all columns unchanged."""
        scored = self.score(
            docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        )
        return scored.where(col("score") >= threshold).select("row.*")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityClassifier:
    """Train a classifier on the documents labelled 1 (good) or 0 (bad) in ``labels``.

    Labels that are null, have another value or a null id, or match no document are ignored. Labels
    and features are averaged per id to form one training example. With no training examples, every
    text scores 0.9, so nothing is rejected at the default threshold.

    Args:
        max_examples: Maximum number of training documents, sampled by id hash. Training runs on the
            driver using their features. Only the sampled ids and labels are broadcast; text is not shuffled.
    """
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    with scratch_scope(docs.sparkSession):
        sample = exact_samples(
            doc_labels.join(texts, "id", "left_semi"), "id", [max_examples]
        )
        features = with_statistics(
            texts.join(broadcast(sample.select("id", "label")), "id")
        )
        examples = (
            features.groupBy("id").avg("label", *STATISTICS).toArrow().sort_by("id")
        )
    targets, *columns = (column.to_numpy() for column in examples.columns[1:])
    bias = math.log(
        (targets.sum() + _PRIOR_GOOD) / (len(targets) - targets.sum() + 1 - _PRIOR_GOOD)
    )
    return QualityClassifier(
        fit_boosted_trees(np.column_stack(columns), targets, bias, settings)
    )
