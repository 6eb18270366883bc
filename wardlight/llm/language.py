"""Language identification using one unigram model per language over a fixed vocabulary of subword pieces.

Texts are tokenized into lower-cased runs of letters, and each run's probability is summed over all
its segmentations into pieces. Piece probabilities are learned by expectation maximisation from the
corpus's word counts, so the texts are scanned once regardless of the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlight.llm import vocabulary
from wardlight.llm.batches import (
    OutputSchema,
    annotate,
    map_batches,
    slices,
    sanitise_text,
)
from wardlight.llm.segmentation import PieceTrie
from wardlight.llm.tokens import Tokens
from wardlight.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The model is broadcast. It takes four bytes per piece and language, regardless of corpus size.
MAX_MODEL_BYTES = 128 * 1024 * 1024

_LATTICE_CELLS = 400_000
_MAX_CACHED_SCORES = 1_000_000


def _tokenize_letters(texts: pa.Array) -> Tokens:
    return Tokens.words(texts).rewritten(
        lambda words: pc.utf8_lower(
            pc.replace_substring_regex(words, r"[^\pL\pM]+", " ")
        )
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (lang.as_py(), batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages, log priors from training word counts, and a log probability per piece and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    def predict(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing any columns with those names.

        Predictions use the full text and no other column. Texts that are null, empty or have no letters
        get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
        that sorts first. Duplicate rows get identical results, and other columns pass through.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        log_priors = self.log_priors
        scorer = _WordScorer(self, docs.sparkSession)

        def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            if not len(log_priors) or not has_letters.any():
                return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            words = _tokenize_letters(texts)
            log_joint = (
                np.column_stack(
                    [words.total(column) for column in scorer.score(words.vocabulary).T]
                )
                + log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            return (
                labels[np.where(has_letters, log_joint.argmax(axis=1), -1)],
                posterior * has_letters,
            )

        return annotate(docs, text_col, classify, "lang_pred string, score double")


class _WordScorer:
    """Scores words within a task using a broadcast model. Caches the first words seen, which cover the common ones."""

    def __init__(self, model: LanguageIdentifier, spark: SparkSession):
        arrays = (model.log_probabilities, model.trie.edges, model.trie.pieces)
        self._shared = spark.sparkContext.broadcast(arrays)
        self._words = pa.array([], pa.string())
        self._scores = np.zeros((0, len(model.languages)))

    def _lattices(self, words: pa.Array) -> Iterator[tuple]:
        log_probabilities, *trie_arrays = self._shared.value
        for rows in slices(words, _LATTICE_CELLS // (log_probabilities.shape[1] + 4)):
            yield rows, PieceTrie(*trie_arrays).lattice(words[rows]), log_probabilities

    def score(self, words: pa.Array) -> np.ndarray:
        """Return the log likelihood of each word in each language."""
        words = words.cast(pa.string())
        indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        new_scores = [
            lattice.log_likelihoods(log_probs)
            for _, lattice, log_probs in self._lattices(uncached_words)
        ]
        scores = np.vstack([self._scores, *new_scores])
        if scores.size <= _MAX_CACHED_SCORES:
            self._words, self._scores = (
                pa.concat_arrays([self._words, uncached_words]),
                scores,
            )
        return scores[indices]

    def expected_counts(
        self, lang_index: int, words: pa.Array, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over the given words of one language."""
        return sum(
            lattice.expected_counts(log_probs[:, lang_index], occurrences[rows])
            for rows, lattice, log_probs in self._lattices(words)
        )


def _word_counts(labelled_docs: DataFrame) -> DataFrame:
    schema = OutputSchema("lang string, word string, occurrences long")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, lang_batch in _split_by_language(batch):
                for rows in slices(lang_batch["text"]):
                    words = _tokenize_letters(lang_batch["text"][rows])
                    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                    yield schema.batch(
                        pa.repeat(lang, len(counts)), words.vocabulary, counts
                    ).filter(counts > 0)

    partial_counts = map_batches(labelled_docs, count_words, schema)
    return partial_counts.groupBy("lang", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _expected_counts(word_counts: DataFrame, model: LanguageIdentifier) -> np.ndarray:
    schema = OutputSchema("piece int, language int, uses double")
    scorer = _WordScorer(model, word_counts.sparkSession)
    languages = model.languages

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, lang_batch in _split_by_language(batch):
                lang_index = languages.index(lang)
                piece_counts = scorer.expected_counts(
                    lang_index, lang_batch["word"], lang_batch["occurrences"].to_numpy()
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield schema.batch(
                    piece_ids,
                    np.full(len(piece_ids), lang_index),
                    piece_counts[piece_ids],
                )

    totals = (
        word_counts.mapInArrow(run_e_step, schema.spark)
        .groupBy("piece", "language")
        .sum("uses")
        .toArrow()
    )
    piece_ids, lang_indices, piece_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[piece_ids, lang_indices] = piece_counts
    return counts


def fit_language_identifier(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    vocabulary_path: str | None = None,
    iterations: int = 2,
    smoothing: float = 0.001,
) -> LanguageIdentifier:
    """Fit piece probabilities on all words in the rows that have a language label.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    An empty input produces a model with no languages.

    Args:
        vocabulary_path: Path to a ``.tiktoken`` file. Defaults to the multilingual one in ``TOKENIZER_DIR``.
        iterations: Number of expectation maximisation iterations, starting from uniform piece probabilities.
        smoothing: Fraction of each language's probability mass spread uniformly over all pieces.
    """
    pieces = list(
        vocabulary.read_ranks(
            vocabulary_path or vocabulary.default_path(VOCABULARY_FILE)
        )
    )
    max_languages = MAX_MODEL_BYTES // (4 * len(pieces))
    labelled_docs = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitise_text(text_col).alias("text"),
    )
    with scratch_scope(docs.sparkSession):
        word_counts = materialize(_word_counts(labelled_docs.where("lang IS NOT NULL")))
        words_per_lang = dict(
            sorted(
                word_counts.groupBy("lang").sum("occurrences").head(max_languages + 1)
            )
        )
        if len(words_per_lang) > max_languages:
            raise ValueError(
                f"{lang_col} has over {max_languages} values, too many for a broadcast model"
            )
        priors = np.array(list(words_per_lang.values()), float) / max(
            1, sum(words_per_lang.values())
        )
        uniform_log_probs = np.full(
            (len(pieces), len(words_per_lang)), -np.log(len(pieces)), np.float32
        )
        model = LanguageIdentifier(
            list(words_per_lang),
            np.log(priors),
            uniform_log_probs,
            PieceTrie.of(pieces),
        )
        for _ in range(iterations if words_per_lang else 0):
            counts = _expected_counts(word_counts, model)
            probabilities = (1 - smoothing) * counts / counts.sum(
                axis=0
            ) + smoothing / len(pieces)
            model = replace(
                model, log_probabilities=np.log(probabilities).astype(np.float32)
            )
    return model
