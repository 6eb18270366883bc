"""Test the Bloom filter n-gram model against a reference implementation that stores counts in dictionaries."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    get_fixture_dir,
    read_fixture_texts,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from wardlight.llm import count_filter, queries
from wardlight.llm.ngrams import NgramSettings, fit_ngram_model

END_TOKEN = b" "


def iter_ngrams_by_token(text, order):
    tokens = [END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [
            tuple(tokens[end - length : end])
            for length in range(1, min(order, end) + 1)
        ]


def fit_reference_model(train_texts, order):
    """Return a function that maps a text to its token count, known token count, unigram score and interpolated score."""
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams_by_token(text, order)
        for ngram in ngrams
    )
    quantized = Counter(
        {
            ngram: 1.5 * 2 ** (count.bit_length() - 1) - 0.5
            for ngram, count in counts.items()
        }
    )
    unigrams = [ngram for ngram in counts if len(ngram) == 1]
    total, quantized_total = (
        sum(counter[unigram] for unigram in unigrams) + (len(unigrams) + 1) / 2
        for counter in (counts, quantized)
    )

    def score(text):
        metrics = [0, 0, 0.0, 0.0]
        for unigram, *higher_order_ngrams in iter_ngrams_by_token(text, order):
            probability = (quantized[unigram] + 0.5) / quantized_total
            for ngram in higher_order_ngrams:
                if quantized[ngram[:-1]]:
                    probability = (
                        0.7 * probability
                        + 0.3 * quantized[ngram] / quantized[ngram[:-1]]
                    )
            terms = (
                1,
                unigram in counts,
                math.log10((counts[unigram] + 0.5) / total),
                math.log10(probability),
            )
            metrics = [metric + term for metric, term in zip(metrics, terms)]
        return metrics

    return score


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.split(rng.integers(2**64, size=40_000, dtype=np.uint64), 2)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**40)
    bloom_filter = count_filter.build_filter(keys, counts, 12)
    level_errors = count_filter.lookup_levels(bloom_filter, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.02
    assert np.mean(count_filter.lookup_levels(bloom_filter, absent_keys) > 0) < 0.02


def test_language_model_scores_match_reference(spark):
    texts = read_fixture_texts()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    score = fit_reference_model(train_texts, 2)
    actual = collect_by_id(queries.language_model_scores(spark, get_fixture_dir()))
    expected = {doc_id: score(text) for doc_id, text in texts.items()}
    assert {row["train_tokens"] for row in actual.values()} == {
        sum(len(text.encode().split()) + 1 for text in train_texts)
    }
    for doc_id, (n_tokens, n_known, base_score, _) in expected.items():
        row = actual[doc_id]
        assert (row["held_out"], row["n_tokens"], row["n_known"]) == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
        )
        assert row["base_score"] == pytest.approx(base_score) and row["score"] < 0
    total_score = sum(actual[doc_id]["score"] for doc_id in held_out_ids)
    assert total_score == pytest.approx(
        sum(expected[doc_id][3] for doc_id in held_out_ids), rel=0.01
    )
    assert total_score > sum(actual[doc_id]["base_score"] for doc_id in held_out_ids)


def test_broadcast_and_shuffle_match_reference_trigram_scores_on_edge_cases(spark):
    train_rows = [
        *make_edge_case_rows()[:7],
        *((20 + seed % 9, generate_text(seed % 9)) for seed in range(12)),
    ]
    eval_rows = [
        *make_edge_case_rows(),
        (20, generate_text(0)),
        (40, generate_text(40)),
    ]
    settings = NgramSettings(order=3, bits_per_entry=4096, shard_bytes=8000)
    model = fit_ngram_model(
        with_conflicting_columns(create_df(spark, "documents", train_rows)), settings
    )
    assert model.n_shards > 10
    score = fit_reference_model([text for _, text in train_rows], 3)
    expected = {doc_id: score(text) for doc_id, text in eval_rows}
    for limit in (2**30, 0):
        configured_model = replace(
            model,
            settings=replace(settings, max_broadcast_bytes=limit, shard_bytes=200_000),
        )
        actual = collect_rows(
            configured_model.score(
                with_conflicting_columns(create_df(spark, "documents", eval_rows))
            )
        )
        assert Counter(row["doc_id"] for row in actual) == Counter(
            doc_id for doc_id, _ in eval_rows
        )
        for doc_id, *metrics in map(dict.values, actual):
            assert metrics == pytest.approx(expected[doc_id], rel=1e-6)


@pytest.mark.parametrize("limit", [0, -1])
def test_empty_tables(spark, limit):
    model = fit_ngram_model(documents(spark), NgramSettings(max_broadcast_bytes=limit))
    assert model.score(documents(spark, ["two words"])).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark)).collect() == []
