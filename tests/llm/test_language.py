"""Tests for language identification, using brute-force segmentation and held-out accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    read_fixture_rows,
    make_edge_case_rows,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from wardlight.llm import queries
from wardlight.llm.language import fit_language_identifier
from wardlight.llm.segmentation import PieceTrie

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"bab",
    b" abab",
    b"\xc3",
    b"\xa9",
    b"\xc3\xa9",
]
WORDS = ["abab", "b", "ababab", "éab", ""]


def enumerate_segmentations(data):
    if not data:
        yield []
    for index, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [index, *rest] for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_backward_matches_brute_force():
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    frequencies = np.arange(1, len(WORDS) + 1)
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, frequency in zip(WORDS, frequencies):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(
            sum(
                piece_probs[segmentation].prod(axis=0) for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            np.add.at(
                counts,
                segmentation,
                frequency * piece_probs[segmentation, 0].prod() / likelihoods[-1][0],
            )
    lattice = PieceTrie.of(PIECES).lattice(pa.array(WORDS))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(piece_probs[:, 0]), frequencies
    ) == pytest.approx(counts)


def test_held_out_accuracy_with_masked_labels(spark, tmp_path):
    docs = read_fixture_rows("documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        (
            doc["doc_id"],
            doc["text"],
            "hidden" if doc["doc_id"] in held_out_ids else doc["lang"],
        )
        for doc in docs
    ]
    actual = collect_by_id(
        queries.language_id(spark, write_tables(tmp_path, documents=masked_rows))
    )
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    assert {row["lang_pred"] for row in actual.values()} <= {"de", "en", "es", "fr"}
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    is_correct = [
        actual[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if doc["doc_id"] in held_out_ids
    ]
    assert np.mean(is_correct) > 0.98


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    train_rows = [
        (1, "one word of many", "b"),
        (2, "one word of many", "a"),
        (3, "漢字かな", "ja"),
    ]
    train_rows += [(4, None, "x"), (5, "one", None)]
    model = fit_language_identifier(
        with_conflicting_columns(create_df(spark, "documents", train_rows))
    )
    assert model.languages == ["a", "b", "ja"]
    assert np.exp(model.log_probabilities).sum(axis=0, dtype=float) == pytest.approx(
        1, abs=1e-4
    )

    docs = with_conflicting_columns(
        create_df(spark, "documents", [*make_edge_case_rows(), (9, "12 + 3 €")])
    )
    actual = collect_rows(model.predict(docs).drop("text"))
    assert [row["lang_pred"] for row in actual[:4]] == ["und", "und", "und", "a"]
    assert actual[3]["score"] == pytest.approx(0.5, abs=0.01) and actual[3] == actual[8]
    assert actual[5]["lang_pred"] == "ja" and (
        actual[-1]["lang_pred"],
        actual[-1]["score"],
    ) == ("und", 0)
    assert all(math.isfinite(row["score"]) for row in actual)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_identifier(documents(spark))
    assert model.predict(documents(spark, ["some words"])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert model.predict(documents(spark)).collect() == []
