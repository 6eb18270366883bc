"""Test the quality classifier's text statistics, tree inference and held-out accuracy."""

from __future__ import annotations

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
    generate_text,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from wardlight.llm import quality, queries
from wardlight.llm.boosting import BoostingSettings, fit_boosted_trees


def test_statistics_match_hand_computed_values():
    texts = pa.array(["", "Buy NOW!! buy buy\n- 12 $$\n- 12 $$\nThe end.", " \n \n"])
    empty_stats, text_stats, whitespace_stats = quality.compute_statistics(texts)
    assert not empty_stats.any() and not whitespace_stats.any()
    assert dict(zip(quality.STATISTICS, text_stats)) == pytest.approx(
        {
            "words": 12,
            "word_length": 31 / 12,
            "line_length": 3,
            "upper_words": 1 / 12,
            "title_words": 2 / 12,
            "lettered_words": 6 / 12,
            "numeric_words": 2 / 12,
            "symbol_words": 2 / 12,
            "exclaimed_words": 1 / 12,
            "stopped_words": 1 / 12,
            "finished_lines": 1 / 4,
            "bullet_lines": 2 / 4,
            "stuttered_words": 1 / 12,
            "repeated_words": 4 / 12,
            "repeated_pairs": 2 / 12,
            "repeated_fours": 0,
            "repeated_lines": 1 / 4,
        }
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    examples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((examples[:, 0] > 0.3) != (examples[:, 2] > -0.4)).astype(float)
    trees = fit_boosted_trees(
        examples[:2000], labels[:2000], 0.0, BoostingSettings(feature_share=1)
    )
    probabilities = trees.probabilities(examples[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97

    for example, probability in zip(examples[2000:2020], probabilities):
        logit = trees.bias
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if example[features[node]] > thresholds[node] else 1
                )
            logit += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_predicts_true_labels_when_held_out_labels_are_flipped(spark, tmp_path):
    true_labels = {row["doc_id"]: row["quality"] for row in read_fixture_rows("labels")}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    label_rows = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels.items()
    ]
    doc_rows = [(row["doc_id"], row["text"]) for row in read_fixture_rows("documents")]
    actual = collect_by_id(
        queries.quality_scores(
            spark, write_tables(tmp_path, documents=doc_rows, labels=label_rows)
        )
    )
    assert (
        len(actual) == len(doc_rows)
        and {doc_id for doc_id in true_labels if actual[doc_id]["held_out"]}
        == held_out_ids
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in actual.values()
    )
    assert (
        np.mean(
            [
                actual[doc_id]["predicted"] == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    texts = [
        generate_text(seed) if seed % 2 else "spam " * (20 + seed) for seed in range(80)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", [*enumerate(texts, 100), *make_edge_case_rows()])
    )
    label_rows = [(100 + seed, seed % 2) for seed in range(80)] + [
        (101, 1),
        (102, None),
        (None, 0),
        (103, 7),
        (999, 0),
    ]
    model = quality.fit_quality_classifier(
        docs_df,
        with_conflicting_columns(create_df(spark, "labels", label_rows)),
        max_examples=60,
    )

    scores = [
        row["score"] for row in collect_rows(model.score(docs_df).select("score"))
    ]
    assert [score >= 0.7 for score in scores[:80]] == [
        seed % 2 == 1 for seed in range(80)
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[80] == scores[81]
        and scores[83] == scores[88]
    )
    assert collect_rows(model.keep_good(docs_df)) == [
        row for row, score in zip(collect_rows(docs_df), scores) if score >= 0.7
    ]


def test_accepts_all_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, ["any text", None])
    model = quality.fit_quality_classifier(docs_df, create_df(spark, "labels"))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [0.9, 0.9]
    )
    assert model.keep_good(documents(spark)).collect() == []
