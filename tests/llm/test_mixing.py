"""Tests for source mixing, checked against a sequential implementation of weighted fair queuing."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import (
    collect_by_id,
    create_df,
    get_fixture_dir,
    read_fixture_rows,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from wardlight.llm import mixing, queries, tables


def test_schedule_matches_sequential_fair_queuing(spark, as_if_large):
    sizes = mixing.document_sizes(
        tables.read_table(spark, get_fixture_dir(), "documents").repartition(5)
    )
    targets = mixing.source_targets(sizes, tables.cycling_weights(sizes))
    target_by_source = {row.source: row.target for row in targets.collect()}
    candidates = sizes.selectExpr("*", "explode(array(0, 1, 2)) AS epoch")
    candidates = candidates.selectExpr("*", "xxhash64(42, epoch, id) AS draw")
    queues = defaultdict(list)
    for row in sorted(candidates.collect(), key=lambda row: (row.epoch, row.draw)):
        queues[row.source].append(row)
    queues_with_finish_times = [
        [
            (words / target_by_source[source], source, row)
            for words, row in zip(accumulate(row.size for row in queue), queue)
        ]
        for source, queue in queues.items()
    ]
    expected = []
    offset = 0
    budget = sum(row.size for row in sizes.collect())
    for _, source, row in heapq.merge(*queues_with_finish_times):
        if offset + row.size > budget:
            break
        expected.append((row.id, source, row.epoch, row.size, offset))
        offset += row.size
    assert (
        sorted(
            mixing.schedule_draws(sizes, targets).collect(),
            key=lambda row: row.word_offset,
        )
        == expected
    )


def test_sampled_size_is_close_to_target_for_each_source(spark):
    actual = collect_by_id(queries.source_mix(spark, get_fixture_dir()))
    docs = read_fixture_rows("documents")
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(sorted({doc["source"] for doc in docs}))
    }
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == sizes
    for source, weight in weights.items():
        rows = [actual[doc["doc_id"]] for doc in docs if doc["source"] == source]
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert rows[0]["target"] == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )
        epochs = {row["taken"] / row["size"] for row in rows}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, tmp_path):
    # The weights are 1, 2, 3, 1 and 2. Capping "c" and the empty source "d" pushes "b" over its own cap.
    word_counts = {"a": 600, "b": 100, "c": 10, None: 290}
    sources = [
        source for source, size in word_counts.items() for _ in range(size // 10)
    ]
    docs = [
        *((doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)),
        (-1, None, None, "d"),
    ]
    actual = collect_by_id(
        queries.source_mix(spark, write_tables(tmp_path, documents=docs))
    )
    targets, sampled_words = {}, Counter()
    for doc_id, _, _, source in docs:
        targets[source] = actual[doc_id]["target"]
        sampled_words[source] += actual[doc_id]["taken"]
    assert targets == pytest.approx(
        {"a": 670 / 3, "b": 300, "c": 30, "d": 0, None: 1340 / 3}
    )
    assert sampled_words == {"a": 220, "b": 300, "c": 30, "d": 0, None: 450}


def test_handles_edge_case_rows_weights_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, None),
        (2, "", None, "x"),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            "documents",
            [*rows, (3, "d", None, "y"), (4, "w " * 500_000, None, "x")],
        )
    )
    weight_rows = [("x", 1.0), ("x", 1.0), (None, 1.0), ("y", float("nan"))]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    settings = mixing.MixSettings(budget=10**9, max_epochs=2)
    sizes = mixing.document_sizes(docs)
    draws = mixing.schedule_draws(
        sizes, mixing.source_targets(sizes, weights, settings), settings
    )
    sampled_df = mixing.sampled_documents(docs, draws)
    assert sampled_df.columns == docs.columns
    sample_counts = Counter(
        (row["doc_id"], row["epoch"]) for row in collect_rows(sampled_df.drop("text"))
    )
    assert sample_counts == {
        (1, 0): 2,
        (1, 1): 2,
        (None, 0): 1,
        (None, 1): 1,
        (4, 0): 1,
        (4, 1): 1,
    }


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert queries.source_mix(spark, write_tables(tmp_path)).collect() == []
