"""Test each stage of the corpus pipeline."""

from __future__ import annotations

import re

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    create_df,
    get_fixture_dir,
    read_fixture_rows,
    make_edge_case_rows,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_pii import find_reference_pii_spans
from wardlight.llm.tables import read_table
from wardlight.sources.scratch import materialize


def contains_pii(text):
    return find_reference_pii_spans(text) or re.search(r'token = "\w', text)


def test_each_stage_transforms_previous_stage_output(spark):
    docs_df, stage_outputs = read_table(spark, get_fixture_dir(), "documents"), []
    original = collect_by_id(docs_df)
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, get_fixture_dir()))
        stage_outputs.append(collect_by_id(docs_df))
    high_quality, deduplicated, decontaminated, masked, mixed = stage_outputs

    labels = {row["doc_id"]: row["quality"] for row in read_fixture_rows("labels")}
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)

    texts = [row["text"] for row in deduplicated.values()]
    assert deduplicated.keys() < high_quality.keys() and 0.85 * len(high_quality) < len(
        set(texts)
    ) == len(texts)

    benchmark_texts = [item["text"] for item in read_fixture_rows("benchmark")]
    assert any(item in text for text in texts for item in benchmark_texts)
    assert not any(
        item in row["text"]
        for row in decontaminated.values()
        for item in benchmark_texts
    )
    assert len(decontaminated) > 0.95 * len(deduplicated) and all(
        row == original[doc_id] for doc_id, row in decontaminated.items()
    )

    assert masked.keys() == decontaminated.keys() and masked != decontaminated
    for doc_id, row in masked.items():
        assert not contains_pii(row["text"]) and row["n_chars"] == len(row["text"])
        assert (
            contains_pii(decontaminated[doc_id]["text"])
            or row == decontaminated[doc_id]
        )

    assert all(row["text"] == masked[doc_id]["text"] for doc_id, row in mixed.items())
    word_budget, sampled_words = (
        sum(len(row["text"].split()) for row in rows)
        for rows in (masked.values(), collect_rows(docs_df))
    )
    assert 0.97 * word_budget < sampled_words <= word_budget


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir, docs_df = write_tables(tmp_path), with_conflicting_columns(
        create_df(spark, "documents", make_edge_case_rows())
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == input_columns
    assert [
        row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, 3, 4, 5, 6, 7]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "word_offset",
    ]
    assert mixed_df.collect() == []
