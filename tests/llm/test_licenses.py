"""Tests for licence notice detection, checked against brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    read_fixture_texts,
    make_edge_case_rows,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from wardlight.llm import queries
from wardlight.llm.licenses import NOTICES, Notice, NoticeFinder, find_notices

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_exact_match_positions_agree_with_brute_force(spark, tmp_path):
    edge_cases = ["CC-BY cc_by, cc\nby cc by", "submit license; MIT  License!"]
    edge_cases += ["é mit license apache licenseé", "cc cc by by"]
    texts = [
        *read_fixture_texts().values(),
        *edge_cases,
        *(text for _, text in make_edge_case_rows()),
    ]
    actual = collect_by_id(
        queries.license_scan(spark, write_tables(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        words, row = tokenize_words(text), actual[doc_id]
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert row["score"] == 1 if matches else 0 <= row["score"] <= 1


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "😀 The GNU Genral Public Licence.",
            [("gpl", 2, "GNU Genral Public Licence")],
        ),
        ("under the ApacheLicense 2", [("apache", 1, "ApacheLicense")]),
        (
            "MIT licence, CC BY-NC",
            [
                ("mit", 1, "MIT licence"),
                ("cc-by", 0, "CC BY"),
                ("cc-by-nc", 0, "CC BY-NC"),
            ],
        ),
        ("a kit license, or it license", []),
        ("gnu xxxxxal public license", []),
    ],
)
def test_fuzzy_matches_report_edit_distance_and_span(text, expected):
    _, matches = NoticeFinder(NOTICES).scan(text)
    assert [
        (label, edits, text[start:end]) for label, _, edits, _, start, end in matches
    ] == expected


def test_seed_filter_keeps_all_matches_within_max_edit_distance():
    # Generate test inputs by applying random edits to the phrase.
    phrase = "gnu general public license"
    rng = random.Random(1)
    finder = NoticeFinder([Notice("gpl", phrase, 3)])
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "e", " "])
        words = tokenize_words(f"under {''.join(chars)} terms")
        ngrams = (
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_distance = min(
            edit_distance(phrase, ngram)
            for ngram in ngrams
            if abs(len(ngram) - len(phrase)) <= 9
        )
        assert [match[2] for match in finder.scan(" ".join(words))[1]] == (
            [min_distance] if min_distance <= 3 else []
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (9, "filler " * 400_000 + "MIT License")]
    actual = collect_rows(
        find_notices(
            with_conflicting_columns(create_df(spark, "documents", rows))
        ).drop("text")
    )
    assert [(row["doc_id"], row["n_words"]) for row in actual] == [
        (doc_id, len(tokenize_words(text))) for doc_id, text in rows
    ]
    assert [notice["word"] for row in actual for notice in row["notices"]] == [400_000]
    assert {row["odd.name"] for row in actual} == {"extra"}
    assert find_notices(documents(spark)).collect() == []


def test_notice_rejects_unnormalised_phrase():
    with pytest.raises(ValueError):
        Notice("mit", "MIT License")
