"""Tests for benchmark decontamination, using a reference n-gram search and variants of synthetic questions."""

from __future__ import annotations

import re

from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    get_fixture_dir,
    read_fixture_rows,
    read_fixture_texts,
    make_edge_case_rows,
    generate_text,
    collect_rows,
)
from tests.llm.support import with_conflicting_columns, write_tables
from wardlight.llm import decontamination, queries
from wardlight.llm.decontamination import (
    DecontaminationSettings,
    drop_leaks,
    find_leaks,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then {1} carries the basket for {3} {4} along the river. "
    "How much further than {5} has {6} travelled when they both arrive?"
)
WORD_PROBLEM = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 5, "miles", "Bob", "Alice")
ARITHMETIC_QUESTION = "What is 12 + 35 * 2 - 7 + 19 / 4 - 88 + 6?"
SHORT_QUESTION = "Which river flows through Vienna?"
BENCHMARK = [
    (1, WORD_PROBLEM),
    (2, ARITHMETIC_QUESTION),
    (3, SHORT_QUESTION),
    (4, "Yes or no"),
    (5, None),
    (6, ""),
    (1, WORD_PROBLEM),
]


def test_detects_copies_and_variants_but_not_near_misses(spark):
    cases = [
        (f"{generate_text(1)} {WORD_PROBLEM} {generate_text(2)}", (1, False)),
        (WORD_PROBLEM.upper().replace(" ", "!!\n"), (1, False)),
        (WORD_PROBLEM.title(), (1, False)),
        (WORD_PROBLEM.replace("the basket", "a heavy old box"), (1, False)),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", "Kenji", "1,200.5", "seven", "km", "Kenji", "Zoë"
            ),
            (1, True),
        ),
        (
            QUESTION_TEMPLATE.format("Zoë", "Kenji", 4, 4, "km", "Kenji", "Zoë"),
            (1, True),
        ),
        (
            " ".join(
                QUESTION_TEMPLATE.format(a, b, 3, 1, "feet", b, a)
                for a, b in [("Ann", "Raj"), ("Eva", "Tom")]
            ),
            (1, True),
        ),
        (QUESTION_TEMPLATE.format("Zoë", "Kenji", 9, 7, "km", "Maria", "Omar"), None),
        (f"Try this: {ARITHMETIC_QUESTION}", (2, False)),
        ("What is 1 2 3 4 5 6 7 8 9 10 11", None),
        (f"{generate_text(3)} {SHORT_QUESTION.lower()}", (3, False)),
        ("yes or no", None),
        (
            f"{generate_text(4)} carries the basket for 5 miles along the river {generate_text(5)}",
            None,
        ),
    ]
    leaks = collect_by_id(
        find_leaks(
            documents(spark, [text for text, _ in cases]),
            create_df(spark, "benchmark", BENCHMARK),
        )
    )
    actual = {
        doc_id: (row["item_id"], row["reparameterised"])
        for doc_id, row in leaks.items()
    }
    assert actual == {
        doc_id: expected for doc_id, (_, expected) in enumerate(cases) if expected
    }
    assert [leaks[doc_id]["coverage"] for doc_id in (0, 1, 2, 4)] == [1, 1, 1, 1]
    assert (
        leaks[0]["matched_tokens"]
        == len(WORD_PROBLEM.split())
        == leaks[3]["matched_tokens"] + 2
    )


def test_query_flags_documents_with_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_fixture_rows("benchmark"))
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in read_fixture_texts().items()
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, get_fixture_dir()))
    assert any(expected.values())
    assert {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    assert all(
        (row["item_id"] is not None) == row["contaminated"] == (row["n_items"] > 0)
        for row in actual.values()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    contaminated_rows = [
        (3, WORD_PROBLEM),
        (None, ARITHMETIC_QUESTION),
        (9, "filler " * 700_000 + WORD_PROBLEM),
        (10, SHORT_QUESTION),
        (10, SHORT_QUESTION),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "documents", [*make_edge_case_rows(), *contaminated_rows])
    )
    benchmark = with_conflicting_columns(
        create_df(spark, "benchmark", [(None, WORD_PROBLEM), *BENCHMARK[1:]])
    )
    assert sorted(collect_rows(drop_leaks(docs, benchmark)), key=repr) == sorted(
        collect_rows(docs)[: len(make_edge_case_rows())], key=repr
    )


def test_salted_join_finds_all_matches_for_skewed_passage(spark, as_if_large):
    texts = [
        SHORT_QUESTION if doc_id % 3 else generate_text(doc_id, 10)
        for doc_id in range(3000)
    ]
    leaks = find_leaks(
        documents(spark, texts), create_df(spark, "benchmark", BENCHMARK)
    )
    assert sorted((row["doc_id"], row["item_id"]) for row in collect_rows(leaks)) == [
        (n, 3) for n in range(3000) if n % 3
    ]


def test_duplicate_items_are_searched_once_and_all_counted(spark, tmp_path):
    items = [
        (None, WORD_PROBLEM),
        (7, WORD_PROBLEM),
        *((item_id, WORD_PROBLEM) for item_id in range(7, 506)),
        (7, ARITHMETIC_QUESTION),
    ]
    leaks = find_leaks(
        documents(spark, [WORD_PROBLEM, ARITHMETIC_QUESTION]),
        create_df(spark, "benchmark", items),
    )
    assert sorted(
        leaks.select("doc_id", "item_id", "copies", "coverage").collect()
    ) == [(0, 7, 500, 1), (1, 7, 1, 1)]
    sf_dir = write_tables(
        tmp_path,
        documents=[(0, f"{WORD_PROBLEM} {ARITHMETIC_QUESTION}")],
        benchmark=items,
    )
    assert queries.benchmark_leaks(spark, sf_dir).first().n_items == 501


def test_boilerplate_generates_no_candidate_pairs_but_counts_towards_overlap(
    spark, as_if_large, monkeypatch
):
    # The prefix has 11 words and the suffix 9: neither reaches the contamination threshold alone, but together they do.
    prefix = "which of the following statements best describes the role played by"
    suffix = "answer with the letter of the best option only"
    items = [
        (i or None, f"{prefix} {generate_text(i, 20).lower()} {suffix * (i < 20)}")
        for i in range(60)
    ]
    texts = [
        " ".join(items[40][1].split()[:13]),
        items[0][1],
        f"{prefix} chance {suffix}",
    ]
    docs = create_df(
        spark,
        "documents",
        [*zip([None, 1, 2], texts), *((n, f"{prefix} luck") for n in range(3, 1000))],
    )
    benchmark = create_df(spark, "benchmark", items)
    original_matcher = decontamination._matching_windows
    joined_dfs = []

    def spy_matching_windows(*args):
        joined_dfs.append(original_matcher(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "_matching_windows", spy_matching_windows)
    leaks = find_leaks(docs, benchmark).collect()
    assert set(leaks) == set(
        find_leaks(docs, benchmark, DecontaminationSettings(stock_uses=1000)).collect()
    )
    expected = {
        (doc_id, item_id): 20 for doc_id in (1, 2) for item_id, _ in items[:20]
    } | {(1, None): 40, (None, 40): 13}
    assert {(row.doc_id, row.item_id) for row in leaks} == expected.keys()
    assert all(row.matched_tokens >= expected[row.doc_id, row.item_id] for row in leaks)
    assert (
        joined_dfs[0].where("doc > 2").isEmpty()
        and not joined_dfs[1].where("doc > 2").isEmpty()
    )


def collect_contamination_matches(
    spark, texts, items, settings=DecontaminationSettings()
):
    """Return ``(matched_tokens, reparameterised)`` for each match, keyed by (text index, item index)."""
    leaks = find_leaks(
        documents(spark, texts),
        create_df(spark, "benchmark", enumerate(items)),
        settings,
    )
    return {
        (row.doc_id, row.item_id): (row.matched_tokens, row.reparameterised)
        for row in leaks.collect()
    }


def test_fully_matches_variants_of_heavily_parameterised_items(spark):
    items = [
        "Tom runs 5 miles in 2 hours. Ann runs 9 miles in 3 hours. Who is faster?",
        "Tom has $5, Ann has $12 and Raj has $7. How much do they have?",
        "What is 15% of 240 dollars?",
        ARITHMETIC_QUESTION,
        f"Find the mean of these numbers: {list(range(14))}",
        "2 3 5 7 11 13",
    ]
    variants = [
        "Eva runs 4 km in 20 minutes. Raj runs 8 km in 50 minutes. Who is faster?",
        "Eva has €8, Omar has €3 and Kenji has €40. How much do they have?",
        f"{generate_text(1)} What is 30% of 90 euros? {generate_text(2)}",
        "What is 3 + 4 × 5 - 6 + 70 / 8 - 9 + 1?",
        f"Find the mean of these numbers: {list(range(-5, 9))}",
    ]
    near_misses = [
        "Eva runs 4 km in 20 minutes. Eva runs 8 feet in 50 days. Who is faster?",
        "Eva has €8, Omar has €3 and Kenji has €40. Nobody asks for more.",
        "What is 30% of the 90 euros?",
        "It is 3 + 4 * 5 - 6 + 70 / 8 - 9 + 1.",
        f"A table: {list(range(100, 140))}",
    ]
    expected_variants = {
        (i, i): (num_tokens, True) for i, num_tokens in enumerate([17, 18, 7, 10, 20])
    }
    expected_copies = {(5, 4): (20, False), (6, 5): (6, False)}
    assert (
        collect_contamination_matches(
            spark, [*variants, *items[4:], *near_misses], items
        )
        == expected_variants | expected_copies
    )


def test_detects_variant_when_all_item_words_are_boilerplate(spark):
    prefix = "work out the value of the following"
    items = [
        f"{prefix} {' + '.join('123456789')}",
        *(f"{prefix} 1 2 3 4 {generate_text(seed, 20)}" for seed in range(20)),
    ]
    texts = [f"{prefix} {' + '.join('987654321')}"]
    assert collect_contamination_matches(spark, texts, items) == {(0, 0): (16, True)}


def test_matches_short_items_and_scripts_without_spaces(spark):
    chinese_template = (
        "小明有{}个苹果，他给了小红{}个苹果，请问小明现在还剩下多少个苹果？"
    )
    items = [
        "Who wrote Paradise Lost?",
        "一列火车从甲地开往乙地，每小时行驶六十千米，请问三小时后它行驶了多少千米？",
        chinese_template.format(12, 5),
        "コーヒーはどこで生まれましたか？",
        "ข้อใดต่อไปนี้ถูกต้องเกี่ยวกับเมืองหลวงของประเทศไทย",
        "ใช่หรือไม่",
    ]
    texts = [
        f"{generate_text(1)} WHO wrote paradise lost {generate_text(2)}",
        f"请看下题{items[1]}答案见后",
        chinese_template.format(30, 7),
        f"では{items[3]}",
        f"คำถาม{items[4]}ครับ",
    ]
    near_misses = [
        "Who wrote Moby Dick?",
        "He wrote Paradise Lost.",
        "一列火车从甲地开往乙地",
        "ข้อใดต่อไปนี้ถูกต้อง",
        items[5],
    ]
    actual = collect_contamination_matches(spark, [*texts, *near_misses], items)
    assert {pair: reparameterised for pair, (_, reparameterised) in actual.items()} == {
        (i, i): i == 2 for i in range(5)
    }
    assert [actual[i, i][0] for i in (0, 1, 3)] == [
        4,
        len(items[1]) - 3,
        len(items[3]) - 1,
    ]


def test_logs_count_of_items_too_short_to_match(spark, caplog):
    find_leaks(
        documents(spark, [WORD_PROBLEM]), create_df(spark, "benchmark", BENCHMARK)
    )
    assert "3 of 6 benchmark items are too short" in caplog.text


def test_handles_empty_tables(spark):
    assert (
        drop_leaks(
            documents(spark, [WORD_PROBLEM]), create_df(spark, "benchmark")
        ).count()
        == 1
    )
    assert (
        find_leaks(documents(spark), create_df(spark, "benchmark", BENCHMARK)).collect()
        == []
    )
