"""Test PII detection against reference regexes. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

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
from wardlight.llm import pii, queries


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)
    doubled = [[0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_anchor_based_detection_matches_reference_regexes():
    fragments = [
        *"@@..- +()0159aZé",
        "255",
        "256",
        "1.2.3.4",
        "4111111111111111",
        "a@b.c",
        "+1 555 010",
        "0000",
    ]
    finder = pii.PersonalDataFinder()
    rng = random.Random(0)
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        actual = [span for span in finder.spans(text) if span[0] in PATTERNS]
        assert actual == find_reference_pii_spans(text), text
        seen_kinds.update(kind for kind, _, _ in actual)
    assert seen_kinds == set(PATTERNS)


def test_personal_data_query_matches_reference_regexes(spark, tmp_path):
    texts = [
        *read_fixture_texts().values(),
        "😀 b@example.org 10.0.0.1 a@example.org",
        *(text for _, text in make_edge_case_rows()),
    ]
    actual = collect_by_id(
        queries.personal_data(spark, write_tables(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        spans, row = find_reference_pii_spans(text or ""), actual[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row["base_sha256"] == sha256(
            serialized_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialized_spans)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("write to a.b@mail.example.org.", "write to [EMAIL]."),
        ("+1 (202) 555-0100 4111111111111111 ok", "[PHONE] [CARD] ok"),
        ("192.0.2.61 4111 1111 1111 1111", "[IP] [CARD]"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 IS MINE", "IBAN: [IBAN] IS MINE"),
        ("SSN 123-45-6789, account no. 0012345678", "SSN [SSN], account no. [ACCOUNT]"),
        (
            'my_token = "0a1b2c3d4e5f" and ssh://root:pw@host/',
            'my_token = "[SECRET]" and ssh://[LOGIN]@host/',
        ),
        ("at 221B Made Up Street, Tel. 030/1234567", "at [STREET], Tel. [PHONE]"),
        ("from 2001:db8::ff00:42", "from [IPV6]"),
        (
            "IBAN GB00 WEST 1234 5698 7654 32 at 12:30:45, hotel 1234567, token = get_token(), 1.2.3.456",
            None,
        ),
        ("see https://example.org/a@b for version 3.0", None),
    ],
)
def test_masking(text, masked):
    assert pii.PersonalDataFinder().masked(text) == masked


@pytest.mark.parametrize(
    "unit", ["9", "1.", "a@", "+1", "+1(((", "f:", "http://", "token=", " Road"]
)
def test_repeated_anchors_match_no_pii_except_ip_addresses(unit):
    assert {kind for kind, _, _ in pii.PersonalDataFinder().spans(unit * 50_000)} <= {
        "ip"
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            "documents",
            [*make_edge_case_rows(), (9, "filler " * 400_000 + "a@example.org")],
        )
    )
    original_rows = collect_rows(docs_df)
    masked_rows = collect_rows(pii.mask_personal_data(docs_df))
    assert masked_rows == [
        *original_rows[:-1],
        original_rows[-1] | {"text": "filler " * 400_000 + "[EMAIL]"},
    ]
    spans = [
        row["spans"]
        for row in collect_rows(pii.find_personal_data(docs_df).select("spans"))
    ]
    assert spans == [[]] * len(make_edge_case_rows()) + [
        [{"kind": "email", "start": 2_800_000, "end": 2_800_013}]
    ]
    assert pii.mask_personal_data(documents(spark)).collect() == []
