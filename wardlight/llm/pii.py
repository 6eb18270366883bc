"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords such as ``IBAN``.
Each anchor has a small parser that expands it to the full value and validates it. Parsers only scan
outward from their anchor, so text without anchors needs no further work and no regex searches the full text.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from wardlight.llm.batches import annotate

# PII kinds with a strict format, followed by those detected from context.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *STRICT_KINDS,
    "loose_card",
    "loose_phone",
    "ipv6",
    "login",
    "secret",
    "iban",
    "ssn",
    "account",
    "street",
)

Span = tuple[str, int, int]

# A parser takes the text, its anchor's start and end offsets, and ``floor``, the offset it has consumed up to.
# It returns the new consumed offset and any spans it found.
Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_LAYOUT = re.compile(
    r"\b(?=([2-6](?:\d{14,15}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5}))\b)"
)
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]+")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{1,20}){1,3}\Z"
)

# Separator allowed between a keyword and its value, as in "account no.: 123".
_KEYWORD_SEPARATOR = r"(?i:\.? ?(?:number|no|nr)\b)?(?: is)?[ .:#=]{1,4}"


def _find_run_start(text: str, end: int, floor: int, characters: str) -> int:
    while end > floor and text[end - 1] in characters:
        end -= 1
    return end


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_products = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    email_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [("email", email_start, domain.end())])
        if domain and email_start < start
        else (end, [])
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    match = _DOTTED_QUAD.match(text, _find_run_start(text, start, floor, string.digits))
    if not match:
        return end, []
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return match.end(), (
        [("ip", *match.span())]
        if all((len(octet), octet) <= (3, "255") for octet in octets)
        else []
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    match = _HEX_GROUPS.match(
        text, _find_run_start(text, start, floor, string.hexdigits)
    )
    if len(match[0].replace(":", " ").split()) < 3:
        return match.end(), []
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return match.end(), [("ipv6", *match.span())]


def _parse_card(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    """Parse a full digit sequence as a card number, falling back to card-formatted groups within it."""
    match = _DIGIT_CHAIN.match(text, start)
    if not match:
        return end, []
    if _is_card(match[0]):
        return match.end(), [("card", *match.span())]
    inner_spans = [
        candidate.span(1)
        for candidate in _CARD_LAYOUT.finditer(match[0])
        if _is_card(candidate[1])
    ]
    return match.end(), [
        ("loose_card", start + span_start, start + span_end)
        for span_start, span_end in inner_spans
    ]


def _parse_phone(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
    """Parse an international phone number, keeping only the leading groups if another number follows directly."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    if not match:
        return end, []
    groups = list(_DIGITS.finditer(text, *match.span()))
    cumulative_lengths = accumulate(len(group[0]) for group in groups)
    valid_ends = [
        group.end()
        for group, n_digits in zip(groups, cumulative_lengths)
        if 9 <= n_digits <= 15
    ]
    return match.end(), [
        ("phone" if span_end == match.end() else "loose_phone", start, span_end)
        for span_end in valid_ends[-1:]
    ]


def _parse_street(
    text: str, start: int, end: int, floor: int
) -> tuple[int, list[Span]]:
    match = not text[end : end + 1].isalnum() and _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - 80), start
    )
    return (end, [("street", match.start(), end)]) if match else (floor, [])


def _iban_length(value: str) -> int:
    """Return the length of the longest prefix of whole groups that passes the mod-97 check, or 0 if none does."""
    while len(compact := value.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


def _make_keyword_parser(
    kind: str, pattern: str, valid_length: Callable[[str], int] = len
) -> Parser:
    """Build a parser for the value that follows a keyword at the start of a word.

    ``valid_length`` returns the length of the value's valid prefix, or 0 to reject it.
    """
    value_regex = re.compile(pattern, re.ASCII)

    def parse(text: str, start: int, end: int, floor: int) -> tuple[int, list[Span]]:
        match = not text[start - 1 : start].isalpha() and value_regex.match(text, end)
        if not match:
            return floor, []
        length = valid_length(match[1])
        return match.end(), (
            [(kind, match.start(1), match.start(1) + length)] if length else []
        )

    return parse


def _secret_length(value: str) -> int:
    """Return the value's length if it mixes digits and non-digits, else 0, to exclude ordinary names and words."""
    return len(value) if _DIGITS.search(value) and not value.isdigit() else 0


_SCHEMES = "http https ftp sftp ssh smtp imap postgres postgresql mysql mongodb redis amqp".split()

# Anchors and their parsers. Each anchor also matches its upper-case, title-case and capitalised variants.
_ANCHORS: list[tuple[list[str], Parser]] = [
    (["@"], _parse_email),
    ([f"{digit}." for digit in string.digits], _parse_ipv4),
    (list(string.digits), _parse_card),
    ([f"+{digit}" for digit in string.digits], _parse_phone),
    ([f"{digit}:" for digit in string.hexdigits], _parse_ipv6),
    ([" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"], _parse_street),
    (
        [f"{scheme}://" for scheme in _SCHEMES],
        _make_keyword_parser("login", r"([^\s/@]{1,256}+)@"),
    ),
    (
        [
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        _make_keyword_parser(
            "secret", r"""["']? ?[:=] ?["']?([^\s"',;]{8,})""", _secret_length
        ),
    ),
    (["bearer"], _make_keyword_parser("secret", r" ([\w.~+/=-]{16,})", _secret_length)),
    (
        ["iban"],
        _make_keyword_parser(
            "iban",
            _KEYWORD_SEPARATOR + r"([A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30})",
            _iban_length,
        ),
    ),
    (
        ["ssn", "social security"],
        _make_keyword_parser(
            "ssn",
            _KEYWORD_SEPARATOR
            + r"((?!000|666|9)\d{3}[ -]?(?!00)\d\d[ -]?(?!0000)\d{4})\b",
        ),
    ),
    (
        ["account", "acct", "mrn", "passport"],
        _make_keyword_parser(
            "account", _KEYWORD_SEPARATOR + r"([A-Z]{0,3}\d(?:-?\d){5,19})\b"
        ),
    ),
    (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            "loose_phone", _KEYWORD_SEPARATOR + r"(\(?\d(?:[ ()./-]{0,2}\d){6,14})\b"
        ),
    ),
]


class PersonalDataFinder:
    """Detects PII using an Aho-Corasick automaton built from all anchors."""

    def __init__(self) -> None:
        self._anchors = ahocorasick.Automaton()
        for anchors, parser in _ANCHORS:
            for anchor in anchors:
                for variant in {
                    anchor,
                    anchor.upper(),
                    anchor.title(),
                    anchor[0].upper() + anchor[1:],
                }:
                    self._anchors.add_word(variant, (len(variant), parser))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in a text, sorted by kind in ``KINDS`` order and then by start offset."""
        parser_offsets, all_spans = defaultdict(int), []
        for last_index, (length, parser) in self._anchors.iter(text):
            start = last_index + 1 - length
            floor = parser_offsets[parser]
            if start >= floor:
                parser_offsets[parser], spans = parser(
                    text, start, last_index + 1, floor
                )
                all_spans += spans
        return sorted(all_spans, key=lambda span: (KINDS.index(span[0]), span[1:]))

    def masked(self, text: str) -> str | None:
        """Replace each group of overlapping spans with ``[KIND]``, or return ``None`` if there is nothing to mask."""
        parts, offset = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= offset:
                parts += [
                    text[offset:start],
                    f"[{kind.removeprefix('loose_').upper()}]",
                ]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]]) if parts else None


def find_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add a ``spans`` column of detected PII, replacing any existing column of that name.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans of the same strict
    kind are leftmost, non-overlapping matches; spans of different kinds may overlap. A digit sequence
    that fails ``card`` or ``phone`` validation as a whole may still contain a ``loose_`` match.

    A null or empty text has no spans. Texts are scanned in linear time and never truncated. Duplicate
    rows get identical results, and other columns pass through.
    """

    def find_spans(texts: pa.Array) -> list[list]:
        return [list(map(PersonalDataFinder().spans, texts.to_pylist()))]

    return annotate(
        docs,
        text_col,
        find_spans,
        "spans array<struct<kind: string, start: long, end: long>>",
    )


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Replace the PII detected by :func:`find_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on ties). All
    rows are kept, including duplicates. Texts without PII, null or empty texts, and other columns are unchanged.
    """

    def mask_texts(texts: pa.Array) -> list[list]:
        return [list(map(PersonalDataFinder().masked, texts.to_pylist()))]

    masked_df = annotate(
        docs.select(struct("*"), text_col).toDF("row", "text"),
        "text",
        mask_texts,
        "masked string",
    )
    return masked_df.select(
        col("row").withField(text_col, coalesce("masked", "text")).alias("row")
    ).select("row.*")
