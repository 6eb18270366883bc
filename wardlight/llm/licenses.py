"""Detect short licence notices, using fuzzy matching to tolerate misspellings.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must be unedited,
so an exact search for the seeds finds every candidate position. Only those candidates are passed
to the much slower fuzzy matcher.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wardlight.llm.batches import annotate

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    value if _WORD.match(chr(value)) else ord(" ") for value in range(256)
).lower()

_RESULT_SCHEMA = (
    "n_words long, "
    "notices array<struct<label: string, phrase: string, edits: int, word: long, start: long, end: long>>"
)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words that identifies a licence.

    Args:
        max_edits: Maximum number of character insertions, deletions and substitutions.
        keyword: A word that must match exactly, because a single edit would turn it into a different word.
    """

    label: str
    phrase: str
    max_edits: int = 0
    keyword: str | None = None

    def __post_init__(self) -> None:
        if b" ".join(
            _words(self.phrase)
        ).decode() != self.phrase or not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words, and longer than its number of edits"
            )

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with the offset of its last character in the phrase."""
        boundaries = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return (
            (self.phrase[start:end], end - 1) for start, end in pairwise(boundaries)
        )


COMMON_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1, keyword="mit"),
)

NOTICES = (
    *COMMON_NOTICES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("lgpl", "gnu library general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1, keyword="bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


class NoticeFinder:
    """Finds notices with an Aho-Corasick seed search followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        locations_by_seed = defaultdict(list)
        for index, notice in enumerate(notices):
            for seed, offset in notice.seeds():
                locations_by_seed[seed].append((index, offset))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()
        self._matchers = [
            [
                regex.compile(
                    rf"(?<= )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?= )"
                )
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notices in order of appearance."""
        words = _words(text)
        normalised = f" {b' '.join(words).decode()} "
        candidates = {
            (index, end - offset)
            for end, locations in self._seeds.iter(normalised)
            for index, offset in locations
        }
        matches = {
            match
            for candidate in candidates
            if (match := self._verify(normalised, *candidate))
        }
        if not matches:
            return len(words), []
        normalised_starts = list(
            accumulate((len(word.decode()) + 1 for word in words), initial=1)
        )
        text_spans = [word.span() for word in _WORD.finditer(text)]
        results = []
        for start, end, index, edits in sorted(_select_best_matches(matches)):
            first = bisect_left(normalised_starts, start)
            last = bisect_left(normalised_starts, end) - 1
            notice = self._notices[index]
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first,
                    text_spans[first][0],
                    text_spans[last][1],
                )
            )
        return len(words), results

    def _verify(
        self, normalised: str, index: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the whole-word match near ``start`` with the fewest edits, or ``None`` if there is no match."""
        notice = self._notices[index]
        margin = notice.max_edits + 1
        offset = max(0, start - margin)
        window = normalised[offset : start + len(notice.phrase) + margin]
        for edits, matcher in enumerate(self._matchers[index]):
            for match in matcher.finditer(window, overlapped=True):
                if notice.keyword is None or notice.keyword in match[0].split(" "):
                    return edits, offset + match.start(), offset + match.end(), index
        return None


def _select_best_matches(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield all exact matches, plus fuzzy matches that do not overlap a better match of the same notice."""
    covered_positions = defaultdict(set)
    for edits, start, end, index in sorted(matches):
        if edits == 0 or covered_positions[index].isdisjoint(range(start, end)):
            covered_positions[index].update(range(start, end))
            yield start, end, index, edits


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row, replacing any columns with those names.

    Matching ignores ASCII case and word separators. Each match has the notice's ``label`` and
    ``phrase``, the number of ``edits``, the zero-based index of its first ``word``, and its ``start``
    and exclusive ``end`` as code point offsets in the text. When fuzzy matches of the same notice
    overlap, the one with the fewest edits is kept, with ties going to the earliest.

    A null or empty text has no words and no notices. Texts are never truncated. Rows are scanned
    independently, so duplicate rows get identical results and other columns pass through.
    """
    if not notices:
        raise ValueError("Name at least one notice to look for")

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(NoticeFinder(notices).scan, texts.to_pylist()))

    return annotate(docs, text_col, scan_batch, _RESULT_SCHEMA)
