"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.tokens import Tokens, extend_hashes, hash_strings, places, mix64

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Names and symbols for units of length, mass, volume, time, currency, etc. Names also match with a plural "s".
UNIT_NAMES = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
milligram gram kilogram ounce pound ton tonne
milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year
cent dollar euro rupee peso degree
""".split()
UNIT_SYMBOLS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph yen percent % $ € £ ¥".split()

# Common sentence-initial words, which should not be treated as names when capitalised.
COMMON_OPENERS = """
a after all an and as at before but by calculate each every find for from given he her his how i if in is it its
let of on she since so suppose that the their then there these they this to we what when where which while who why
with you
""".split()

# Operator ids; equivalent symbols share an id. Operators are not tokens, but distinguish expressions from number lists.
OPERATORS = {
    "+": 1,
    "-": 2,
    "−": 2,
    "*": 3,
    "×": 3,
    "/": 4,
    "÷": 4,
    "^": 5,
    "=": 6,
    "<": 7,
    ">": 8,
}

_SIGNS = "%$€£¥" + re.escape("".join(OPERATORS))

# Scripts written without spaces are tokenized per character. A character represents either a syllable or a letter.
_SYLLABIC_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}ー\p{Yi}"
_UNSPACED_LETTER_SCRIPTS = r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Tham}\p{New_Tai_Lue}\p{Javanese}\p{Balinese}"
_LETTERS_PER_WORD = 4

# Drops unary minus signs and word separators. Splits out numbers (including their separators), unit symbols,
# operators, and individual characters of unspaced scripts (including their combining marks).
_TOKEN_BOUNDARY = rf"\B[-−]\b|[^\pL\pM\d{_SIGNS}]+|(\d+(?:[.,]\d+)*|[{_SIGNS}]|[{_SYLLABIC_SCRIPTS}{_UNSPACED_LETTER_SCRIPTS}]\pM*)"


def _is_in(words: pa.Array, values: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(values, words.type)))


def _split_off_operators(tokens: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return the non-operator tokens and the id of the first operator between each adjacent pair (0 if none)."""
    lookup_indices = pc.index_in(
        tokens.vocabulary, pa.array(list(OPERATORS), tokens.vocabulary.type)
    ).fill_null(-1)
    operator_ids = np.array([*OPERATORS.values(), 0], np.uint8)[
        lookup_indices.to_numpy()
    ][tokens.codes]
    operator_positions = np.flatnonzero(operator_ids)
    keep_mask = operator_ids == 0
    gap_indices, first_indices = np.unique(
        operator_positions - np.arange(len(operator_positions)), return_index=True
    )
    gap_operators = np.zeros(len(operator_ids) - len(operator_positions) + 1, np.uint8)
    gap_operators[gap_indices] = operator_ids[operator_positions[first_indices]]
    return (
        replace(tokens, codes=tokens.codes[keep_mask], owners=tokens.owners[keep_mask]),
        gap_operators[1:-1],
    )


@dataclass(frozen=True)
class Windows:
    """Hashes and starting token offsets for sliding windows of a fixed ``width``."""

    templated: bool
    width: int
    keys: np.ndarray
    starts: np.ndarray

    def where(self, selection: np.ndarray) -> Windows:
        return Windows(
            self.templated, self.width, self.keys[selection], self.starts[selection]
        )


class Templates:
    """Tokenized texts with per-token types (``kinds``), lowercase hashes (``values``) and positions (``places``).

    For each text, ``sizes`` is the token count, ``lengths`` the word count and ``chars`` the total characters
    in its tokens. Each token counts as one word, except letters of unspaced scripts, which count as a fraction.
    """

    def __init__(self, texts: pa.Array):
        raw_tokens = Tokens.words(texts).rewritten(
            lambda words: pc.replace_substring_regex(words, _TOKEN_BOUNDARY, r" \1 ")
        )
        tokens, operators = _split_off_operators(raw_tokens)
        lowercased = pc.utf8_lower(tokens.vocabulary)
        starts_with_digit = np.asarray(
            pc.ascii_is_decimal(pc.utf8_slice_codeunits(lowercased, 0, 1))
        )
        is_number = starts_with_digit | _is_in(lowercased, NUMBER_WORDS)
        is_unit = _is_in(
            lowercased,
            [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS],
        )
        is_name = np.asarray(pc.utf8_is_title(tokens.vocabulary)) & ~_is_in(
            lowercased, COMMON_OPENERS
        )
        kinds = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL
        ).astype(np.int8)
        hashes = hash_strings(lowercased)
        self.kinds = kinds[tokens.codes]
        self.values = hashes[tokens.codes]
        self.owners = tokens.owners
        self.sizes = tokens.sizes()
        is_unspaced_letter = np.asarray(
            pc.match_substring_regex(lowercased, f"^[{_UNSPACED_LETTER_SCRIPTS}]")
        )
        self.lengths = tokens.total(
            np.where(is_unspaced_letter, 1 / _LETTERS_PER_WORD, 1)
        )
        self.chars = tokens.total(pc.utf8_length(lowercased))
        self.places = places(self.sizes)
        self._shapes = np.where(
            kinds == LITERAL, ~hashes, mix64(kinds.astype(np.uint64))
        )[tokens.codes]
        self._literals = np.append(0, np.cumsum(self.kinds == LITERAL))
        is_quantity = (self.kinds == NUMBER) | (self.kinds == UNIT)
        self._operators = operators * (is_quantity[:-1] & is_quantity[1:])

    def windows(self, widths: Collection[int]) -> Iterator[Windows]:
        """Yield all sliding windows of the given widths, hashed both verbatim and as templates.

        Verbatim hashes are case-insensitive. Templates flagged by :meth:`is_slot_heavy` have few literals
        to distinguish them, so their hashes also include the operators between numbers and units.
        """
        for templated, token_hashes in ((False, self.values), (True, self._shapes)):
            keys = np.zeros(len(token_hashes) + 1, np.uint64)
            for width in range(1, min(max(widths, default=0), len(token_hashes)) + 1):
                keys = extend_hashes(keys[:-1], token_hashes[width - 1 :])
                if width in widths:
                    valid = self.owners[: len(keys)] == self.owners[width - 1 :]
                    windows = Windows(
                        templated, width, keys[valid], np.flatnonzero(valid)
                    )
                    slot_heavy_indices = np.flatnonzero(self.is_slot_heavy(windows))
                    for operators in self._operators_in(
                        windows.where(slot_heavy_indices)
                    ).T:
                        windows.keys[slot_heavy_indices] = extend_hashes(
                            windows.keys[slot_heavy_indices], operators
                        )
                    yield windows

    def is_slot_heavy(self, windows: Windows) -> np.ndarray:
        """Flag templated windows with more placeholders than literals, which alone are weak evidence of a match."""
        if not windows.templated:
            return np.zeros(len(windows.starts), bool)
        return 2 * self._literals_in(windows) < windows.width

    def fixed_parts(self, windows: Windows) -> np.ndarray:
        """Count the literals and operators in each window. These are constant across variants of a template."""
        return self._literals_in(windows) + np.count_nonzero(
            self._operators_in(windows), axis=1
        )

    def _literals_in(self, windows: Windows) -> np.ndarray:
        return (
            self._literals[windows.starts + windows.width]
            - self._literals[windows.starts]
        )

    def _operators_in(self, windows: Windows) -> np.ndarray:
        return self._operators[windows.starts[:, None] + np.arange(windows.width - 1)]
