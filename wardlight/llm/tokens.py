"""Flat, dictionary-encoded arrays of words or lines, so string operations run once per distinct token."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts, in order. Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> Tokens:
        """Split texts into words on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Tokens:
        """Split texts into non-empty lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, token_lists: pa.Array) -> Tokens:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_ids = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary, codes[non_empty], text_ids[non_empty], len(token_lists)
        )

    def sizes(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values`` over each text's tokens, given one value per vocabulary entry."""
        return np.bincount(
            self.owners, np.asarray(values).astype(float)[self.codes], self.n_texts
        )

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> Tokens:
        """Apply ``transform`` to each token and split the result on whitespace into zero or more tokens."""
        subtokens = Tokens.words(transform(self.vocabulary))
        sizes = subtokens.sizes()
        repeats = sizes[self.codes]
        indices = np.repeat((np.cumsum(sizes) - sizes)[self.codes], repeats) + places(
            repeats
        )
        return Tokens(
            subtokens.vocabulary,
            subtokens.codes[indices],
            np.repeat(self.owners, repeats),
            self.n_texts,
        )


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, for consecutive segments of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one token."""
    return prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + token_hashes
