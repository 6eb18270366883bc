"""Score texts with an n-gram language model that stores its counts in log-frequency Bloom filters.

All training n-grams are counted, without pruning. The n-gram hashes are range-partitioned into shards,
whose number scales with the corpus, and one task builds each shard's filter. If the whole model fits
within the broadcast limit, texts are scored without a shuffle. Otherwise, each block of texts shuffles
its distinct hashes to the shards to look up their quantised counts (levels). Both paths give the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from wardlight.llm import count_filter
from wardlight.llm.batches import (
    SLICE_BYTES,
    OutputSchema,
    decompressed_texts,
    map_batches,
    pack,
    slices,
    squeeze,
    get_column_type,
    decompress_array,
    sanitise_text,
    with_compressed_text,
)
from wardlight.llm.tokens import Tokens, extend_hashes, hash_strings, places, mix64
from wardlight.sources.scratch import materialize

# Hash of the end token, which is appended to every text and also serves as the context of its first word.
_END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)

_PSEUDOCOUNT = 0.5
_MERGE_BATCH_SIZE = 1_000_000

# N-grams are deduplicated within text blocks of this size before the shuffle.
_BLOCK_BYTES = 2 * SLICE_BYTES

_SHARD_PARTS = {
    "cells": np.uint64,
    "rare_words": np.uint64,
    "rare_counts": np.uint8,
    "common_words": np.uint64,
    "common_counts": np.int64,
}
_EMPTY_SHARD = (bytes(8), b"", b"", b"", b"")


@dataclass(frozen=True)
class NgramSettings:
    """Configuration for the n-gram model.

    Args:
        order: Maximum n-gram length, in tokens.
        context_weight: Jelinek-Mercer interpolation weight for a context seen in training. The remaining
            weight goes to the next shorter context.
        bits_per_entry: Bloom filter bits per entry; 12 bits give a false positive rate of about 1%.
        shard_bytes: Target shard size, measured as bytes of training text multiplied by ``order``.
        max_broadcast_bytes: Maximum model size to broadcast to the workers. Does not affect scores.
    """

    order: int = 2
    context_weight: float = 0.3
    bits_per_entry: int = 12
    shard_bytes: int = 24 * 1024 * 1024
    max_broadcast_bytes: int = 128 * 1024 * 1024


class _Ngrams:
    """Hashes of the n-grams ending at each token in a batch of texts. Unigram hashes are odd; all others are even."""

    def __init__(self, texts: pa.Array, order: int):
        words = Tokens.words(pc.ascii_lower(texts))
        self.sizes = words.sizes() + 1
        self.places = places(self.sizes)
        token_hashes = np.full(len(self.places), _END_TOKEN_HASH)
        token_hashes[np.arange(len(words.codes)) + words.owners] = (
            hash_strings(words.vocabulary) | 1
        )[words.codes]
        self.by_order = [token_hashes]
        for length in range(2, order + 1):
            ngram_hashes = (
                mix64(extend_hashes(np.roll(self.by_order[-1], 1), token_hashes)) << 1
            )
            self.by_order.append(ngram_hashes * self.fits(length))

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of positions whose n-gram starts no earlier than the end token preceding its text."""
        return self.places >= length - 2

    def all_keys(self) -> np.ndarray:
        return np.concatenate(
            [keys[self.fits(length)] for length, keys in enumerate(self.by_order, 1)]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 1


def _split_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Partition sorted keys by shard, returning the shard ids, their offsets and the packed low and high bits.

    Within a shard, collisions in the low 32 bits are far rarer than the filter's false positives. The
    high 32 bits are therefore packed only for unigrams, whose counts must be exact.
    """
    low = keys.astype(np.uint32)
    high = keys >> 32
    unigram_indices = np.flatnonzero(_is_unigram(keys))
    shard_ids = ((high * np.uint64(n_shards)) >> 32).view(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    packed_high = pack(
        high[unigram_indices].astype(np.uint32),
        np.searchsorted(unigram_indices, offsets),
    )
    return shard_ids[offsets[:-1]], offsets, pack(low, offsets), packed_high


def _keys_within_shard(low: bytes, high: bytes) -> np.ndarray:
    keys = np.frombuffer(low, np.uint32).astype(np.uint64)
    keys[_is_unigram(keys)] |= np.frombuffer(high, np.uint32).astype(np.uint64) << 32
    return keys


def _build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> list[bytes]:
    """Build the ``_SHARD_PARTS`` for sorted distinct keys. Nearly all words are rare, so their counts fit in a byte."""
    is_rare = _is_unigram(keys) & (counts < 256)
    is_common = _is_unigram(keys) & (counts >= 256)
    cells = count_filter.build_filter(keys, counts, bits_per_entry)
    return [
        part.tobytes()
        for part in (
            cells,
            keys[is_rare],
            counts[is_rare].astype(np.uint8),
            keys[is_common],
            counts[is_common],
        )
    ]


def _look_up(
    shard: Sequence[bytes], low: bytes, high: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Look up packed keys in a shard, returning each key's level and each unigram's exact count."""
    keys = _keys_within_shard(low, high)
    cells, *tables = map(np.frombuffer, shard, _SHARD_PARTS.values())
    unigram_keys = keys[_is_unigram(keys)]
    exact_counts = np.zeros(len(unigram_keys), np.int64)
    for words, counts in (tables[:2], tables[2:]):
        if len(words):
            indices = np.searchsorted(words, unigram_keys).clip(max=len(words) - 1)
            exact_counts += counts[indices] * (words[indices] == unigram_keys)
    return count_filter.lookup_levels(cells, keys), exact_counts


@dataclass(frozen=True)
class _Smoothing:
    """Computes smoothed text scores from n-gram levels and counts."""

    tokens: int
    quantised_tokens: float
    distinct_tokens: int
    context_weight: float

    def _unigram(self, counts: np.ndarray, total_tokens: float) -> np.ndarray:
        return (counts + _PSEUDOCOUNT) / (
            total_tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)
        )

    def scores(
        self, ngrams: _Ngrams, look_up: Callable[[np.ndarray], Iterable[np.ndarray]]
    ) -> list[np.ndarray]:
        """Compute the output columns. ``look_up`` maps sorted distinct keys to the same output as :func:`_look_up`."""
        keys, inverse = np.unique(ngrams.all_keys(), return_inverse=True)
        key_levels, word_counts = look_up(keys)
        levels, remaining_levels = np.split(key_levels[inverse], [len(ngrams.places)])
        exact_counts = word_counts[
            (np.cumsum(_is_unigram(keys)) - 1)[inverse[: len(levels)]]
        ]
        probabilities = self._unigram(
            count_filter.expected_counts(levels), self.quantised_tokens
        ).clip(max=1)
        for length in range(2, len(ngrams.by_order) + 1):
            valid_mask = ngrams.fits(length)
            ngram_levels = np.zeros_like(levels)
            ngram_levels[valid_mask], remaining_levels = np.split(
                remaining_levels, [valid_mask.sum()]
            )
            context_levels = np.roll(levels, 1) * valid_mask
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it removes most false positives.
            levels = np.minimum(ngram_levels, np.minimum(levels, context_levels))
            conditional_probs = count_filter.expected_counts(
                levels
            ) / count_filter.expected_counts(context_levels.clip(min=1))
            probabilities += (
                self.context_weight
                * (context_levels > 0)
                * (conditional_probs - probabilities)
            )
        unigram_scores = ngrams.total(
            np.log10(self._unigram(exact_counts, self.tokens))
        )
        return [
            ngrams.sizes,
            ngrams.total(np.sign(exact_counts)),
            unigram_scores,
            ngrams.total(np.log10(probabilities)),
        ]


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model: a materialized table with one filter per shard, plus corpus totals for smoothing."""

    shards: DataFrame
    n_shards: int
    size_bytes: int
    smoothing: _Smoothing
    settings: NgramSettings

    @property
    def training_tokens(self) -> int:
        return self.smoothing.tokens

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row of ``docs``.

        ``score`` is the model's log10 probability of the text. ``unigram_score`` is the baseline the
        model should beat: the log10 probability under exact unigram counts with a pseudocount of 0.5.
        ``n_known`` is the number of tokens that were seen in training.

        A null or empty text is scored as just the end token. Texts are never truncated. Duplicate rows
        get identical results, null ids pass through, and all other columns are ignored.
        """
        texts_df = docs.select(
            col(id_col).alias("id"), sanitise_text(text_col).alias("text")
        )
        schema = OutputSchema(
            f"id {get_column_type(texts_df, 'id')}, n_tokens long, n_known long, unigram_score double, score double"
        )
        can_broadcast = self.size_bytes <= self.settings.max_broadcast_bytes
        scored_df = (
            self._score_in_place(texts_df, schema)
            if can_broadcast
            else self._score_by_shuffle(texts_df, schema)
        )
        return scored_df.withColumnRenamed("id", id_col)

    def _score_in_place(self, texts_df: DataFrame, schema: OutputSchema) -> DataFrame:
        n_shards = self.n_shards
        order = self.settings.order
        smoothing = self.smoothing
        rows = self.shards.select("shard", *_SHARD_PARTS).toLocalIterator(
            prefetchPartitions=True
        )
        broadcasts = {
            shard: texts_df.sparkSession.sparkContext.broadcast(
                tuple(map(bytes, parts))
            )
            for shard, *parts in rows
        }

        def look_up(keys: np.ndarray) -> Iterator[np.ndarray]:
            shard_ids, _, low, high = _split_by_shard(keys, n_shards)
            shard_data = (
                broadcasts[shard].value if shard in broadcasts else _EMPTY_SHARD
                for shard in shard_ids
            )
            return map(
                np.concatenate,
                zip(*map(_look_up, shard_data, low.to_pylist(), high.to_pylist())),
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    ngrams = _Ngrams(batch["text"][row_slice], order)
                    yield schema.batch(
                        batch["id"][row_slice], *smoothing.scores(ngrams, look_up)
                    )

        return map_batches(texts_df, score_batches, schema)

    def _score_by_shuffle(self, texts_df: DataFrame, schema: OutputSchema) -> DataFrame:
        n_shards = self.n_shards
        order = self.settings.order
        smoothing = self.smoothing
        text_bytes = _text_bytes(texts_df)
        # Score duplicate rows only once, since they would all hash to the same block and cause skew.
        has_unique_ids = texts_df.groupBy("id").count().where("count > 1").isEmpty()
        deduped_df = (
            texts_df.selectExpr("*", "1L AS count")
            if has_unique_ids
            else texts_df.groupBy("id", "text").count()
        )
        block_id = pmod(
            xxhash64("id", "text"), lit(math.ceil(text_bytes / _BLOCK_BYTES))
        )
        blocks_df = with_compressed_text(
            deduped_df.withColumn("block", block_id), "text"
        )
        # Replicate the shards when there is more text to score than they were sized for. "lane" is the replica id.
        n_replicas = max(1, round(_shards_for(text_bytes, self.settings) / n_shards))
        request_schema = OutputSchema("shard int, block long, low binary, high binary")
        response_schema = OutputSchema(
            "shard int, block long, levels binary, word_counts binary"
        )

        def build_requests(block: pa.Table) -> pa.Table:
            keys, _ = np.unique(
                _Ngrams(decompressed_texts(block["text"]), order).all_keys(),
                return_counts=True,
            )
            shard_ids, _, low, high = _split_by_shard(keys, n_shards)
            return request_schema.table(
                shard_ids, pa.repeat(block["block"][0], len(shard_ids)), low, high
            )

        def look_up_counts(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            shard = (
                [shard_table[name][0].as_py() for name in _SHARD_PARTS]
                if shard_table
                else _EMPTY_SHARD
            )
            results = [
                _look_up(shard, *packed_keys)
                for packed_keys in zip(
                    requests["low"].to_pylist(), requests["high"].to_pylist()
                )
            ]
            compressed = ([squeeze(result[i]) for result in results] for i in (0, 1))
            return response_schema.table(
                requests["shard"].to_numpy(), requests["block"].to_numpy(), *compressed
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            results = decompress_array(responses["levels"], np.uint8), decompress_array(
                responses["word_counts"], np.int64
            )
            scores = smoothing.scores(
                _Ngrams(decompressed_texts(block["text"]), order), lambda keys: results
            )
            return schema.table(block["id"].combine_chunks(), *scores).append_column(
                "count", block["count"]
            )

        requests_df = blocks_df.groupBy("block").applyInArrow(
            build_requests, request_schema.spark
        )
        request_groups = requests_df.withColumn(
            "lane", col("block") % n_replicas
        ).groupBy("shard", "lane")
        replica_groups = self.shards.withColumn(
            "lane", expr(f"explode(sequence(0L, {n_replicas - 1}L))")
        ).groupBy("shard", "lane")
        responses_df = request_groups.cogroup(replica_groups).applyInArrow(
            look_up_counts, response_schema.spark
        )
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        scored_df = cogrouped.applyInArrow(
            score_block, f"{schema.spark.toDDL()}, count long"
        )
        return _repeat_rows(scored_df, "count")


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, exploding in two steps to avoid building large arrays."""
    chunks_df = df.withColumn(
        "_from", expr(f"explode(sequence(1L, `{count_col}`, 65536L))")
    )
    repeated_df = chunks_df.withColumn(
        "_from", expr(f"explode(sequence(_from, least(_from + 65535, `{count_col}`)))")
    )
    return repeated_df.drop("_from", count_col)


def _text_bytes(texts_df: DataFrame) -> int:
    return texts_df.select(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 1


def _shards_for(text_bytes: int, settings: NgramSettings) -> int:
    return math.ceil(text_bytes * settings.order / settings.shard_bytes)


def _sum_by_key(
    keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(
        np.concatenate(counts)[order], group_starts, dtype=np.int64
    )


def fit_ngram_model(
    docs: DataFrame,
    settings: NgramSettings = NgramSettings(),
    *,
    text_col: str = "text",
) -> NgramModel:
    """Count the n-grams of all texts and store the counts in sharded Bloom filters.

    Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended. Tokens are
    identified by 63-bit hashes. Null texts are treated as empty, and duplicate rows are each counted.
    An empty input produces a model with an empty vocabulary.
    """
    texts_df = docs.select(sanitise_text(text_col).alias("text"))
    n_shards = _shards_for(_text_bytes(texts_df), settings)
    counts_schema = OutputSchema("shard int, low binary, high binary, counts binary")
    stats_columns = {
        "bytes": "long",
        "tokens": "long",
        "quantised_tokens": "double",
        "distinct_tokens": "long",
    }
    columns = {"shard": "int", **dict.fromkeys(_SHARD_PARTS, "binary"), **stats_columns}
    shard_schema = OutputSchema(", ".join(map(" ".join, columns.items())))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], _BLOCK_BYTES):
                keys, counts = np.unique(
                    _Ngrams(batch["text"][row_slice], settings.order).all_keys(),
                    return_counts=True,
                )
                shard_ids, offsets, low, high = _split_by_shard(keys, n_shards)
                counts_by_shard = np.split(counts.astype(np.int32), offsets[1:-1])
                yield counts_schema.batch(
                    shard_ids, low, high, list(map(squeeze, counts_by_shard))
                )

    def build_shard_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            if sum(map(len, keys[1:])) > _MERGE_BATCH_SIZE:
                keys, counts = ([merged] for merged in _sum_by_key(keys, counts))
            keys.append(
                _keys_within_shard(
                    *(b"".join(batch[name].to_pylist()) for name in ("low", "high"))
                )
            )
            counts.append(decompress_array(batch["counts"], np.int32))
        keys, counts = _sum_by_key(keys, counts)
        parts = _build_shard(keys, counts, settings.bits_per_entry)
        word_counts = counts[_is_unigram(keys)]
        quantised = count_filter.expected_counts(count_filter.quantise(word_counts))
        row = (
            key[0].as_py(),
            *parts,
            sum(map(len, parts)),
            word_counts.sum(),
            quantised.sum(),
            len(word_counts),
        )
        yield shard_schema.batch(*zip(row))

    shards_df = materialize(
        map_batches(texts_df, count_ngrams, counts_schema)
        .groupBy("shard")
        .applyInArrow(build_shard_row, shard_schema.spark)
    )
    size_bytes, *token_totals = shards_df.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in stats_columns)
    ).first()
    return NgramModel(
        shards_df,
        n_shards,
        size_bytes,
        _Smoothing(*token_totals, settings.context_weight),
        settings,
    )
