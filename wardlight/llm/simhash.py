"""Near-duplicate document detection using SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any number
of exact duplicates counts as one point. A vantage-point tree partitions the distinct fingerprints
into overlapping shards, and an exact pair search runs independently on each shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from wardlight.llm.batches import OutputSchema, annotate
from wardlight.llm.components import find_connected_components, contract
from wardlight.llm.vantage import ShardTree, find_close_pairs
from wardlight.operators.dedup import first_per_key
from wardlight.operators.joins import broadcast_if_small, join_dimension, join_null_safe
from wardlight.operators.sampling import exact_samples
from wardlight.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 500_000
_MIN_SAMPLE_PER_SHARD = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and sharding.

    Args:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        seed: XXH64 hash seed.
        shard_size: Target number of fingerprints per task. Does not affect the result.
        sample_size: Maximum number of fingerprints sampled to build the shard tree. Does not affect the
            result. Increase it for corpora over a billion documents, or shards will exceed ``shard_size``.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_size: int = 65_536
    sample_size: int = 100_000


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def with_fingerprints(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle. Null and blank texts get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, settings.shingle_words, settings.seed)
                for text in texts.cast("binary").to_pylist()
            ]
        ]

    return annotate(docs, text_col, fingerprint_batch, "fingerprint long")


def _search(
    points: DataFrame,
    settings: SimHashSettings,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Find matching pairs per shard and apply ``reduce_pairs``. Expects materialized, distinct fingerprints."""
    sample = (
        exact_samples(points, "fingerprint", [settings.sample_size])
        .select("fingerprint")
        .toArrow()
    )
    sample_points = np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)
    leaf_size = max(
        _MIN_SAMPLE_PER_SHARD,
        settings.shard_size * len(sample_points) / max(1, points.count()),
    )
    tree = ShardTree.fit(sample_points, leaf_size, settings.max_distance)
    shard_schema = OutputSchema("shard int, fingerprint long")
    pair_schema = OutputSchema("first long, second long")

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, members = zip(
                *tree.route(batch["fingerprint"].to_numpy().view(np.uint64))
            )
            yield shard_schema.batch(
                np.repeat(shard_ids, list(map(len, members))),
                np.concatenate(members).view(np.int64),
            )

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        pair_batches = [np.zeros((0, 2), np.int64)]
        n_pending = 0
        for pairs in find_close_pairs(
            np.sort(shard["fingerprint"].to_numpy()).view(np.uint64),
            settings.max_distance,
        ):
            pair_batches.append(pairs.view(np.int64))
            if (n_pending := n_pending + len(pairs)) > max(
                _PAIR_BATCH_SIZE, len(pair_batches[0])
            ):
                pair_batches = [reduce_pairs(np.concatenate(pair_batches))]
                n_pending = 0
        return pair_schema.table(*reduce_pairs(np.concatenate(pair_batches)).T)

    shards = points.select("fingerprint").mapInArrow(assign_shards, shard_schema.spark)
    # Shards are small but CPU-intensive, so adaptive query execution must not coalesce their partitions.
    n_partitions = min(
        2 * len(tree.insides),
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        shards.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_pairs, pair_schema.spark)
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all distinct pairs of ``fingerprint`` values within ``max_distance``, with ``first < second``."""
    points = materialize(fingerprints.select("fingerprint").dropna().distinct())
    return _search(points, settings, lambda pairs: np.unique(pairs, axis=0)).distinct()


def _with_connected_components(
    members: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Add each component's smallest member as ``leader``. Expects materialized ``(member, fingerprint)`` rows."""
    points = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("rows")
        )
    )
    roots = find_connected_components(_search(points, settings, contract)).toDF(
        "fingerprint", "root"
    )
    point_roots = join_dimension(points, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = point_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("rows")
    )
    representatives = materialize(components.where("rows > 1").drop("rows"))
    member_roots = join_dimension(members, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return join_dimension(member_roots, representatives, "root").withColumn(
        "leader", coalesce("leader", "member")
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts get fingerprint 0 and are matched like any other. Texts are never truncated
    before hashing. Duplicate rows are preserved, ``component_id`` is null only if every id in the
    component is null, and all other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("member"), col(text_col).alias("text"))
    members = materialize(with_fingerprints(texts, settings).drop("text"))
    components = _with_connected_components(members, settings).select(
        "member", "fingerprint", "leader"
    )
    return components.toDF(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, in each group from :func:`near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by a hash of the row's values, so the result is
    deterministic. Null and blank texts fall into one group, from which one row is kept.
    """
    member = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("hash"),
    )
    texts = docs.select(member.alias("member"), col(text_col).alias("text"))
    components = _with_connected_components(
        materialize(with_fingerprints(texts, settings).drop("text")), settings
    )
    key_counts = components.groupBy(
        "member", expr("member = leader").alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.where("NOT leads OR count > 1").drop("count")
    )

    rows = docs.select(member.alias("member"), struct("*").alias("row"))
    deduplicated = join_null_safe(
        rows,
        broadcast_if_small(duplicate_keys.select("member")),
        ["member"],
        "left_anti",
    )
    tied_keys = duplicate_keys.where("leads").select("member")
    if not tied_keys.isEmpty():
        tied_rows = join_null_safe(
            rows, broadcast_if_small(tied_keys), ["member"], "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(tied_rows, ["member"], [xxhash64(to_json("row"))])
        )
    return deduplicated.select("row.*")
