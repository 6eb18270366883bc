"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of a non-null ``key``, using the same threshold as :meth:`Salting.measure`.

    A filter on these values can be pushed down to the scan, unlike one on their hashes.
    """
    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SLICES_PER_PARTITION
    )
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    top_counts = dict(counts.orderBy(desc("count")).head(num_buckets + 1))
    rows_per_bucket = max(10.0, top_counts.pop(None, 0) / num_buckets)
    return [value for value, n in top_counts.items() if n > rows_per_bucket]


@dataclass(frozen=True)
class Salting:
    """Salting strategy. ``slices`` is the number of salt buckets per key: one by default, more for hot keys.

    :meth:`scatter` distributes rows across their key's buckets, and :meth:`replicate` copies the
    matching side to every bucket. Bucket counts only affect load balancing, never the results,
    so it is safe to estimate them from a sample.
    """

    slices: Column

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> Salting:
        """Detect hot values of ``key``, including null, and allocate salt buckets in proportion to row count.

        A hot key has more than one bucket's share of the rows, so there are fewer hot keys than buckets.
        """
        num_buckets = (
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * _SLICES_PER_PARTITION
        )
        sampled = df.select(xxhash64(key).alias("hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        top_counts = dict(
            sampled.rollup("hash").count().orderBy(desc("count")).head(num_buckets + 1)
        )
        rows_per_bucket = max(10.0, top_counts.pop(None, 0) / num_buckets)
        buckets = {
            value: math.ceil(n / rows_per_bucket)
            for value, n in top_counts.items()
            if n > rows_per_bucket
        }
        if not buckets:
            return cls(lit(1))
        # The IN check is a hash lookup, so non-skewed keys skip the linear array search.
        key_hash = f"xxhash64(`{key}`)"
        hashes = ", ".join(f"{value}L" for value in buckets)
        count = f"array({', '.join(map(str, buckets.values()))})[int(array_position(array({hashes}), {key_hash})) - 1]"
        return cls(expr(f"if({key_hash} IN ({hashes}), {count}, 1)"))

    @property
    def is_hot(self) -> Column:
        return self.slices > 1

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its values, so that task retries are deterministic."""
        return df.withColumn(
            SALT, when(self.is_hot, pmod(F.hash(*df.columns), self.slices)).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return df.withColumn(SALT, explode(sequence(lit(0), self.slices - 1)))
