"""Approximate maximum inner product search (MIPS) using a forest of random-projection trees.

Adding one coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance.
A routing tree, fitted on a sample, partitions the vectors into shards of bounded size, so each vector
is stored once. Each shard then builds its own forest inside a task.

A query first searches its home shard. The neighbours found there bound the distance to any better
match, so the query only probes the other shards within that distance. The number of candidates is not
capped: a search stops when the next leaf's cost exceeds a threshold calibrated on exact neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    hypot,
    lit,
    row_number,
    when,
)

from wardlight.llm.batches import OutputSchema
from wardlight.llm.forest import (
    Forest,
    LeafSearcher,
    random_directions,
    split_at_medians,
)
from wardlight.llm.tokens import mix64
from wardlight.operators.dedup import first_per_key
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.sampling import exact_samples
from wardlight.sources.scratch import materialize

_SAMPLE_PER_SHARD = 64
_CALIBRATION_QUERIES = 96
_ROUNDING_TOLERANCE = 1e-12
_FLOAT32_EPSILON = 2.0**-23


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for the random-projection forest index.

    Args:
        trees: Number of trees per shard.
        leaf_size: Maximum number of vectors per leaf. Identical vectors can exceed this limit.
        recall: Target recall within each shard, used to calibrate the search.
        shard_size: Approximate maximum number of vectors, and of queries, held by one task.
        max_sample: Maximum number of vectors sampled to fit the routing tree. All vectors are still indexed.
    """

    trees: int = 24
    leaf_size: int = 128
    recall: float = 0.95
    shard_size: int = 16_384
    max_sample: int = 1 << 20
    seed: int = 42


def _norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), hypot)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return rows with a non-null id and a finite, non-zero norm, deduplicated by id."""
    element_type = (
        "float" if df.select(vector_col).dtypes[0][1] == "array<float>" else "double"
    )
    vectors_df = df.select(
        col(id_col).cast("long"), col(vector_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    vectors_df = vectors_df.withColumn("norm", _norm("vector")).where(
        "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    ids_df = df.select(col(id_col).alias("id")).dropna()
    return (
        vectors_df
        if ids_df.groupBy("id").count().where("count > 1").isEmpty()
        else first_per_key(vectors_df, ["id"], ["vector"])
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps queries, and vectors with a norm of at most ``radius``, to points on a unit sphere."""

    dimension: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert the vectors to a zero-padded matrix with one row per vector."""
        padded = np.zeros((len(vectors), self.dimension))
        value_mask = (
            np.arange(self.dimension)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        padded[value_mask] = pc.list_flatten(vectors).to_numpy()
        return padded

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt((1 - np.einsum("ij,ij->i", scaled, scaled)).clip(min=0))]
        )

    def query_points(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])

    def spread(self, score: float, norm: float) -> float:
        """Return the mean squared distance along a random direction between a query and a vector with ``score``."""
        return (max(0.0, 2 - 2 * score / norm / self.radius) + _ROUNDING_TOLERANCE) / (
            self.dimension + 1
        )


def _top_k(
    scores: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores and their row indices, breaking ties by lowest index."""
    if len(scores) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        scores, rows = scores[top_mask], rows[top_mask]
    order = np.lexsort((rows, -scores))[:k]
    return scores[order], rows[order]


class _Shard:
    """In-memory forest index over one shard's vectors, sorted by id."""

    def __init__(
        self,
        vectors: pa.Table,
        sphere: _SphereTransform,
        k: int,
        settings: ForestSettings,
    ):
        vectors = vectors.sort_by("id")
        self._ids = vectors["id"].to_numpy()
        self._vectors = sphere.matrix(vectors["vector"])
        self._sphere = sphere
        self._k = k
        self._trees = settings.trees
        points = sphere.points(self._vectors)
        self._rough = points[:, :-1].astype(np.float32)
        depth = max(0, math.ceil(math.log2(len(points) / settings.leaf_size)))
        directions = random_directions(
            settings.trees, depth, points.shape[1], settings.seed + 1
        )
        thresholds, leaves = map(
            np.array,
            zip(
                *(split_at_medians(points @ projection.T) for projection in directions)
            ),
        )
        forest = Forest(directions, thresholds)
        self._queue = LeafSearcher(forest)
        self._rows = [
            np.split(
                np.argsort(leaf_ids),
                np.cumsum(np.bincount(leaf_ids, minlength=forest.n_leaves))[:-1],
            )
            for leaf_ids in leaves
        ]
        self._slack = self._calibrate(
            forest, leaves, vectors["norm"].to_numpy(), settings.recall
        )

    def _calibrate(
        self, forest: Forest, leaves: np.ndarray, norms: np.ndarray, recall: float
    ) -> float:
        """Return the leaf cost threshold, in units of ``spread``, that achieves ``recall`` on a sample of the shard."""
        rows = np.arange(len(self._ids))
        sample_rows = rows[:: math.ceil(len(rows) / _CALIBRATION_QUERIES)]
        costs = []
        for row, point in zip(
            sample_rows,
            self._sphere.query_points(self._vectors[sample_rows], norms[sample_rows]),
        ):
            scores, nearest = _top_k(
                self._vectors @ self._vectors[row], rows, self._k + 1
            )
            min_costs = forest.costs(point, leaves[:, nearest[nearest != row]]).min(
                axis=0
            )
            costs += list(min_costs / self._sphere.spread(scores[-1], norms[row]))
        return (
            float(np.quantile(costs or [0.0], recall, method="higher"))
            + _ROUNDING_TOLERANCE
        )

    def _contenders(
        self, rows: np.ndarray, point: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return rows whose inner product with a unit vector may reach ``min_score``, given worst-case float32 error."""
        max_error = (self._sphere.dimension + 4) * _FLOAT32_EPSILON
        return rows[
            self._rough.take(rows, axis=0) @ point
            >= min_score / self._sphere.radius - max_error
        ]

    def _search(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        norm: float,
        min_score: float,
    ) -> tuple:
        """Probe leaves in cost order and score their vectors exactly, until the next leaf exceeds the cost threshold."""
        leaves = self._queue.cheapest_first(
            point, self._slack * self._sphere.spread(min_score, norm)
        )
        unseen_mask = self._ids != query_id
        point_f32 = point[:-1].astype(np.float32)
        scores, rows = np.zeros(0), np.zeros(0, np.int64)
        while True:
            score_threshold = (
                max(min_score, scores[-1]) if len(rows) == self._k else min_score
            )
            max_cost = float(self._slack * self._sphere.spread(score_threshold, norm))
            candidate_mask = np.zeros(len(unseen_mask), bool)
            leaf_batch = list(
                takewhile(
                    lambda leaf, max_cost=max_cost: leaf[0] <= max_cost,
                    islice(leaves, self._trees),
                )
            )
            for _, tree, leaf in leaf_batch:
                candidate_mask[self._rows[tree][leaf]] = True
            candidates = np.flatnonzero(candidate_mask & unseen_mask)
            unseen_mask[candidates] = False
            if len(
                candidates := self._contenders(
                    candidates, point_f32, score_threshold / norm
                )
            ):
                # Unlike a BLAS product, einsum gives identical vectors the same score regardless of row position.
                exact_scores = np.einsum(
                    "ij,j->i", self._vectors.take(candidates, axis=0), vector
                )
                scores, rows = _top_k(
                    np.append(scores, exact_scores),
                    np.append(rows, candidates),
                    self._k,
                )
            if len(leaf_batch) < self._trees:
                result_mask = scores >= min_score
                return (
                    np.full(result_mask.sum(), query_id),
                    self._ids[rows[result_mask]],
                    scores[result_mask],
                )

    def search(self, queries: pa.Table) -> Iterator[np.ndarray]:
        """Return query ids, vector ids and scores for each query's top matches that score at least its ``floor``."""
        vectors = self._sphere.matrix(queries["vector"])
        norms = queries["norm"].to_numpy()
        points = self._sphere.query_points(vectors, norms)
        results = map(
            self._search,
            queries["id"].to_numpy(),
            vectors,
            points,
            norms,
            queries["floor"].to_numpy(),
        )
        return map(np.concatenate, zip(*results))


@dataclass(frozen=True)
class _ShardRouter:
    """Routing tree that assigns vectors to shards. Leaf ``i`` maps to shards ``range(bounds[i], bounds[i + 1])``.

    A leaf has multiple shards when its vectors are too similar, or the sample too small, to split it further.
    """

    sphere: _SphereTransform
    tree: Forest
    bounds: np.ndarray

    def _home(self, ids: pa.Array, points: np.ndarray) -> np.ndarray:
        [leaves] = self.tree.leaves(points)
        id_hashes = (mix64(ids.to_numpy().view(np.uint64)) >> 1).view(np.int64)
        return self.bounds[leaves] + id_hashes % np.diff(self.bounds)[leaves]

    def shard_of_vector(self) -> Column:
        @arrow_udf("long")
        def assign_shard(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            return pa.array(
                self._home(ids, self.sphere.points(self.sphere.matrix(vectors)))
            )

        return assign_shard("id", "vector")

    def shard_of_query(self) -> Column:
        @arrow_udf("long")
        def assign_shard(ids: pa.Array, vectors: pa.Array, norms: pa.Array) -> pa.Array:
            return pa.array(
                self._home(
                    ids,
                    self.sphere.query_points(
                        self.sphere.matrix(vectors), norms.to_numpy()
                    ),
                )
            )

        return assign_shard("id", "vector", "norm")

    def shards_in_reach(self) -> Column:
        """Return the shards that may contain a vector scoring above a query's ``floor``.

        The path cost to such a vector is at most the sum of its squared distances along the routing tree's
        directions. In units of ``spread`` that sum is approximately chi-squared, so the cost threshold is
        set three standard deviations above its mean.
        """
        depth = self.tree.directions.shape[1]
        cost_factor = depth + 3 * math.sqrt(2 * depth) + _ROUNDING_TOLERANCE

        def find_shards_for_query(
            searcher: LeafSearcher, point: np.ndarray, max_cost: float
        ) -> list[int]:
            leaves = searcher.cheapest_first(point, max_cost)
            return [
                shard
                for _, _, leaf in leaves
                for shard in range(*self.bounds[leaf : leaf + 2])
            ]

        @arrow_udf("array<long>")
        def find_candidate_shards(
            vectors: pa.Array, norms: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            points = self.sphere.query_points(
                self.sphere.matrix(vectors), norms.to_numpy()
            )
            searcher = LeafSearcher(self.tree)
            spreads = map(self.sphere.spread, min_scores.to_numpy(), norms.to_numpy())
            shard_ids = [
                find_shards_for_query(searcher, point, cost_factor * spread)
                for point, spread in zip(points, spreads)
            ]
            return pa.array(shard_ids, pa.list_(pa.int64()))

        return find_candidate_shards("vector", "norm", "floor")


def _fit_shard_router(
    vectors_df: DataFrame,
    n_rows: int,
    sphere: _SphereTransform,
    settings: ForestSettings,
) -> _ShardRouter:
    leaves = min(n_rows / settings.shard_size, settings.max_sample / _SAMPLE_PER_SHARD)
    depth = max(0, math.ceil(math.log2(leaves)))
    directions = random_directions(1, depth, sphere.dimension + 1, settings.seed)
    schema = OutputSchema(
        "id long" + "".join(f", level_{level} double" for level in range(depth))
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield schema.batch(
                batch["id"],
                *(directions[0] @ sphere.points(sphere.matrix(batch["vector"])).T),
            )

    sample_size = min(
        settings.max_sample, max(settings.shard_size // 4, _SAMPLE_PER_SHARD * 2**depth)
    )
    sample = (
        exact_samples(vectors_df, "id", [sample_size], settings.seed)
        .mapInArrow(project, schema.spark)
        .toArrow()
    )
    thresholds, leaves = split_at_medians(
        np.column_stack([column.to_numpy() for column in sample.columns])[:, 1:]
    )
    estimated_leaf_sizes = np.bincount(leaves, minlength=2**depth) * (
        n_rows / len(sample)
    )
    shards_per_leaf = (
        np.ceil(estimated_leaf_sizes / settings.shard_size).astype(np.int64).clip(min=1)
    )
    return _ShardRouter(
        sphere,
        Forest(directions, thresholds[None]),
        np.append(0, np.cumsum(shards_per_leaf)),
    )


def _search(
    vectors_df: DataFrame,
    probes_df: DataFrame,
    sphere: _SphereTransform,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Search each (query, shard) pair. To handle skew, replicate hot shards and salt their queries across replicas."""
    schema = OutputSchema("query_id long, id long, score double")

    def search_shard(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries or not vectors:
            return schema.arrow.empty_table()
        return schema.table(*_Shard(vectors, sphere, k, settings).search(queries))

    n_replicas = ceil(count("*") / settings.shard_size).alias("copies")
    replica_counts_df = broadcast_if_small(
        materialize(probes_df.groupBy("shard").agg(n_replicas))
    )
    salted_df = probes_df.join(replica_counts_df, "shard").selectExpr(
        *probes_df.columns, "pmod(xxhash64(id), copies) AS copy"
    )
    replicated_df = vectors_df.join(replica_counts_df, "shard").selectExpr(
        *vectors_df.columns, "explode(sequence(0L, copies - 1)) AS copy"
    )
    # Shards are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    n_partitions = int(vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_groups, vector_groups = (
        df.repartition(n_partitions, "shard", "copy").groupBy("shard", "copy")
        for df in (salted_df, replicated_df)
    )
    return query_groups.cogroup(vector_groups).applyInArrow(search_shard, schema.spark)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, or all vectors if there are fewer.

    The output has ``query_id``, a 1-based ``rank``, the vector's integer id, and the exact double-precision
    inner product as ``score``. Ties are broken by smallest id, and a query never matches its own id.

    Rows are dropped if their id or vector is null, or the vector is empty, zero, or has a null or
    non-finite component. Duplicate ids keep the vector that sorts first. Short vectors are zero-padded,
    other columns are ignored, and the result is empty if either input is empty.
    """
    # Among identical vectors only the lowest ids can be returned. Keep k, plus one in case the query's id is among them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    index_df = (
        _select_valid_vectors(vectors, id_col, vector_col)
        .withColumn("place", duplicate_rank)
        .where(f"place <= {k + 1}")
    )
    index_df = materialize(index_df.drop("place"))
    valid_queries_df = materialize(_select_valid_vectors(queries, id_col, vector_col))
    n_rows, dimension, radius = index_df.selectExpr(
        "count(*)", "max(size(vector))", "max(norm)"
    ).first()
    query_dimension = valid_queries_df.selectExpr("max(size(vector))").first()[0]
    matches_df = index_df.selectExpr("id AS query_id", "id", "norm AS score").limit(0)
    if n_rows and query_dimension:
        sphere = _SphereTransform(max(dimension, query_dimension), radius)
        router = _fit_shard_router(index_df, n_rows, sphere, settings)
        sharded_df = index_df.withColumn(
            "shard", explode(array(router.shard_of_vector()))
        )
        home_probes_df = materialize(
            valid_queries_df.withColumn("shard", router.shard_of_query())
        )
        home_matches_df = materialize(
            _search(
                sharded_df,
                home_probes_df.withColumn("floor", lit(-math.inf)),
                sphere,
                k,
                settings,
            )
        )

        kth_best = when(count("*") == k, F.min("score")).alias("floor")
        min_scores_df = home_matches_df.groupBy(col("query_id").alias("id")).agg(
            kth_best
        )
        bounded_queries_df = (
            home_probes_df.withColumnRenamed("shard", "home")
            .join(min_scores_df, "id", "left")
            .fillna({"floor": -math.inf})
        )
        extra_probes_df = (
            bounded_queries_df.withColumn("shard", explode(router.shards_in_reach()))
            .where("shard <> home")
            .drop("home")
        )
        matches_df = home_matches_df.union(
            _search(sharded_df, extra_probes_df, sphere, k, settings)
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = matches_df.withColumn("rank", rank).where(f"rank <= {k}")
    return ranked_df.select("query_id", "rank", col("id").alias(id_col), "score")
