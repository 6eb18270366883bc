"""Tests for approximate nearest-neighbour search, checked against brute-force search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    create_df,
    get_fixture_dir,
    read_fixture_rows,
    collect_rows,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.forest import (
    Forest,
    LeafSearcher,
    random_directions,
    split_at_medians,
)
from wardlight.llm.neighbours import ForestSettings, nearest_neighbours

MULTI_SHARD_SETTINGS = ForestSettings(trees=8, leaf_size=16, shard_size=500)


def recall(result_df, vectors, k=20):
    """Return the mean recall@k, asserting that the returned neighbours have the correct scores and order."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(collect_rows(result_df), key=lambda row: row["rank"]):
        neighbours_by_query[row["query_id"]].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    recalls = []
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            set(ids) - {query_id}
        ) == k
        assert [row["score"] for row in rows] == pytest.approx(
            scores[ids], rel=1e-12, abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        scores[query_id] = -np.inf
        recalls.append(len(set(np.argsort(-scores, kind="stable")[:k]) & set(ids)) / k)
    return np.mean(recalls)


def test_leaf_search_visits_each_leaf_once_in_cost_order():
    points = np.random.default_rng(0).normal(size=(200, 3))
    directions = random_directions(3, 5, 3, seed=1)
    thresholds, leaves = map(
        np.array,
        zip(
            *(
                split_at_medians(points @ tree_directions.T)
                for tree_directions in directions
            )
        ),
    )
    forest = Forest(directions, thresholds)
    assert set(np.bincount(leaves[0])) <= {6, 7}

    query = np.array([0.3, -0.2, 0.9])
    visited = list(LeafSearcher(forest).cheapest_first(query))
    costs = forest.costs(query, np.tile(np.arange(32), (3, 1)))
    assert sorted((tree, leaf) for _, tree, leaf in visited) == [
        (tree, leaf) for tree in range(3) for leaf in range(32)
    ]
    assert [cost for cost, _, _ in visited] == pytest.approx(np.sort(costs.ravel()))
    assert [leaf for _, _, leaf in visited[:3]] == list(
        forest.leaves(query[None])[:, 0]
    )
    assert (
        list(LeafSearcher(forest).cheapest_first(query, visited[39][0])) == visited[:40]
    )


def test_recall_on_fixture_embeddings(spark):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_fixture_rows("embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert (
        recall(queries.embedding_neighbours(spark, get_fixture_dir()), vectors) >= 0.9
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "clusters with a third equal", "wild lengths"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24))
    if shape == "wild lengths":
        vectors *= rng.lognormal(sigma=1.5, size=(3000, 1))
    elif shape != "uniform":
        vectors += 4 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = create_df(spark, "embeddings", enumerate(vectors.tolist()))
    assert (
        recall(
            nearest_neighbours(
                embeddings,
                embeddings.where("vec_id % 20 = 0"),
                20,
                MULTI_SHARD_SETTINGS,
            ),
            vectors,
        )
        >= 0.9
    )


def test_ranks_scores_in_double_precision(spark):
    rows = [(vec_id, [1 + vec_id * 1e-12, 0.3]) for vec_id in range(300)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0"), 3, ForestSettings(shard_size=64)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [299, 298, 297]


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 1.0]),
        (4, [9.0, 9.0]),
    ]
    embeddings = with_conflicting_columns(
        create_df(
            spark,
            "embeddings",
            [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    result_df = nearest_neighbours(
        embeddings,
        embeddings.where("vec_id NOT IN (2, 3)"),
        5,
        ForestSettings(shard_size=1),
    )
    expected = [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (4, 1, 1, -1),
        (4, 2, 2, -2),
        (4, 3, 3, -2),
    ]
    assert sorted(result_df.collect()) == expected


def test_empty_input_returns_no_neighbours(spark):
    result_df = nearest_neighbours(
        create_df(spark, "embeddings"), create_df(spark, "embeddings", [(1, [1.0])])
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []
