"""Test SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    read_fixture_texts,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    write_tables,
)
from wardlight.llm import queries, simhash
from wardlight.llm.components import find_connected_components, contract
from wardlight.llm.vantage import ShardTree, find_close_pairs


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    left_indices, right_indices = np.nonzero(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    return list(zip(left_indices.tolist(), right_indices.tolist()))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints():
    """Generate random fingerprints, near-duplicates a few bits away, and a dense cluster that varies in only ten bits."""
    rng = np.random.default_rng(5)
    fingerprints = rng.integers(2**64, size=1000, dtype=np.uint64)
    for _ in range(3):
        flip_masks = np.uint64(1) << rng.integers(64, size=700, dtype=np.uint64)
        fingerprints = np.append(
            fingerprints, rng.choice(fingerprints, 700) ^ flip_masks
        )
    return np.unique(
        np.append(fingerprints, fingerprints[0] ^ np.arange(1024, dtype=np.uint64))
    )


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_sharded_tree_search_finds_all_close_pairs(reach):
    fingerprints = make_clustered_fingerprints()
    shards = list(ShardTree.fit(fingerprints[::10], 120, reach).route(fingerprints))
    assert len(shards) > 2
    actual = {
        tuple(pair)
        for _, members in shards
        for batch in find_close_pairs(members, reach)
        for pair in batch
    }
    assert actual == {
        (fingerprints[i], fingerprints[j])
        for i, j in brute_force_close_pairs(fingerprints, reach)
    }


def test_finds_similar_fingerprints_across_shards(spark):
    fingerprints = make_clustered_fingerprints()
    signed = fingerprints.view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed * 2], "fingerprint long")
    actual = simhash.find_similar_fingerprints(
        df, simhash.SimHashSettings(shard_size=500, sample_size=400)
    ).collect()
    assert sorted(actual) == sorted(
        tuple(sorted((signed[i], signed[j])))
        for i, j in brute_force_close_pairs(fingerprints, 2)
    )


def test_connected_components_of_paths_stars_and_cycles(spark, as_if_large):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in expected.items() if node != root}
    assert dict(contract(np.array(edges)).tolist()) == expected
    assert (
        dict(
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )


def test_simhash_groups_match_brute_force(spark, tmp_path):
    texts = [
        *read_fixture_texts().values(),
        *(text for _, text in make_edge_case_rows()),
        "a b",
        "A  b",
        "a b c d",
    ]
    texts += [generate_text(0, n_words) for n_words in range(2000, 2400, 10)]
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    expected = reference_connected_components(
        range(len(texts)), brute_force_close_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in expected.items()
    )
    actual = collect_by_id(
        queries.simhash_groups(
            spark, write_tables(tmp_path, documents=enumerate(texts))
        )
    )
    assert actual == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
        }
        for doc_id, root in expected.items()
    }


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2)
    rows = [
        *make_edge_case_rows(),
        (21, long_text + " more"),
        (20, long_text),
        (None, long_text),
        (22, long_text),
        (22, other_text),
    ]
    rows += [(None, "b"), (None, "b")]
    docs_df = with_conflicting_columns(create_df(spark, "documents", rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        rows[0],
        *rows[3:8],
        rows[9],
        (20, long_text),
        (22, other_text),
        (None, "b"),
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(expected)


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, "documents", [(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    )
    actual = Counter(
        (row.doc_id, row.component_id)
        for row in simhash.near_duplicate_groups(docs_df).collect()
    )
    assert actual == {(None, 2): 1, (2, 2): 2, (None, None): 1}
    assert simhash.near_duplicate_groups(documents(spark)).collect() == []
