import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from loanreach.llm.hnsw import HnswGraph
from loanreach.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    recall,
    search_index,
)
from loanreach.sources.scratch import literal_table, materialize
from tests.support import assert_same_rows


def make_embeddings_df(spark, rows):
    return literal_table(
        spark, rows, "vec_id long, embedding array<float>"
    ).withColumns({name: lit("extra") for name in ("shard", "vector", "score", "rank")})


def test_recall_against_brute_force_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 24)) * rng.uniform(0.5, 2, (2400, 1))
    vectors[::3] = vectors[0]
    vectors[1::12] = vectors[1] + rng.normal(0, 1e-3, (200, 24))
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = materialize(build_index(embeddings, shard_rows=1200))
    queries = embeddings.where("vec_id % 20 = 0")

    expected = []
    for query_id in range(0, 2400, 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank + 1, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:20])
        ]
    exact = materialize(find_exact_neighbours(index, queries))
    approximate = materialize(search_index(index, queries, block_queries=50))
    assert_same_rows(exact, expected)
    assert approximate.count() == len(expected) and recall(approximate, exact) >= 0.95
    assert index.select(explode("vec_ids")).distinct().count() == 2400


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [np.nan, 1.0]),
        (11, [-np.inf, 1.0]),
    ]
    embeddings = make_embeddings_df(
        spark, [*rows, (5, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    )
    actual = search_index(
        materialize(build_index(embeddings, shard_rows=2)),
        embeddings.where("vec_id NOT IN (3, 4)"),
    )
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -2.0),
        (2, 3, 4, -2.0),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("n_nodes", [1, 2, 9, 300])
def test_graph_round_trips_through_flat_representation(n_nodes):
    graph = HnswGraph.build(
        np.random.default_rng(1).normal(size=(n_nodes, 8)), degree=4, beam=16
    )
    restored = HnswGraph.of_flat(graph.vectors, graph.flat_neighbours())
    assert [layer.tolist() for layer in restored.layers] == [
        layer.tolist() for layer in graph.layers
    ]
    assert len(graph.layers) == {1: 1, 2: 1, 9: 2, 300: 4}[n_nodes]
    assert all(layer.max() < len(layer) for layer in graph.layers)
