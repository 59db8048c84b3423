"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Rows are hash-partitioned by id into shards of bounded size, so a very frequent vector does not cause skew. Every
query block is searched against every shard, and each task emits only the top k results per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loanreach.llm.arrays import (
    RaggedArray,
    lists_to_matrix,
    mix64,
    sizes_to_offsets,
    mark_run_starts,
)
from loanreach.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize

SHARD_ROWS = 8_192
BLOCK_QUERIES = 16_384

DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector, dimension)`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    valid_rows = embeddings.where(col("vec_id").isNotNull() & is_valid)
    return valid_rows.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _count_partitions(
    vectors: DataFrame, rows_per_partition: int, count_col: str
) -> DataFrame:
    return vectors.groupBy("dimension").agg(
        ceil(count("*") / rows_per_partition).alias(count_col)
    )


def _partition_id(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows as ``(dimension, shard, node, vec_ids, vector, neighbours)``.

    A node is a distinct vector within a shard, with all ids that share it, and ``neighbours`` is a flat array of
    its edges across all layers. Rows with a null id, and vectors that are null, empty, zero or contain a null or
    non-finite component, are dropped. Each dimension has its own shards, in which a duplicate id keeps its
    lexicographically greatest vector. Empty input gives an empty index. Materialize the index before searching it.
    """
    if not 2 <= degree <= beam_width:
        raise ValueError("The degree must lie between 2 and the beam")

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        unique_vectors, vector_indices = np.unique(
            lists_to_matrix(shard["vector"], key[0].as_py()),
            axis=0,
            return_inverse=True,
        )
        rows = np.lexsort([-vector_indices, ids])
        rows = rows[mark_run_starts(ids[rows])]
        _, first_indices, node_ids = np.unique(
            mix64(vector_indices[rows]), return_index=True, return_inverse=True
        )
        graph = HnswGraph.build(
            unique_vectors[vector_indices[rows[first_indices]]], degree, beam_width
        )
        members = RaggedArray(
            ids[rows[np.argsort(node_ids, kind="stable")]],
            sizes_to_offsets(np.bincount(node_ids)),
        )
        return pa.table(
            {
                "dimension": pa.repeat(key[0], len(first_indices)),
                "shard": pa.repeat(key[1], len(first_indices)),
                "node": np.arange(len(first_indices), dtype=np.int32),
                "vec_ids": members.to_arrow(),
                "vector": RaggedArray.of_matrix(graph.vectors).to_arrow(),
                "neighbours": graph.flat_neighbours().to_arrow(),
            }
        )

    vectors = select_valid_vectors(embeddings)
    with_counts = join_lookup(
        vectors,
        materialize(_count_partitions(vectors, shard_rows, "n_shards")),
        "dimension",
        "inner",
    )
    schema = "dimension int, shard long, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
    return (
        with_counts.withColumn("shard", _partition_id("n_shards"))
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = SEARCH_BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate top ``k`` of each ``(vec_id, embedding)`` query.

    Candidates are all indexed rows of the query's dimension except the one with its own id. If there are fewer
    than ``k``, all are returned. ``score`` is the inner product in double precision, and ties go to the smaller id.
    Queries that ``build_index`` would drop return no rows, and a duplicate query id uses its greatest vector.
    """
    return _search_top_k(
        index,
        queries,
        k,
        block_queries,
        lambda graph, vectors: graph.search(vectors, max(beam_width, k + 1)),
    )


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Compute the exact result that ``search_index`` approximates by scoring every row against every query."""

    def brute_force_search(
        graph: HnswGraph, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = query_vectors @ graph.vectors.T
        return np.broadcast_to(np.arange(len(graph.vectors)), scores.shape), scores

    return _search_top_k(index, queries, k, BLOCK_QUERIES, brute_force_search)


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int,
    search_fn: Callable,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"}
            ).empty_table()
        ]
        if shard.num_rows:
            shard, dimension = shard.sort_by("node"), shard["dimension"][0].as_py()
            graph = HnswGraph.of_flat(
                lists_to_matrix(shard["vector"], dimension),
                RaggedArray.of_lists(shard["neighbours"]),
            )
            members = RaggedArray.of_lists(shard["vec_ids"])
            for batch in block.to_batches(SEARCH_BATCH_SIZE):
                vectors = lists_to_matrix(batch["vector"], dimension)
                results.append(
                    _top_k_rows(
                        graph,
                        members,
                        batch["vec_id"].to_numpy(),
                        vectors,
                        *search_fn(graph, vectors),
                        k,
                    )
                )
        return pa.concat_tables(results)

    def explode_partition_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    deduplicated = (
        select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    query_vectors = materialize(deduplicated.withColumn("dimension", size("vector")))
    shard_counts = index.groupBy("dimension").agg(
        (F.max("shard") + 1).alias("n_shards")
    )
    grid = materialize(
        shard_counts.join(
            _count_partitions(query_vectors, block_queries, "n_blocks"), "dimension"
        )
    )
    shards = join_lookup(index, grid, "dimension", "inner").withColumn(
        "block", explode_partition_ids("n_blocks")
    )
    blocks = join_lookup(query_vectors, grid, "dimension", "inner").withColumn(
        "block", _partition_id("n_blocks")
    )
    tile_keys = ["dimension", "shard", "block"]
    blocks = blocks.withColumn("shard", explode_partition_ids("n_shards")).select(
        *tile_keys, "vec_id", "vector"
    )
    tiles = (
        shards.select(*index.columns, "block")
        .groupBy(tile_keys)
        .cogroup(blocks.groupBy(tile_keys))
    )
    candidates = tiles.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k_rows(
    graph: HnswGraph,
    members: RaggedArray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest rows among the members of its candidate nodes."""
    top_indices = np.lexsort([members.values[members.offsets[:-1][nodes]], -scores])[
        :, : k + 1
    ]
    hits = RaggedArray.of_matrix(np.take_along_axis(nodes, top_indices, 1))
    hits = hits.where(hits.values != NO_NODE)
    # Sum from left to right so that equal vectors get identical floating-point scores in every shard.
    exact_scores = np.cumsum(graph.vectors[hits.values] * queries[hits.rows()], axis=1)[
        :, -1
    ]
    n_rows = np.minimum(members.sizes[hits.values], k + 1)
    rows = RaggedArray(
        np.repeat(members.offsets[hits.values], n_rows), sizes_to_offsets(n_rows)
    )
    query_index = rows.spread(hits.rows())
    vec_id = members.values[rows.values + rows.positions()]
    score = rows.spread(exact_scores)
    ranked = RaggedArray(
        np.lexsort([vec_id, -score, query_index]), rows.offsets[hits.offsets]
    )
    ranked = ranked.where((vec_id != query_ids[query_index])[ranked.values])
    top_k = ranked.values[ranked.positions() < k]
    return pa.table(
        {
            "query_id": query_ids[query_index[top_k]],
            "vec_id": vec_id[top_k],
            "score": score[top_k],
        }
    )
