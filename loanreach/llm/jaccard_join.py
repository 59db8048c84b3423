"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compute PartEnum signatures for the representatives and drop signatures that are unique to one document.
3. Prune as many of each document's most frequent signatures as the scheme allows, which removes the
   ones that come from boilerplate.
4. Assign documents that share a signature to a cell keyed by their minimum id, so every similar pair shares a cell.
5. Split cells into blocks of bounded size and compute exact similarities per tile (a block or a pair of blocks).

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    every,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanreach.llm.arrays import RaggedArray, mix64, mark_run_starts
from loanreach.llm.frames import broadcast_if_small
from loanreach.llm.partenum import PartEnum
from loanreach.llm.texts import (
    WORD,
    flat_map_texts,
    map_texts,
    hash_shingles,
    slice_batch,
    hash_words,
)
from loanreach.operators.graph import find_connected_components
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize

# Signatures are shuffled as arrays, one per batch of texts and hash range.
SIGNATURE_BATCH_BYTES = 1 << 23
SIGNATURES_PER_RANGE = 500_000

# Target number of shingles per block. Each document counts as at least MIN_DOCUMENT_WEIGHT shingles.
BLOCK_SHINGLES = 200_000
MIN_DOCUMENT_WEIGHT = 500
MATRIX_CELLS = 1 << 22

# Brute-force DuckDB query that groups the documents table using 4-word shingles and a threshold of 0.85.
SHINGLE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '{WORD}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    A text with fewer words is a single shingle. A null or blank text has an empty set and never matches, nor
    does a row with a null id. Duplicate rows count as one document, and an id with several texts can match
    on any of them. Empty input gives empty output. The constructor reads the texts and materializes the candidates.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        self._scheme = PartEnum(threshold)
        self._block_shingles = block_shingles
        texts = docs.select(col("doc_id").cast("long"), "text")
        self._profiles = materialize(_profile_sets(texts, width, self._scheme))
        self._documents = _summarise_documents(self._profiles)

        duplicate_ids = broadcast_if_small(
            self._documents.where("is_copy").select("doc_id")
        )
        deduplicated = texts.dropna(subset="doc_id").join(
            duplicate_ids, "doc_id", "left_anti"
        )
        shared_signatures = _find_shared_signatures(
            deduplicated, width, self._scheme, _count_ranges(self._profiles)
        )
        self._members = materialize(
            _cell_members(materialize(shared_signatures), self._documents)
        )

        candidate_ids = broadcast_if_small(self._members.select("doc_id").distinct())
        self._sets = materialize(
            _shingle_sets(texts.join(candidate_ids, "doc_id", "left_semi"), width)
        )

    def membership(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, representative)`` per document and shingle set.

        The representative is the minimum id with the same non-empty set, or otherwise the document's own id.
        """
        return self._profiles.select("doc_id", "n_shingles", "representative")

    def pairs(self) -> DataFrame:
        """Return ``(doc_id, other_id, intersection, union)`` for each similar pair of representatives, lower id first."""
        return self._compare(
            self._probing_tiles(self._members.withColumn("probing", lit(True)))
        ).distinct()

    def groups(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, n_rows)`` per document and shingle set.

        ``component_id`` is the minimum id in the connected component. Only enough edges to connect each component
        are needed, so the cost of a large group of near-duplicates is linear in its size. Only documents outside
        their cell's largest component are compared with every member of the cell.
        """
        multi_set_profiles = self._profiles.join(
            self._documents.where(col("n_sets") > 1), "doc_id", "left_semi"
        )
        same_id_edges = multi_set_profiles.select(
            "doc_id", col("representative").alias("other_id")
        )
        components = _find_connected_components(
            self._compare(self._shuffled_tiles(), spanning=True).unionByName(
                same_id_edges
            )
        )
        large_cell_members = self._members.where(
            col("cell_weight") > self._block_shingles
        )
        if not large_cell_members.isEmpty():
            tiles = self._probing_tiles(
                materialize(_mark_probing_members(large_cell_members, components))
            )
            components = _find_connected_components(
                self._compare(tiles, spanning=True).unionByName(components)
            )
        labelled = join_lookup(
            self._profiles,
            components.withColumnRenamed("doc_id", "representative"),
            "representative",
        )
        component_id = coalesce("other_id", "representative").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id, "n_rows")

    def _n_blocks(self, weight: Column) -> Column:
        return ceil(weight / self._block_shingles)

    def _shuffled_tiles(self) -> DataFrame:
        """Use one tile per cell, or hash-partition an oversized cell twice independently so its blocks overlap."""
        n_blocks = self._n_blocks(col("cell_weight"))
        replicated = self._members.withColumn(
            "row", explode(sequence(lit(1), least(n_blocks, lit(2))))
        )
        return replicated.withColumn(
            "column", pmod(xxhash64("row", "doc_id"), n_blocks)
        )

    def _probing_tiles(self, members: DataFrame) -> DataFrame:
        """Build block pairs so that each ``probing`` member of a cell is compared with every other member."""
        is_probing = col("probing")
        weight = col("weight")
        block_counts = members.groupBy("cell").agg(
            self._n_blocks(F.sum(weight * is_probing.cast("int"))).alias("n_probing"),
            self._n_blocks(F.sum(weight * (~is_probing).cast("int"))).alias("n_other"),
        )
        n_probing = col("n_probing")
        n_other = col("n_other")
        doc_hash = xxhash64("doc_id")
        block = when(is_probing, pmod(doc_hash, n_probing)).otherwise(
            n_probing + pmod(doc_hash, n_other)
        )
        partner_blocks = sequence(
            lit(0), n_probing + n_other * is_probing.cast("int") - 1
        )
        paired = join_lookup(
            members, block_counts.where(n_probing > 0), "cell", "inner"
        ).withColumn("partner", explode(partner_blocks))
        return paired.withColumns(
            {"row": least(block, "partner"), "column": greatest(block, "partner")}
        )

    def _compare(self, tiles: DataFrame, spanning: bool = False) -> DataFrame:
        """Return the similar pairs in each tile or, if ``spanning``, only each document's minimum connected id."""
        scheme = self._scheme

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            sets = RaggedArray.of_lists(tile["shingles"])
            intersection = _intersection_sizes(sets)
            union = sets.sizes[:, None] + sets.sizes - intersection
            adjacency = (intersection > 0) & scheme.similar(intersection, union)
            if spanning:
                min_ids = ids[_min_connected_indices(adjacency)]
                return pa.table(
                    {"doc_id": ids[min_ids < ids], "other_id": min_ids[min_ids < ids]}
                )
            pair_indices = np.nonzero(adjacency & (ids[:, None] < ids))
            columns = [
                ids[pair_indices[0]],
                ids[pair_indices[1]],
                intersection[pair_indices],
                union[pair_indices],
            ]
            return pa.table(columns, ["doc_id", "other_id", "intersection", "union"])

        with_shingles = tiles.select("cell", "row", "column", "doc_id").join(
            self._sets, "doc_id"
        )
        schema = "doc_id long, other_id long" + (
            "" if spanning else ", intersection long, union long"
        )
        return with_shingles.groupBy("cell", "row", "column").applyInArrow(
            compare_tile, schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row for the minimum id of each near-duplicate group. Rows with a null id are all kept."""
    groups = materialize(JaccardJoin(docs, width, threshold).groups())
    components = groups.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.sum("n_rows").alias("n_rows")
    )
    is_canonical = col("doc_id") == col("component_id")
    has_duplicates = col("n_rows") > 1

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(ids.select("doc_id"))
        return docs.join(keys, docs["doc_id"] == keys["doc_id"], how)

    duplicates_by_id = filter_by_ids(
        components.where(is_canonical & has_duplicates), "left_semi"
    ).groupBy("doc_id")
    deduplicated = duplicates_by_id.agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    ).select("row.*")
    return filter_by_ids(
        components.where(~is_canonical | has_duplicates), "left_anti"
    ).union(deduplicated)


def _compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return hash_shingles(hash_words(texts), width).distinct()


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    return map_texts(
        texts.distinct(),
        lambda batch: [_compute_shingle_sets(batch, width).to_arrow()],
        "shingles array<long>",
    )


def _profile_sets(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Compute the set size, ``n_rows``, ``representative`` and signature counts per document and shingle set."""

    def profile_batch(batch: pa.Array) -> list[np.ndarray]:
        sets = _compute_shingle_sets(batch, width)
        digests = [
            sets.sums().view(np.int64),
            sets.holding(mix64(sets.values)).sums().view(np.int64),
        ]
        return [
            *digests,
            sets.sizes,
            scheme.n_signatures(sets.sizes),
            *scheme.spare_signatures(sets.sizes),
        ]

    schema = "digest long, other_digest long, n_shingles long, n_signatures long, spare_even long, spare_odd long"
    row_profiles = map_texts(texts, profile_batch, schema)
    digest_cols = ["digest", "other_digest"]
    profiles = materialize(
        row_profiles.groupBy(row_profiles.columns).agg(count("*").alias("n_rows"))
    )
    min_ids = (
        profiles.where(col("n_shingles") > 0)
        .groupBy(digest_cols)
        .agg(F.min("doc_id").alias("lowest"))
    )
    representative = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    return (
        join_lookup(profiles, min_ids, digest_cols)
        .withColumn("representative", representative)
        .drop(*digest_cols, "lowest")
    )


def _summarise_documents(profiles: DataFrame) -> DataFrame:
    return (
        profiles.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_sets"),
            every(col("representative") < col("doc_id")).alias("is_copy"),
            F.sum(greatest("n_shingles", lit(MIN_DOCUMENT_WEIGHT))).alias("weight"),
            F.min("spare_even").alias("spare_even"),
            F.min("spare_odd").alias("spare_odd"),
        )
    )


def _count_ranges(profiles: DataFrame) -> int:
    """Choose the number of signature hash ranges so that each fits in a task and every task gets several."""
    n_signatures = (
        profiles.where(col("doc_id") == col("representative"))
        .agg(F.sum("n_signatures"))
        .first()[0]
    )
    n_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((n_signatures or 0) / SIGNATURES_PER_RANGE), 4 * n_partitions)


def _mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of each duplicated value, and all but one occurrence of each."""
    order = np.argsort(values)
    equals_previous = ~mark_run_starts(values[order])
    is_duplicate, is_redundant = np.zeros((2, len(values)), bool)
    (
        is_duplicate[order[equals_previous | np.roll(equals_previous, -1)]],
        is_redundant[order[equals_previous]],
    ) = (True, True)
    return is_duplicate, is_redundant


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, n_ranges: int
) -> DataFrame:
    """Return ``(signature, doc_id)`` for the signatures that occur more than once.

    A signature duplicated within a batch is already known to be shared. Only one occurrence is then sent to the
    signature's hash range and the rest are salted, so a very frequent signature does not cause skew.
    """

    def partition_signatures(batch: pa.RecordBatch) -> list:
        signatures, doc_ids = [], []
        for chunk in slice_batch(batch):
            chunk_signatures, set_indices = scheme.signatures(
                _compute_shingle_sets(chunk["text"], width)
            )
            signatures.append(chunk_signatures)
            doc_ids.append(chunk["doc_id"].to_numpy()[set_indices])
        signatures, doc_ids = np.concatenate(signatures), np.concatenate(doc_ids)
        is_duplicate, is_redundant = _mark_duplicates(signatures)
        index = np.arange(len(signatures))
        range_ids = (mix64(signatures + is_redundant * index) >> 32).view(
            np.int64
        ) * n_ranges >> 32
        range_ids, order = np.divmod(np.sort(range_ids << 32 | index), 1 << 32)
        starts = np.flatnonzero(mark_run_starts(range_ids))
        offsets = np.append(starts, len(order))
        return [
            range_ids[starts],
            *(
                RaggedArray(column[order], offsets).to_arrow()
                for column in (signatures, doc_ids, is_duplicate)
            ),
        ]

    def filter_shared(partition: pa.Table) -> pa.Table:
        signatures, doc_ids, is_duplicate = (
            RaggedArray.of_lists(partition[name]).values
            for name in partition.column_names[1:]
        )
        is_shared = is_duplicate | _mark_duplicates(signatures)[0]
        return pa.table(
            {"signature": signatures[is_shared], "doc_id": doc_ids[is_shared]}
        )

    schema = "range long, signatures array<long>, holders array<long>, repeated array<boolean>"
    partitioned = flat_map_texts(
        texts, partition_signatures, schema, ["doc_id"], SIGNATURE_BATCH_BYTES
    )
    return partitioned.groupBy("range").applyInArrow(
        filter_shared, "signature long, doc_id long"
    )


def _cell_members(shared_signatures: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``(cell, doc_id, weight, cell_weight)`` for cells with more than one document."""
    buckets = shared_signatures.groupBy("signature").agg(
        count("*").alias("n_holders"),
        F.min("doc_id").alias("cell"),
        F.max("doc_id").alias("last"),
    )
    postings = join_lookup(
        shared_signatures,
        buckets.where(col("cell") < col("last")).drop("last"),
        "signature",
        "inner",
    )
    is_odd = col("signature").bitwiseAND(1) == 1
    frequency_window = Window.partitionBy("doc_id", is_odd).orderBy(
        desc("n_holders"), "signature"
    )
    ranked = postings.join(documents, "doc_id").withColumn(
        "rank", dense_rank().over(frequency_window)
    )
    required = ranked.where(
        col("rank") > when(is_odd, col("spare_odd")).otherwise(col("spare_even"))
    )
    assignments = materialize(required.select("cell", "doc_id", "weight").distinct())
    # Near-duplicates create many almost identical cells, so merge each into the lowest cell of its key document.
    min_cells = assignments.groupBy("doc_id").agg(F.min("cell")).toDF("cell", "lowest")
    merged = join_lookup(assignments, min_cells, "cell").select(
        coalesce("lowest", "cell").alias("cell"), "doc_id", "weight"
    )
    members = materialize(merged.distinct())
    cell_stats = members.groupBy("cell").agg(
        F.sum("weight").alias("cell_weight"), count("*").alias("n_members")
    )
    return join_lookup(
        members,
        cell_stats.where(col("n_members") > 1).drop("n_members"),
        "cell",
        "inner",
    )


def _mark_probing_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Mark as ``probing`` the members that aren't known to belong to their cell's largest component."""
    labelled = join_lookup(members, components, "doc_id").withColumn(
        "group", coalesce("other_id", "doc_id")
    )
    group_sizes = labelled.groupBy("cell", "group").agg(F.sum("weight").alias("size"))
    largest_groups = group_sizes.groupBy("cell").agg(
        F.max(struct("size", "group"))["group"].alias("largest")
    )
    is_probing = (col("group") != col("largest")).alias("probing")
    return join_lookup(labelled, largest_groups, "cell", "inner").select(
        "cell", "doc_id", "weight", is_probing
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its component's minimum id as ``other_id``, omitting the row for the minimum itself."""
    endpoints = edges.select(
        explode(array("doc_id", "other_id")).alias("node"), col("doc_id").alias("hub")
    )
    return find_connected_components(materialize(endpoints.distinct())).toDF(
        "doc_id", "other_id"
    )


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from chunked incidence matrix products. Only valid off the diagonal."""
    _, feature_ids, feature_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = feature_counts > 1
    rows = sets.rows()[is_shared[feature_ids]]
    columns = (np.cumsum(is_shared) - 1)[feature_ids[is_shared[feature_ids]]]
    n_sets = len(sets.sizes)
    n_columns = int(is_shared.sum())
    intersection = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = MATRIX_CELLS // n_sets
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _min_connected_indices(adjacency: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, return the minimum row index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    return labels
