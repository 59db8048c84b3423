"""Compute exact pairwise audience overlap between campaigns without generating campaign pairs per person."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from loanreach.functions.values import safe_divide
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.sources.scratch import materialize

# Maximum size, in cells (people x campaigns), of the membership matrix a task holds in memory.
MAX_MATRIX_CELLS = 2**24


def count_audience_intersections(contacts: DataFrame) -> DataFrame:
    """Return ``(cmp_a, cmp_b, n_shared)`` for ``cmp_a <= cmp_b``; self-pairs give each campaign's audience size.

    For a person-by-campaign membership matrix M, the counts are ``M.T @ M``, which is additive over any
    partitioning of the people. Each task multiplies its own rows, and only the partial products are shuffled.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            campaign_lists = batch["campaigns"]
            chunk_size = max(
                1, MAX_MATRIX_CELLS // max(1, len(campaign_lists.flatten().unique()))
            )
            for start in range(0, len(campaign_lists), chunk_size):
                chunk = campaign_lists.slice(start, chunk_size)
                campaign_ids, col_indices = np.unique(
                    chunk.flatten().to_numpy(), return_inverse=True
                )
                matrix = np.zeros((len(chunk), len(campaign_ids)), np.float32)
                matrix[
                    np.repeat(np.arange(len(chunk)), chunk.value_lengths()), col_indices
                ] = 1
                counts = np.triu(matrix.T @ matrix).astype(np.int64)
                a, b = counts.nonzero()
                yield pa.record_batch(
                    {
                        "cmp_a": campaign_ids[a],
                        "cmp_b": campaign_ids[b],
                        "n_shared": counts[a, b],
                    }
                )

    # Each collected set is bounded by the number of campaigns, regardless of the person's contact count.
    by_person = filter_valid_ruts(contacts, "gst_nom_rut").groupBy("rut")
    memberships = by_person.agg(collect_set("gst_cmp_id").alias("campaigns")).select(
        "campaigns"
    )
    partial_counts = memberships.mapInArrow(
        compute_partial_counts, "cmp_a bigint, cmp_b bigint, n_shared bigint"
    )
    return partial_counts.groupBy("cmp_a", "cmp_b").agg(
        F.sum("n_shared").alias("n_shared")
    )


def measure_overlap(contacts: DataFrame) -> DataFrame:
    """Return audience sizes, intersection size and Jaccard index for each pair of overlapping campaigns."""
    intersections = materialize(count_audience_intersections(contacts))
    sizes = intersections.where(col("cmp_a") == col("cmp_b")).select(
        "cmp_a", "n_shared"
    )
    pairs = (
        intersections.where(col("cmp_a") < col("cmp_b"))
        .join(sizes.toDF("cmp_a", "size_a"), "cmp_a")
        .join(sizes.toDF("cmp_b", "size_b"), "cmp_b")
    )
    jaccard = safe_divide("n_shared", col("size_a") + col("size_b") - col("n_shared"))
    return pairs.select(
        "cmp_a", "cmp_b", "size_a", "size_b", "n_shared", jaccard.alias("jaccard")
    )
