"""DataFrame transformations shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from loanreach.operators.skew import join_lookup

# About 100 MB as a hash table of one or two longs per row.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count materialized fixed-width keys and broadcast them if within the limit, to avoid shuffling the texts."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_key, text)``. The key is a text hash that disambiguates null or duplicate ids."""
    return docs.select("doc_id", xxhash64("text").alias("text_key"), "text")


def drop_rejected_texts(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected_df`` on ``(doc_id, text_key)``, leaving other rows unchanged."""
    keys_df = broadcast_if_small(rejected_df.select("doc_id", "text_key"))
    join_condition = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        xxhash64(docs["text"]) == keys_df["text_key"]
    )
    return docs.join(keys_df, join_condition, "left_anti")


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    Each group is ordered by ``bucket``, then ``order_by``. Sums are computed per bucket and offset by the totals
    of the preceding buckets, so no task sorts a whole group. Null keys form their own group.
    """
    bucketed_df = df.withColumns(
        {"_stretch": struct(*group_cols, bucket.alias("_index")), **amounts}
    )
    group_window = Window.partitionBy(*(col("_stretch")[name] for name in group_cols))
    preceding_window = group_window.orderBy("_stretch._index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals_df = bucketed_df.groupBy("_stretch").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets_df = bucket_totals_df.select(
        "_stretch",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_{name}_before"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"_{name}_before") + F.sum(name).over(running_window)
        for name in amounts
    }
    result_df = join_lookup(bucketed_df, offsets_df, "_stretch", "inner").withColumns(
        running_sums
    )
    return result_df.drop("_stretch", *(f"_{name}_before" for name in amounts))
