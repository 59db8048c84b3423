"""Validate incoming batches against a table as if they were appended sequentially.

Each batch is accepted or rejected atomically, and a rejected batch doesn't reserve its keys. Whether a batch
is a duplicate can therefore depend on a chain of earlier decisions, but only among batches that share
keys. All other batches are validated in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from loanreach.operators.constraints import normalised_key
from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import join_lookup
from loanreach.sources.declared import DeclaredTable
from loanreach.sources.scratch import materialize

ACCEPTED = "accepted"
INVALID = "invalid"
DUPLICATE = "duplicate"


def validate_batches(
    parsed: DataFrame, table: DeclaredTable, existing: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per ``batch_id`` with ``n_lines``, ``invalid_lines``, ``status`` and any ``extra_aggs``."""
    batches = parsed.groupBy("batch_id").agg(
        count("*").alias("n_lines"),
        count("problem").alias("invalid_lines"),
        when(count("problem") > 0, INVALID).otherwise(ACCEPTED).alias("status"),
        *extra_aggs,
    )
    if not table.key:
        return batches

    key = normalised_key(table).alias("key")
    batch_keys = materialize(
        parsed.where(col("problem").isNull()).groupBy(key, "batch_id").count()
    )
    duplicates_in_batch = batch_keys.where(col("count") > 1)
    existing_keys = batch_keys.join(existing.select(key), "key", "left_semi")
    batches = materialize(
        _mark_duplicate_batches(batches, duplicates_in_batch.unionByName(existing_keys))
    )

    rejected = _find_rejected_batches(
        _find_batch_conflicts(
            _filter_by_batches(batch_keys, batches.where(col("status") == ACCEPTED))
        )
    )
    return (
        _mark_duplicate_batches(batches, union_by_name(rejected))
        if rejected
        else batches
    )


def _filter_by_batches(
    df: DataFrame, batches: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookup(df, batches.select("batch_id"), "batch_id", how)


def _mark_duplicate_batches(batches: DataFrame, duplicates: DataFrame) -> DataFrame:
    duplicate_flags = (
        duplicates.select("batch_id").distinct().withColumn("rejected", lit(True))
    )
    status = when(col("rejected") & (col("status") == ACCEPTED), DUPLICATE).otherwise(
        col("status")
    )
    return (
        batches.join(duplicate_flags, "batch_id", "left")
        .withColumn("status", status)
        .drop("rejected")
    )


def _find_batch_conflicts(batch_keys: DataFrame) -> DataFrame:
    """Return key conflicts as ``(contest, batch_id)``. Keys shared by only the same two batches form one conflict."""
    key_stats = batch_keys.groupBy("key").agg(
        F.min("batch_id").alias("first"),
        F.max("batch_id").alias("last"),
        count("*").alias("n_batches"),
    )
    conflict_id = struct(
        "first", "last", when(col("n_batches") > 2, col("key")).alias("key")
    )
    conflicting_keys = join_lookup(
        batch_keys, key_stats.where(col("n_batches") > 1), "key", "inner"
    )
    return conflicting_keys.select(conflict_id.alias("contest"), "batch_id").distinct()


def _find_rejected_batches(conflicts: DataFrame) -> list[DataFrame]:
    """Find the batches that conflict with an earlier accepted batch.

    Each iteration finds batches that are certain to be accepted and rejects those that conflict with them.
    """
    rejected = []
    conflicts = materialize(conflicts)
    while not conflicts.isEmpty():
        accepted = _filter_by_batches(
            conflicts, _find_accepted_batches(conflicts)
        ).withColumnRenamed("batch_id", "winner")
        newly_rejected = join_lookup(conflicts, accepted, "contest", "inner").where(
            col("batch_id") != col("winner")
        )
        rejected.append(materialize(newly_rejected.select("batch_id")))

        conflicts = _filter_by_batches(conflicts, rejected[-1], "left_anti")
        unresolved = conflicts.groupBy("contest").count().where(col("count") > 1)
        conflicts = materialize(
            join_lookup(conflicts, unresolved, "contest", "left_semi")
        )
    return rejected


def _find_accepted_batches(conflicts: DataFrame) -> DataFrame:
    """Find the batches that are earliest in all their conflicts, and every second batch in the chains rooted at them.

    A batch with one predecessor (earlier conflicting batch) is accepted if and only if that one is rejected. It points
    to an ``ancestor``, and ``wins`` says whether their outcomes match. Pointer jumping resolves a chain in O(log n)
    iterations. Without an ancestor, ``wins`` is the final outcome, or null if it depends on multiple predecessors.
    """
    conflict_stats = conflicts.groupBy("contest").agg(
        F.min("batch_id").alias("leader"), count("*").alias("n_batches")
    )
    predecessor = nullif("leader", "batch_id")
    has_one_predecessor = (F.min(predecessor) == F.max(predecessor)) & every(
        predecessor.isNull() | (col("n_batches") == 2)
    )
    outcome = when(F.min(predecessor).isNull(), True).when(has_one_predecessor, False)
    per_batch = join_lookup(conflicts, conflict_stats, "contest").groupBy("batch_id")
    state = materialize(
        per_batch.agg(
            when(has_one_predecessor, F.min(predecessor)).alias("ancestor"),
            outcome.alias("wins"),
        )
    )
    while True:
        joined = join_lookup(
            state, state.toDF("ancestor", "further", "ancestor_wins"), "ancestor"
        )
        outcome = when(isnull("ancestor"), col("wins")).otherwise(
            col("wins") == col("ancestor_wins")
        )
        next_state = joined.select(
            "batch_id", col("further").alias("ancestor"), outcome.alias("wins")
        )
        if next_state.where(isnotnull("ancestor")).isEmpty():
            return next_state.where("wins")
        state = materialize(next_state)
