"""Row numbers and running totals over a whole table or very large groups, without a single-partition sort.

Rows are range-partitioned and sorted once. Each partition is then processed independently, offset by the
total of the preceding partitions. Only those totals, one per partition, are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loanreach.functions.values import ColumnOrName
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def materialize_sorted_ranges(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Materialize sorted range partitions of similar size, adding the partition ID ``_range`` and local ``_index``."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_index": row_index})
    )


def _compute_range_offsets(partitioned: DataFrame, amount: ColumnOrName) -> Column:
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return lit(np.fromiter(offsets, np.int64))[col("_range")]


def add_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The result is deterministic only if ``order`` has no ties."""
    partitioned = materialize_sorted_ranges(df, order)
    row_number = _compute_range_offsets(partitioned, lit(1)) + col("_index") + 1
    return partitioned.withColumn(output_col, row_number).drop("_range", "_index")


def add_group_row_number(
    df: DataFrame, group_col: str, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and ``group_size``. Null keys form their own group."""
    numbered = add_row_number(df, [group_col, *order], output_col).withColumn(
        "_group", struct(group_col)
    )
    group_stats = numbered.groupBy("_group").agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    return (
        join_lookup(numbered, group_stats, "_group")
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_group", "_first")
    )


def add_running_total(
    df: DataFrame, order: Sequence[ColumnOrName], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of an integer ``amount``, including the current row."""
    partitioned = materialize_sorted_ranges(df, order)
    local_running_total = F.sum(amount).over(
        Window.partitionBy("_range").orderBy("_index")
    )
    running_total = _compute_range_offsets(partitioned, amount) + local_running_total
    return partitioned.withColumn(output_col, running_total).drop("_range", "_index")
