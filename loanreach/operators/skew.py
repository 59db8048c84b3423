"""Handle data skew caused by hot keys, such as a placeholder RUT or a very large employer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, greatest

from loanreach.operators.frames import union_by_name
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.sources.scratch import materialize

# Groups with more rows than this are split across tasks. The setting affects query plans, never results.
MAX_GROUP_ROWS_KEY = "spark.loanreach.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

MAX_COLLECT_ROWS = 100_000

# Group sizes are estimated from a sample with about this many rows for a key at the hot-key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def find_hot_keys(*tables: tuple[DataFrame, str]) -> DataFrame | None:
    """Return each ``rut`` with too many rows for one task across the (DataFrame, RUT column) pairs, or None.

    The result only determines which execution path a key takes, so a sampled estimate is sufficient.
    """
    limit = get_max_group_rows(tables[0][0].sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / limit)
    sample = union_by_name(
        filter_valid_ruts(df.select(rut_col).sample(fraction, seed=0), rut_col)
        for df, rut_col in tables
    )
    hot_keys = (
        sample.groupBy("rut")
        .count()
        .where(col("count") > limit * fraction)
        .select("rut")
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by ``rut`` into regular and hot-key rows; the latter is None if ``hot_keys`` is None."""
    if hot_keys is None:
        return df, None
    return join_lookup(df, hot_keys, "rut", "left_anti"), join_lookup(
        df, hot_keys, "rut", "left_semi"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions of
    ``df``. To group the result by the join key, pass it through ``force_reshuffle`` first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(force_reshuffle(lookup_df, join_keys), join_keys, how)


def force_reshuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the next operation on them gets its own shuffle.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    nothing relies on its output partitioning. Grouping by the join key before or after would prevent that.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as rules or periods, and raise ValueError if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows
