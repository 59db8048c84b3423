"""Not-null, primary key, identity and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from loanreach.functions.conversion import Text
from loanreach.functions.values import code, is_set
from loanreach.operators.conformance import explode_fields, field_layout
from loanreach.operators.numbering import add_row_number
from loanreach.operators.skew import join_lookup
from loanreach.sources.declared import DeclaredTable, Field
from loanreach.sources.scratch import materialize

DUPLICATE_KEY = "duplicate_key"


def normalised_key(
    table: DeclaredTable, key_cols: Sequence[str] | None = None
) -> Column:
    """Return a table's key as a struct, normalized to ignore case and trailing spaces.

    ``key_cols`` overrides the input column names, and may cover the full key or only a prefix of it.
    """
    key_parts = zip(table.key_fields, key_cols or table.key)
    return struct(
        [
            (code(c) if isinstance(f.type, Text) else col(c)).alias(f.name)
            for f, c in key_parts
        ]
    )


def format_key(table: DeclaredTable, key: Column) -> Column:
    """Format a normalized key as a pipe-delimited string."""
    return concat_ws("|", *[key[name].cast("string") for name in table.key])


def count_missing(lines: DataFrame) -> DataFrame:
    """Count well-formed lines and nulls per required field, with the ID of the first line containing a null."""

    def is_required(field: Field) -> bool:
        return field.required

    group_cols = ["table_name", "column_name"]
    is_missing = col("text").isNull()
    counts = (
        explode_fields(lines, is_required)
        .groupBy(group_cols)
        .agg(
            count("*").alias("n_lines"),
            count_if(is_missing).alias("n_null"),
            F.min(when(is_missing, col("line_id"))).alias("first_line_id"),
        )
    )
    required_fields = field_layout(lines.sparkSession, is_required).select(group_cols)
    return required_fields.join(counts, group_cols, "left").fillna(
        0, ["n_lines", "n_null"]
    )


def audit_columns(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Count nulls and cast failures for each declared column in a single pass."""

    def build_column_stats(field: Field) -> Column:
        value = col(field.name)
        converted = field.type.adopt(value, df.schema[field.name].dataType)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.required).alias("required"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            (count(value) - count(converted)).alias("n_unfit"),
        )

    return df.agg(
        array([build_column_stats(f) for f in table.fields]).alias("columns")
    ).select(inline("columns"))


def key_conflicts(
    valid_df: DataFrame, table: DeclaredTable, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return keys that are duplicated among the valid lines or already exist in the stored table."""
    keys = valid_df.groupBy(normalised_key(table).alias("key")).agg(
        F.min("line_id").alias("first_line_id"), count("*").alias("n_lines")
    )
    if existing_df is None:
        keys = keys.withColumn("taken", lit(False))
    else:
        existing_keys = (
            existing_df.select(normalised_key(table).alias("key"))
            .distinct()
            .withColumn("taken", lit(True))
        )
        keys = keys.join(existing_keys, "key", "left")
    return keys.where((col("n_lines") > 1) | is_set("taken")).select(
        "first_line_id",
        format_key(table, col("key")).alias("key_text"),
        "n_lines",
        is_set("taken").alias("already_stored"),
    )


def flag_repeated_keys(parsed: DataFrame, table: DeclaredTable) -> DataFrame:
    """Set ``problem`` to ``duplicate_key`` on every valid line after the first with the same key."""
    if not table.key:
        return parsed
    keyed = parsed.withColumn("_key", normalised_key(table))
    by_key = keyed.where(col("problem").isNull()).groupBy("_key")
    key_counts = by_key.agg(
        F.min("line_id").alias("_first"), count("*").alias("n_lines")
    )
    duplicate_keys = materialize(key_counts.where(col("n_lines") > 1).drop("n_lines"))
    problem = coalesce("problem", when(col("line_id") > col("_first"), DUPLICATE_KEY))
    return (
        join_lookup(keyed, duplicate_keys, "_key")
        .withColumn("problem", problem)
        .select(parsed.columns)
    )


def assign_identities(
    df: DataFrame, table: DeclaredTable, existing_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential values to the table's identity column, if any, continuing from the stored maximum."""
    if table.identity is None:
        return df
    max_id = existing_df.agg(F.max(table.identity)).first()[0] or 0
    numbered = add_row_number(df, order_by, table.identity)
    return numbered.withColumn(table.identity, col(table.identity) + max_id)


def find_orphans(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return non-null child keys with no parent, as ``orphan_key`` and ``n_rows``. Both inputs have one column."""
    key_counts = (
        child_keys.toDF("orphan_key")
        .dropna()
        .groupBy("orphan_key")
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.join(
        parent_keys.toDF("orphan_key").distinct(), "orphan_key", "left_anti"
    )


def mark_requested(
    df: DataFrame, table: DeclaredTable, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows that match ``keys``, whose columns must be the table's key or a prefix of it."""
    requested_keys = keys.select(
        normalised_key(table, keys.columns).alias("_key")
    ).distinct()
    keyed = df.withColumn("_key", normalised_key(table, table.key[: len(keys.columns)]))
    flagged = join_lookup(keyed, requested_keys.withColumn(flag_col, lit(True)), "_key")
    return flagged.withColumn(flag_col, is_set(flag_col)).drop("_key")
