"""Readers and writers for files exchanged with external systems: table exports and outbound lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, split, when

from loanreach.functions.conversion import BIGINT
from loanreach.sources.declared import DeclaredTable


def read_export_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table's export lines from UTF-8 files in ``<line_id>|<field>|<field>...`` format.

    The format has no quoting or escapes, so it is read as plain text rather than as CSV. A line that
    doesn't begin with an id gets a null ``line_id`` and ``line_text``, which marks it as malformed;
    ``file_line`` always preserves the raw line.
    """
    parts = split("value", r"\|", 2)
    line_id = BIGINT.convert(get(parts, 0))
    return spark.read.text(folder).select(
        line_id.alias("line_id"),
        lit(table_name).alias("table_name"),
        when(line_id.isNotNull(), get(parts, 1)).alias("line_text"),
        col("value").alias("file_line"),
    )


def read_table_files(
    spark: SparkSession, folder: str, table: DeclaredTable, file_format: str
) -> DataFrame:
    """Read a declared table from CSV with a header, JSON, Parquet or ORC, without type conversion.

    CSV and JSON columns are read as strings, so that the declared schema controls conversion. A record that can't
    be split into the declared fields raises an error.
    """
    reader = spark.read.format(file_format)
    if file_format in ("csv", "json"):
        string_schema = ", ".join(f"{column} string" for column in table.columns)
        reader = reader.schema(string_schema).options(
            mode="FAILFAST", header=True, enforceSchema=False, escape='"'
        )
    return reader.load(folder)


def write_export_files(lines: DataFrame, folder: str) -> None:
    """Write ``line_id`` and ``line_text`` to a new folder, in the format that ``read_export_files`` expects."""
    lines.select(concat_ws("|", "line_id", "line_text")).write.text(folder)


def write_lists(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Write ``|``-delimited files with a header, partitioned by the ``partition_by`` columns.

    Fails if ``path`` exists, because its lists may already have been distributed.
    """
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )
    writer.csv(
        path,
        sep="|",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
