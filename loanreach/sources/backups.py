"""Back up and restore a database's declared tables as text.

Each table is a folder of JSON Lines files with every value serialized as a string. Unlike the export format, this
preserves line breaks, delimiters and empty strings. Byte and row counts are recorded for each table. The row
counts are written last and serve as the backup's completion marker.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, to_json

from loanreach.operators.frames import union_by_name
from loanreach.session import fork_session, run_concurrently
from loanreach.sources.declared import DECLARED_TABLES, DeclaredTable
from loanreach.sources.exports import read_table_files
from loanreach.sources.files import Folder
from loanreach.sources.store import Outputs

ROW_COUNTS_FILE = "row_counts.json"
BYTE_COUNTS_FILE = "byte_counts.json"


class BackupError(ValueError):
    """Raised when a backup is unfinished, incomplete or corrupt, or its restored rows don't match the source."""


def _for_each_table(
    spark: SparkSession, action: Callable[[DeclaredTable], object]
) -> dict:
    results = run_concurrently(
        spark, [partial(action, table) for table in DECLARED_TABLES.values()]
    )
    return dict(zip(DECLARED_TABLES, results, strict=True))


def _get_byte_counts(files: Folder) -> dict[str, int]:
    return {name: files.size(name) for name in DECLARED_TABLES}


def write_backup(database: Outputs, folder: str) -> None:
    """Back up all declared tables to a new folder. Each must have exactly its declared columns."""
    spark = fork_session(database.spark)
    database, files = Outputs(spark, database.folder), Folder(spark, folder)

    def write_table(table: DeclaredTable) -> int:
        df = database.table(table.name).read()
        if df.columns != table.columns:
            raise BackupError(
                f"{table.name} has the columns {df.columns}, not the declared ones"
            )
        serialized = df.select(
            [
                field.type.as_text(col(field.name)).alias(field.name)
                for field in table.fields
            ]
        )
        observation = Observation()
        serialized.observe(observation, count("*").alias("n_rows")).write.json(
            f"{folder}/{table.name}"
        )
        return observation.get["n_rows"]

    row_counts = _for_each_table(spark, write_table)
    files.publish_text(BYTE_COUNTS_FILE, json.dumps(_get_byte_counts(files)))
    files.publish_text(ROW_COUNTS_FILE, json.dumps(row_counts))


def _parse_and_observe(
    raw_df: DataFrame, table: DeclaredTable, observation: Observation
) -> DataFrame:
    """Parse string columns as their declared types.

    Writing the result populates ``observation`` with ``n_rows`` and ``n_unfit``, the number of unparseable values.
    """
    parsed_columns = [
        field.type.convert(col(field.name)).alias(field.name) for field in table.fields
    ]
    n_non_null = sum(isnotnull(column).cast("int") for column in table.columns)
    parsed_df = raw_df.select(*parsed_columns, n_non_null.alias("_n_texts"))
    n_invalid = coalesce(F.sum(col("_n_texts") - n_non_null), lit(0))
    return parsed_df.observe(
        observation, count("*").alias("n_rows"), n_invalid.alias("n_unfit")
    ).drop("_n_texts")


def restore_backup(folder: str, database: Outputs) -> None:
    """Restore a backup into an empty database, including identity columns.

    No table is published unless all pass validation, which runs during the write. If file sizes don't match the
    recorded byte counts, the backup is probably corrupt, so it is also validated in a dry run first.
    """
    spark = fork_session(database.spark)
    files = Folder(database.spark, folder)
    if not files.has(ROW_COUNTS_FILE):
        raise BackupError(f"The backup in {folder} was never finished")
    row_counts = json.loads(files.read_text(ROW_COUNTS_FILE))
    if missing := [
        name
        for name in DECLARED_TABLES
        if name not in row_counts or not files.has(name)
    ]:
        raise BackupError(
            f"The backup in {folder} lacks the tables {', '.join(missing)}"
        )
    if existing := [name for name in DECLARED_TABLES if database.table(name).exists()]:
        raise FileExistsError(
            f"{database.folder} already holds the tables {', '.join(existing)}"
        )

    def read_raw(table: DeclaredTable) -> DataFrame:
        return read_table_files(spark, f"{folder}/{table.name}", table, "json")

    def write_and_validate(write: Callable[[str, DataFrame], object]) -> dict:
        metrics = {name: Observation() for name in DECLARED_TABLES}
        results = _for_each_table(
            spark,
            lambda t: write(
                t.name, _parse_and_observe(read_raw(t), t, metrics[t.name])
            ),
        )
        if corrupt := [
            name
            for name in metrics
            if metrics[name].get != {"n_rows": row_counts[name], "n_unfit": 0}
        ]:
            raise BackupError(
                f"The backup in {folder} has lost rows or values of {', '.join(corrupt)}"
            )
        return results

    if not files.has(BYTE_COUNTS_FILE) or json.loads(
        files.read_text(BYTE_COUNTS_FILE)
    ) != _get_byte_counts(files):
        write_and_validate(lambda _, df: df.write.format("noop").mode("append").save())
    for publish in write_and_validate(
        lambda name, df: database.table(name).prepare(df)
    ).values():
        publish()


def require_same_rows(original: Outputs, restored: Outputs) -> None:
    """Raise unless each declared table has the same rows in both databases, including duplicates."""
    row_json = to_json(struct("*"), {"timestampNTZFormat": "y-M-d H:m:s.SSSSSS"}).alias(
        "row"
    )
    combined = union_by_name(
        database.table(name)
        .read()
        .select(lit(name).alias("table_name"), row_json, lit(sign).alias("sign"))
        for name in DECLARED_TABLES
        for database, sign in ((original, 1), (restored, -1))
    )
    unmatched = (
        combined.groupBy("table_name", "row")
        .agg(F.sum("sign").alias("surplus"))
        .where(col("surplus") != 0)
    )
    if mismatched_tables := sorted(
        row.table_name for row in unmatched.select("table_name").distinct().collect()
    ):
        raise BackupError(
            f"{restored.folder} differs from {original.folder} in {', '.join(mismatched_tables)}"
        )
