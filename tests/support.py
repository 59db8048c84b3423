"""Test helpers for building input tables from Python rows and comparing results."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanreach.plans.targeting_sql import CASCADE_APPLY_SQL
from loanreach.sources.inputs import INPUT_SCHEMAS
from loanreach.sources.store import StoredTable


def make_arrow_table(table_name: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow input table from dicts or sequences of leading column values; omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_input_file(input_dir: str | Path, table_name: str, table: pa.Table) -> None:
    """Append one Parquet part file to an input table."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(input_dir: Path, **rows_by_table: Sequence[dict | Sequence]) -> str:
    """Write all input tables, splitting larger ones into multiple part files."""
    for table_name in INPUT_SCHEMAS:
        records = rows_by_table.get(table_name, [])
        n_files = 3 if len(records) > 50 else 1
        for part in range(n_files):
            append_input_file(
                input_dir,
                table_name,
                make_arrow_table(table_name, records[part::n_files]),
            )
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def evaluate_rules(connection: duckdb.DuckDBPyConnection, period: int) -> list[tuple]:
    """Return ``(codigo, descripcion, violations)`` per rule. The sample rules are valid in Spark SQL and DuckDB."""
    connection.execute(
        f"CREATE OR REPLACE TABLE labelled AS FROM ({CASCADE_APPLY_SQL}) WHERE periodo = {period}"
    )

    def count_violations(rule_sql: str | None) -> int | None:
        try:
            return len(
                connection.sql(
                    f"FROM ({(rule_sql or '').replace(':period', str(period))})"
                ).fetchall()
            )
        except duckdb.Error:
            return None

    return [
        (code, description, count_violations(rule_sql))
        for code, description, rule_sql in connection.sql(
            "FROM validation_rules"
        ).fetchall()
    ]


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        zip(*[column.to_pylist() for column in df.toArrow().columns]), key=_sort_key
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a rounding tolerance for doubles only."""

    def approx_row(row: Sequence) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )

    assert collect_sorted_rows(df) == [
        approx_row(row) for row in sorted(expected, key=_sort_key)
    ]


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    expected = connect_duckdb(input_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the same DataFrame, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recording_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the file scan paths of every DataFrame written, counted or collected within the block."""
    df_class, scans = type(spark.range(0)), []

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            scans.extend(
                re.findall(r"Location: \w+\(\d+ paths\)\[(.*?)\]", executed_plan(df))
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        patch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
        patch.setattr(df_class, "count", wrap_action(df_class.count))
        patch.setattr(df_class, "collect", wrap_action(df_class.collect))
        yield scans


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the job raises it."""
    original_publish = StoredTable._publish

    def publish_or_fail(table: StoredTable, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("simulated stop")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(StoredTable, "_publish", publish_or_fail)
        yield
