"""Streaming ingestion of export lines into staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from loanreach.operators.conformance import parse_lines_for_reuse, route_lines
from loanreach.operators.frames import union_by_name
from loanreach.session import run_concurrently
from loanreach.sources.declared import DECLARED_TABLES, DeclaredTable
from loanreach.streaming.runner import FILES_PER_BATCH, StreamFlow, StreamRun


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Route valid lines to typed ``staging`` tables and the rest to ``staging_quarantine``; count both per batch.

    Staging does not enforce key constraints or populate identity columns.
    """
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    staging_tables = {
        name: runner.outputs.table(f"staging/{name}") for name in DECLARED_TABLES
    }
    quarantine_table = runner.outputs.table("staging_quarantine")

    def stage_valid_lines(
        lines: DataFrame, table: DeclaredTable, epoch_id: int
    ) -> DataFrame:
        parsed = parse_lines_for_reuse(lines, table)
        is_valid = col("problem").isNull()
        if not staging_tables[table.name].has_applied(epoch_id):
            valid_rows = parsed.where(is_valid).select(
                "line_id", "batch_id", *table.delivered_columns
            )
            staging_tables[table.name].append(valid_rows, epoch_id)
        return parsed.where(~is_valid).select(*lines.columns, "problem")

    def ingest_batch(lines: DataFrame, epoch_id: int) -> None:
        by_table, unrouted_lines = route_lines(lines)
        tasks = [
            partial(stage_valid_lines, by_table[name], table, epoch_id)
            for name, table in DECLARED_TABLES.items()
        ]
        rejected = union_by_name([unrouted_lines, *run_concurrently(spark, tasks)])
        quarantine_table.append(
            rejected.withColumnRenamed("problem", "reason").hint("rebalance"), epoch_id
        )

    runner.run(
        StreamFlow(runner.stream("export_lines"), quarantine_table, ingest_batch)
    )

    staged = [
        table.read().select("batch_id", lit(name).alias("table_name"))
        for name, table in staging_tables.items()
    ]
    return (
        union_by_name([*staged, quarantine_table.read()])
        .groupBy("batch_id", "table_name")
        .agg(
            count_if(isnull("reason")).alias("n_staged"),
            count("reason").alias("n_quarantined"),
        )
    )
