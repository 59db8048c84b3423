"""Jobs that load text exports into the declared tables and export those tables as text."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from loanreach.operators import conformance
from loanreach.operators.conformance import (
    format_lines,
    parse_lines,
    parse_lines_for_reuse,
    route_lines,
    parse_valid_lines,
)
from loanreach.operators.constraints import DUPLICATE_KEY, flag_repeated_keys
from loanreach.operators.frames import union_by_name
from loanreach.operators.loads import (
    append_batches,
    append_checked,
    append_valid,
    find_late_arriving_lines,
)
from loanreach.operators.numbering import add_row_number
from loanreach.session import fork_session, run_concurrently
from loanreach.sources.declared import (
    CAMPAIGNS,
    DECLARED_TABLES,
    MEMBERS,
    DeclaredTable,
)
from loanreach.sources.exports import (
    read_export_files,
    read_table_files,
    write_export_files,
)
from loanreach.sources.files import Folder
from loanreach.sources.inputs import INPUT_SCHEMAS, Inputs
from loanreach.sources.scratch import empty_table, leaves_no_scratch, literal_table
from loanreach.sources.store import Outputs, StoredTable

log = logging.getLogger(__name__)

LOADED = "loaded"
RESTORE_REPORT = "restore_report"

# Marker file that records the source directory of a restore.
_RESTORE_SOURCE = "_restored_from"

# Possible outcomes for an export line, in order of precedence.
OUTCOMES = (
    conformance.UNKNOWN_TABLE,
    conformance.MALFORMED,
    conformance.BAD_VALUE,
    conformance.MISSING_REQUIRED,
    DUPLICATE_KEY,
    LOADED,
)


@leaves_no_scratch
def database_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the 13 declared tables from the exports and return line counts by table and outcome.

    Rejected lines are written to ``quarantine`` with their outcome. The counts are written last, to
    ``restore_report``; until then, a restore from the same directory resumes. Any other restore fails if one of
    the tables already exists.
    """
    outputs = Outputs(spark, output_dir)
    spark = fork_session(spark)
    observation = Observation()
    lines = Inputs(spark, data_dir).read("export_lines")
    quarantine = outputs.table("quarantine")
    report = outputs.table(RESTORE_REPORT)
    _claim_for_restore(outputs, data_dir, finished=report.exists())
    count_exprs = [
        count(when(col("table_name") == name, col("line_id"))).alias(name)
        for name in DECLARED_TABLES
    ]
    lines_by_table, unrouted = route_lines(lines.observe(observation, *count_exprs))

    def restore_table(table: DeclaredTable) -> DataFrame:
        flagged = flag_repeated_keys(
            parse_lines_for_reuse(lines_by_table[table.name], table), table
        )
        if not (target := outputs.table(table.name)).exists():
            valid = flagged.where(isnull("problem"))
            numbered = (
                add_row_number(valid, ["line_id"], table.identity)
                if table.identity
                else valid
            )
            target.replace(numbered.select(table.columns))
        return flagged.where(isnotnull("problem")).select(*lines.columns, "problem")

    # Tables with a primary key or identity column need the most steps, so schedule them first.
    tables = sorted(
        DECLARED_TABLES.values(), key=lambda table: not (table.key or table.identity)
    )
    rejected = run_concurrently(
        spark, [partial(restore_table, table) for table in tables]
    )
    quarantine.replace(
        union_by_name([unrouted, *rejected])
        .withColumnRenamed("problem", "outcome")
        .hint("rebalance")
    )
    report.replace(_count_outcomes(observation.get, quarantine.read()))
    return report.read()


def _claim_for_restore(outputs: Outputs, source: str, finished: bool) -> None:
    folder = Folder(outputs.spark, outputs.folder)
    previous_source = (
        folder.read_text(_RESTORE_SOURCE) if folder.has(_RESTORE_SOURCE) else None
    )
    if previous_source == source and not finished:
        return
    if existing := [name for name in DECLARED_TABLES if outputs.table(name).exists()]:
        raise FileExistsError(
            f"{outputs.folder} already holds the tables {', '.join(existing)}"
        )
    if previous_source is not None:
        raise FileExistsError(
            f"{outputs.folder} is being restored from {previous_source}"
        )
    folder.publish_text(_RESTORE_SOURCE, source)


def _count_outcomes(n_lines: dict[str, int], quarantine: DataFrame) -> DataFrame:
    """Count lines by table and outcome. Totals come from ``n_lines``, or from the quarantine for undeclared tables."""
    declared_counts = literal_table(
        quarantine.sparkSession, n_lines.items(), "table_name string, n_lines bigint"
    )
    is_undeclared = (col("outcome") == conformance.UNKNOWN_TABLE) & isnotnull("line_id")
    df = union_by_name(
        [
            declared_counts,
            quarantine.select(
                "table_name", "outcome", is_undeclared.cast("bigint").alias("n_lines")
            ),
        ]
    )
    return df.groupBy("table_name").agg(
        F.sum("n_lines").alias("n_lines"),
        *[
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
            if outcome != LOADED
        ],
        (F.sum("n_lines") - count("outcome")).alias(LOADED),
    )


def stored_copy(inputs: Inputs, outputs: Outputs, name: str) -> StoredTable:
    """Return a stored table, initializing it on first use from the matching input table, or empty if there is none."""
    target = outputs.table(name)
    if not target.exists():
        if name in INPUT_SCHEMAS or inputs.has(name):
            target.replace(inputs.read(name))
        else:
            target.create(DECLARED_TABLES[name].schema)
    return target


@leaves_no_scratch
def table_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "contacts",
) -> DataFrame:
    """Append each incoming batch to a table atomically and return the status of every batch.

    Statuses are recorded in ``<table>_batches``, and a recorded batch is never loaded again. Lines that
    arrive after their batch was processed are quarantined in ``<table>_late_lines``. They count toward the
    batch's ``n_lines``, and its status gets the suffix ``_with_late_lines``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = DECLARED_TABLES[table_name]
    lines = inputs.read("export_lines")
    batch_log = outputs.table(f"{table_name}_batches")
    quarantine = outputs.table(f"{table_name}_late_lines")
    if (
        batch_log.exists()
        and not (
            late_lines := find_late_arriving_lines(lines, table, batch_log.read())
        ).isEmpty()
    ):
        quarantine.append(
            late_lines.subtract(quarantine.read())
            if quarantine.exists()
            else late_lines
        )
        log.warning(
            "Some lines came after their batch was judged, and are set aside in %s",
            quarantine.path,
        )
    append_batches(lines, table, stored_copy(inputs, outputs, table_name), batch_log)

    report = batch_log.read().drop("run", "last_line_id")
    if not quarantine.exists():
        return report
    column_updates = {
        "n_lines": col("n_lines") + zeroifnull("count"),
        "status": concat_ws("_", "status", when(col("count") > 0, "with_late_lines")),
    }
    with_late_counts = report.join(
        quarantine.read().groupBy("batch_id").count(), "batch_id", "left"
    )
    return with_late_counts.withColumns(column_updates).drop("count")


def identity_assign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming campaigns with sequential IDs following the existing ones, and return the new campaigns.

    The table records a ``line_id`` watermark, so subsequent runs process only newer lines.
    """
    inputs = Inputs(spark, data_dir)
    target = stored_copy(inputs, Outputs(spark, output_dir), CAMPAIGNS.name)
    lines = inputs.read("export_lines").where(col("table_name") == CAMPAIGNS.name)
    if target.sequence is not None:
        lines = lines.where(col("line_id") > target.sequence)
    max_line_id = lines.agg(F.max("line_id")).first()[0]
    new_campaigns = append_valid(
        parse_valid_lines(lines, CAMPAIGNS), CAMPAIGNS, target, max_line_id
    )
    return new_campaigns.select("line_id", "cmp_id", "cmp_nombre", "cmp_fecha_inicio")


def period_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reload: tuple[int, ...] = (202403,),
    clear: tuple[int, ...] = (202310,),
) -> DataFrame:
    """Overwrite member snapshot partitions in ``reload`` from exports, truncate those in ``clear`` and keep the rest."""
    inputs = Inputs(spark, data_dir)
    snapshots = Outputs(spark, output_dir).table(
        "member_snapshots", partition_by="periodo"
    )
    members = inputs.read("members").select(MEMBERS.columns)
    if not snapshots.exists():
        snapshots.replace(members)
    incoming = parse_valid_lines(inputs.read("export_lines"), MEMBERS).to(
        members.schema
    )
    snapshots.replace_partitions(
        incoming.where(col("periodo").isin(list(reload))), reload
    )
    snapshots.replace_partitions(empty_table(spark, members.schema), clear)
    return snapshots.read()


def scan_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "placements",
) -> DataFrame:
    """Read a directory of export text files as a declared table, quarantining invalid lines in ``set_aside``."""
    table = DECLARED_TABLES[table_name]
    parsed = parse_lines(read_export_files(spark, data_dir, table_name), table)
    rejected = parsed.where(col("problem").isNotNull()).select(
        "line_id", "file_line", "problem"
    )
    Outputs(spark, output_dir).table("set_aside").replace(rejected)
    return parsed.where(col("problem").isNull()).select(
        "line_id", *table.delivered_columns
    )


@leaves_no_scratch
def load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "contacts",
    file_format: str = "csv",
) -> DataFrame:
    """Atomically append a directory of CSV, JSON, Parquet or ORC files to a declared table."""
    table = DECLARED_TABLES[table_name]
    target = Outputs(spark, output_dir).table(table_name)
    append_checked(read_table_files(spark, data_dir, table, file_format), table, target)
    return target.read()


@leaves_no_scratch
def table_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "contacts",
) -> DataFrame:
    """Export a table to text files using its declared types and return row counts by outcome.

    Accepts any declared table, raw or from a stored database. Files are written to ``exports/<table>/version=<n>``.
    Rows that violate the declared schema or can't be represented in the format go to ``<table>_not_exported``.
    """
    outputs = Outputs(spark, output_dir)
    df = Inputs(spark, data_dir).read(table_name)
    lines = format_lines(df, DECLARED_TABLES[table_name])
    write_export_files(
        lines.where(col("problem").isNull()),
        outputs.new_version(f"exports/{table_name}"),
    )
    rejected = lines.where(col("problem").isNotNull()).select("rejected.*", "problem")
    outputs.table(f"{table_name}_not_exported").replace(rejected)
    outcome = coalesce("problem", lit("exported")).alias("outcome")
    return literal_table(
        spark, lines.groupBy(outcome).count().collect(), "outcome string, n_rows bigint"
    )
