"""Jobs that initialize, load and back up a stored reporting database, and erase personal data from it.

A database is a directory of stored tables. Pass it as ``data_dir`` to read from it in any job, and as
``output_dir`` to update it in a job that writes tables.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from loanreach.operators import erasure
from loanreach.operators.conformance import (
    line_text,
    parse_lines_for_reuse,
    route_lines,
)
from loanreach.operators.exclusions import get_distinct_ruts
from loanreach.operators.frames import union_by_name
from loanreach.plans import engagement, loading, targeting
from loanreach.session import run_concurrently
from loanreach.sources.backups import require_same_rows, restore_backup, write_backup
from loanreach.sources.declared import DECLARED_TABLES
from loanreach.sources.inputs import INPUT_SCHEMAS, Inputs
from loanreach.sources.scratch import leaves_no_scratch, literal_table, materialize
from loanreach.sources.store import Outputs

log = logging.getLogger(__name__)

# Tables with no primary key or identity column, loaded by appending export lines.
GROWING_TABLES = (
    "members",
    "members_on_leave",
    "members_deceased",
    "blacklist",
    "activity",
)

TARGETING_TABLES = (
    "members",
    *targeting.CASCADE_TABLES.values(),
    "campaigns",
    "activity",
)


def database_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: tuple[str, ...] = (),
) -> DataFrame:
    """Copy the given input tables into the database unchanged and return their row counts.

    Defaults to all available inputs except ``export_lines``. Existing tables are not overwritten.
    """
    inputs = Inputs(spark, data_dir)
    database = Outputs(spark, output_dir)
    names = tables or [
        name for name in INPUT_SCHEMAS if name != "export_lines" and inputs.has(name)
    ]
    targets = run_concurrently(
        spark, [partial(loading.stored_copy, inputs, database, name) for name in names]
    )
    return union_by_name(
        table.read().agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, table in zip(names, targets, strict=True)
    )


@leaves_no_scratch
def database_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid export lines to the five tables without a primary key and return rejected line counts.

    Each table commits a ``line_id`` watermark together with its rows, so no line is appended twice. Invalid
    lines are written to ``<table>_rejected_lines``. A missing table is initialized from its input table.
    """
    inputs = Inputs(spark, data_dir)
    database = Outputs(spark, output_dir)
    lines = inputs.read("export_lines")
    max_line_id = lines.agg(F.max("line_id")).first()[0]

    def filter_after(df: DataFrame, watermark: int | None) -> DataFrame:
        return df if watermark is None else df.where(col("line_id") > watermark)

    watermarks = [database.table(name).sequence for name in GROWING_TABLES]
    pending = filter_after(lines, None if None in watermarks else min(watermarks))
    lines_by_table, _ = route_lines(
        pending.where(col("table_name").isin(*GROWING_TABLES))
    )

    def load_table(name: str) -> DataFrame:
        target = loading.stored_copy(inputs, database, name)
        rejected = database.table(f"{name}_rejected_lines")
        Inputs(spark, database.folder).check(name)
        parsed = parse_lines_for_reuse(
            filter_after(lines_by_table[name], target.sequence), DECLARED_TABLES[name]
        )
        invalid = filter_after(
            parsed.where(isnotnull("problem")), rejected.sequence
        ).select(*lines.columns, "problem")
        for table, df in (
            (rejected, invalid),
            (target, parsed.where(isnull("problem")).to(target.read().schema)),
        ):
            if not table.exists() or (
                max_line_id is not None and not table.has_applied(max_line_id)
            ):
                table.append(df, max_line_id)
        return rejected.read()

    rejected_lines = union_by_name(
        run_concurrently(spark, [partial(load_table, name) for name in GROWING_TABLES])
    )
    return rejected_lines.groupBy("table_name", "problem").agg(
        count("*").alias("n_lines")
    )


def database_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a database, load the exports and refresh the blacklist, reporting eligibility after each stage.

    Each summary is appended to ``eligibility_by_stage`` before the next stage begins, so a rerun resumes
    after the last recorded stage and returns the same rows.
    """
    database = Outputs(spark, output_dir)
    stages = {
        "start": partial(
            database_start, spark, data_dir, database.folder, tables=TARGETING_TABLES
        ),
        "loaded": partial(database_load, spark, data_dir, database.folder),
        "refreshed": partial(
            engagement.blacklist_refresh, spark, database.folder, database.folder
        ),
    }
    report = database.table("eligibility_by_stage")
    for stage_index, (stage, run_stage) in enumerate(stages.items()):
        if not report.has_applied(stage_index):
            run_stage()
            summary = targeting.eligibility_summary(spark, database.folder)
            report.append(summary.select(lit(stage).alias("stage"), "*"), stage_index)
    return report.read()


def database_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the 13 declared tables as text, verify that they restore to the same rows, and return those rows.

    ``data_dir`` is either a database or contains exports, which are first loaded into one under ``database``. The
    backup is written to ``backups/version=<n>`` and the restored database to ``restored/version=<n>``.
    """
    outputs = Outputs(spark, output_dir)
    database = Outputs(spark, data_dir)
    if Inputs(spark, data_dir).has("export_lines"):
        database = outputs.within("database")
        if not database.table(loading.RESTORE_REPORT).exists():
            loading.database_restore(spark, data_dir, database.folder)
    backup_dir = outputs.new_version("backups")
    restored = Outputs(spark, outputs.new_version("restored"))
    write_backup(database, backup_dir)
    restore_backup(backup_dir, restored)
    require_same_rows(database, restored)
    return union_by_name(
        restored.table(name)
        .read()
        .select(lit(name).alias("table_name"), line_text(table).alias("line_text"))
        for name, table in DECLARED_TABLES.items()
    )


@leaves_no_scratch
def person_erase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase people blacklisted with a null campaign ID from seven stored tables and return erasure counts.

    Their do-not-contact entries are retained, as are their loans with the RUT removed. A missing table is
    initialized from the input with the erasure applied, so their rows are never persisted. An existing table
    gets a new version. Jobs never delete the output of earlier runs, so erasure is complete only once the
    directories listed in ``folders_to_delete`` are removed; the job logs a warning while any remain.
    """
    inputs = Inputs(spark, data_dir)
    database = Outputs(spark, output_dir)
    ruts_to_erase = materialize(
        get_distinct_ruts(inputs.read("blacklist").where(isnull("camp_id")))
    )

    def erase_from_table(name: str) -> tuple:
        target = database.table(name)
        df = target.read() if target.exists() else inputs.read(name)
        before = erasure.count_erasure_scope(df, name, ruts_to_erase)
        if before.requested_rows or not target.exists():
            target.replace(erasure.erase_people(df, name, ruts_to_erase))
        after = erasure.count_erasure_scope(target.read(), name, ruts_to_erase)
        if after.requested_rows:
            raise RuntimeError(
                f"{target.path} still holds {after.requested_rows} rows of erased people"
            )
        return (
            name,
            before.n_rows,
            before.requested_rows,
            before.requested_people,
            after.n_rows,
            after.n_people,
        )

    counts = run_concurrently(
        spark, [partial(erase_from_table, name) for name in erasure.PERSON_COLUMNS]
    )
    stale_dirs = [
        (folder,)
        for name in erasure.PERSON_COLUMNS
        for folder in database.table(name).superseded_folders()
    ]
    to_delete = database.table("folders_to_delete")
    to_delete.replace(literal_table(spark, stale_dirs, "folder string"))
    if stale_dirs:
        log.warning(
            "%d earlier versions may still hold erased rows; they are listed in %s",
            len(stale_dirs),
            to_delete.path,
        )
    count_cols = [
        "rows_before",
        "rows_erased",
        "people_erased",
        "rows_after",
        "people_after",
    ]
    return literal_table(
        spark,
        counts,
        "table_name string, " + ", ".join(f"{name} bigint" for name in count_cols),
    )
