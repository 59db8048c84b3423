"""Jobs that run the stored validation rules against the cascade and log failures."""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanreach.functions.dates import period_start_date, shift_period
from loanreach.operators.cascade import LABEL_COLUMNS, FilterCascade
from loanreach.operators.members import list_snapshot_periods
from loanreach.operators.rules import build_error_log_entries, run_rules
from loanreach.plans.targeting import CASCADE_TABLES, read_cascade
from loanreach.sources.declared import VALIDATION_ERRORS
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import leaves_no_scratch, materialize
from loanreach.sources.store import Outputs


def closing_time(period: int) -> datetime:
    """Return midnight at the end of a period, used instead of the current time so that reruns log identical rows."""
    return datetime.combine(period_start_date(shift_period(period, 1)), time())


def check_cascade(
    inputs: Inputs, cascade: FilterCascade, labelled: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Run the stored rules against the labelled members and their raw source tables."""
    tables = {table: getattr(cascade, field) for field, table in CASCADE_TABLES.items()}
    tables["members"] = inputs.read("members")
    return run_rules(
        inputs.read("validation_rules"),
        labelled.select(*LABEL_COLUMNS),
        tables,
        periods,
    )


def _label_and_check(inputs: Inputs, periods: list[int]) -> DataFrame:
    cascade = read_cascade(inputs)
    labelled = cascade.label(inputs.read("members").where(col("periodo").isin(periods)))
    return check_cascade(
        inputs, cascade, materialize(labelled, partition_by=["periodo"]), periods
    )


def _append_new_errors(outputs: Outputs, entries: DataFrame) -> None:
    """Append entries not already in the error log, preserving duplicates produced by repeated rules."""
    error_log = outputs.table(VALIDATION_ERRORS.name)
    entries = entries.select(VALIDATION_ERRORS.columns)
    error_log.append(
        entries.exceptAll(error_log.read()) if error_log.exists() else entries
    )


@leaves_no_scratch
def validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run every stored rule against a month's cascade, and append failures to the error log."""
    run_at = run_at or closing_time(period)
    results = _label_and_check(Inputs(spark, data_dir), [period])
    _append_new_errors(
        Outputs(spark, output_dir), build_error_log_entries(results, run_at)
    )
    return results.drop("periodo")


@leaves_no_scratch
def validation_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_at: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Backfill the error log for missing periods, and return the findings for all periods.

    Findings are persisted, with separate code and count columns, before they are logged, so a
    restart doesn't revalidate their periods or log them twice.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    findings = outputs.table("validation_findings")
    processed = list_snapshot_periods(findings.read()) if findings.exists() else []
    pending = [
        period
        for period in list_snapshot_periods(inputs.read("members"))
        if period not in processed
    ]
    findings.append(build_error_log_entries(_label_and_check(inputs, pending), run_at))
    _append_new_errors(outputs, findings.read())
    return findings.read()
