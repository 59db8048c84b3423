"""Append to stored tables while enforcing their declared schema and constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loanreach.operators.batches import ACCEPTED, validate_batches
from loanreach.operators.conformance import conform, parse_lines, parse_lines_for_reuse
from loanreach.operators.constraints import assign_identities
from loanreach.operators.numbering import add_running_total
from loanreach.operators.skew import join_lookup
from loanreach.sources.declared import DeclaredTable
from loanreach.sources.scratch import materialize
from loanreach.sources.store import StoredTable


def append_valid(
    valid_rows: DataFrame,
    table: DeclaredTable,
    target: StoredTable,
    sequence: int | None = None,
    order: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Append already validated rows and return them with any identity values, assigned in ``order``."""
    existing = target.read()
    rows_with_ids = assign_identities(valid_rows, table, existing, order)
    target.append(rows_with_ids.select(table.columns).to(existing.schema), sequence)
    return rows_with_ids


def append_checked(df: DataFrame, table: DeclaredTable, target: StoredTable) -> None:
    """Validate and append rows from any source, raising ``ValueError`` if any row violates the table declaration.

    Identity values are assigned in the sort order of the delivered columns.
    """
    if not target.exists():
        target.create(table.schema)
    conformed = materialize(
        conform(df.select(table.delivered_columns), table).drop("violations")
    )
    validation_results = validate_batches(
        conformed.withColumn("batch_id", lit(0)), table, target.read()
    )
    if failure := validation_results.where(col("status") != ACCEPTED).first():
        reason = (
            f"{failure.invalid_lines} of them aren't valid"
            if failure.invalid_lines
            else "a key is taken twice"
        )
        raise ValueError(
            f"{table.name} takes none of these {failure.n_lines} rows: {reason}"
        )
    append_valid(conformed, table, target, order=table.delivered_columns)


def append_batches(
    lines: DataFrame, table: DeclaredTable, target: StoredTable, ledger: StoredTable
) -> None:
    """Atomically append each batch of export lines that isn't yet recorded in ``ledger``.

    Validation results are written to the ledger before any rows are stored, so the next run can complete an
    interrupted one. Each batch is validated once; see ``find_late_arriving_lines`` for lines that arrive later.
    """
    if ledger.exists():
        if not target.has_applied(ledger.sequence):
            _store_accepted_batches(parse_lines(lines, table), table, target, ledger)
        lines = join_lookup(
            lines, ledger.read().select("batch_id"), "batch_id", "left_anti"
        )

    parsed = parse_lines_for_reuse(lines, table)
    existing = target.read()
    run_id = (ledger.sequence or 0) + 1
    n_accepted = when(col("status") == ACCEPTED, col("n_lines")).otherwise(0)
    validation_results = validate_batches(
        parsed, table, existing, F.max("line_id").alias("last_line_id")
    )
    ledger_entries = (
        add_running_total(validation_results, ["batch_id"], n_accepted, "rows_after")
        .withColumn("rows_after", col("rows_after") + existing.count())
        .withColumn("run", lit(run_id))
    )
    ledger.append(ledger_entries, run_id)
    _store_accepted_batches(parsed, table, target, ledger)


def _store_accepted_batches(
    parsed: DataFrame, table: DeclaredTable, target: StoredTable, ledger: StoredTable
) -> None:
    """Store the batches accepted in the ledger's latest run."""
    run_id = ledger.sequence
    accepted_batches = ledger.read().where(
        (col("run") == run_id) & (col("status") == ACCEPTED)
    )
    accepted_lines = join_lookup(
        parsed, accepted_batches.select("batch_id", "last_line_id"), "batch_id", "inner"
    )
    append_valid(
        accepted_lines.where(col("line_id") <= col("last_line_id")),
        table,
        target,
        run_id,
    )


def find_late_arriving_lines(
    lines: DataFrame, table: DeclaredTable, ledger: DataFrame
) -> DataFrame:
    """Return a table's lines that arrived after their batch was validated. Storing them would break atomicity."""
    table_lines = lines.where(col("table_name") == table.name)
    joined = join_lookup(
        table_lines, ledger.select("batch_id", "last_line_id"), "batch_id", "inner"
    )
    return joined.where(col("line_id") > col("last_line_id")).select(lines.columns)
