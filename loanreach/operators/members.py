"""Filter monthly member snapshots and deduplicate the offices' rows to one per person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, struct

from loanreach.functions.dates import validate_period, is_valid_period
from loanreach.functions.values import code, is_preapproved, is_set, safe_divide
from loanreach.operators.ruts import filter_valid_ruts, with_rut


def select_members(
    members: DataFrame,
    period: int,
    segments: Sequence[str] | None = None,
    preapproved: bool = False,
) -> DataFrame:
    """Return a period's rows, optionally filtered by segment and pre-approval."""
    selected = members.where(col("periodo") == validate_period(period))
    if segments is not None:
        selected = selected.where(
            code("segmento").isin([code(lit(segment)) for segment in segments])
        )
    return selected.where(col("preaprobado") > 0) if preapproved else selected


def list_snapshot_periods(members: DataFrame) -> list[int]:
    """Return the distinct valid periods, sorted. Safe to collect, as there is at most one per calendar month."""
    periods = members.select("periodo").where(is_valid_period("periodo")).distinct()
    return sorted(row.periodo for row in periods.collect())


def deduplicate_people(members: DataFrame, any_row: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by period and person, keeping the segment, credit limit and office of the top-ranked row.

    Rows are ranked by lowest office, then highest limit, then lowest segment code, each with nulls last.
    The flag columns named in ``any_row`` are kept, and are true if set on any of the person's rows.
    """
    sort_key = struct(
        isnull("oficina"),
        "oficina",
        isnull("preaprobado"),
        (-col("preaprobado").cast("bigint")).alias("negated_limit"),
        isnull("segmento"),
        code("segmento").alias("segment"),
    )
    people = (
        filter_valid_ruts(members, "afiliado_rut")
        .groupBy("periodo", "rut")
        .agg(
            F.min(sort_key).alias("winner"),
            count("*").alias("n_rows"),
            *[bool_or(is_set(flag)).alias(flag) for flag in any_row],
        )
    )
    credit_limit = (-col("winner.negated_limit")).cast("int").alias("preaprobado")
    return people.select(
        "periodo",
        "rut",
        "winner.segment",
        credit_limit,
        "winner.oficina",
        "n_rows",
        *any_row,
    )


def get_unidentified_members(members: DataFrame) -> DataFrame:
    """Return rows with an invalid RUT in the ``deduplicate_people`` schema. Each counts as a separate member."""
    return (
        with_rut(members, "afiliado_rut")
        .where(col("rut").isNull())
        .select(
            "periodo",
            "rut",
            code("segmento").alias("segment"),
            "preaprobado",
            "oficina",
            lit(1).alias("n_rows"),
        )
    )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return all members: deduplicated people plus the rows without a valid RUT."""
    return deduplicate_people(members).unionByName(get_unidentified_members(members))


def summarize_segments(members: DataFrame) -> DataFrame:
    """Count rows, people and pre-approved people per period and segment, as reported by the offices."""
    people = (
        with_rut(members, "afiliado_rut")
        .groupBy("periodo", code("segmento").alias("segment"), "rut")
        .agg(count("*").alias("n_rows"), bool_or(is_preapproved()).alias("preapproved"))
    )
    segments = people.groupBy("periodo", "segment").agg(
        F.sum("n_rows").alias("n_rows"),
        count("rut").alias("n_people"),
        count_if(col("preapproved") & col("rut").isNotNull()).alias("n_preapproved"),
    )
    return segments.withColumn(
        "preapproved_share", safe_divide("n_preapproved", "n_people")
    )
