"""Track changes to people across monthly snapshots.

These operators work on one row per period and person, so a window partitioned by person is bounded by the
number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanreach.functions.dates import (
    next_period,
    is_valid_period,
    period_start,
    shift_period,
)
from loanreach.functions.values import is_preapproved, is_set
from loanreach.operators.members import deduplicate_people

_STATE_COLUMNS = ("segment", "preapproved")


def compare_month_over_month(
    people: DataFrame, state: Column, periods: Sequence[int]
) -> DataFrame:
    """Return ``(periodo, rut, before, after)`` for each of ``periods`` whose previous month is also included.

    ``before`` and ``after`` hold the ``state`` struct, or null if the person is absent that month.
    """
    comparable_periods = [
        period for period in periods if shift_period(period, -1) in periods
    ]
    window = Window.partitionBy("rut").orderBy("periodo")
    next_month = next_period("periodo")
    states = people.where(is_valid_period("periodo")).select(
        "rut",
        "periodo",
        when(
            lag(next_month).over(window) == col("periodo"), lag(state).over(window)
        ).alias("before"),
        state.alias("after"),
        lead("periodo").over(window).eqNullSafe(next_month).alias("continues"),
    )
    current_row = struct("periodo", "before", "after")
    exit_row = struct(
        when(~col("continues"), next_month).alias("periodo"),
        col("after").alias("before"),
        lit(None).alias("after"),
    )
    return states.select("rut", inline(array(current_row, exit_row))).where(
        col("periodo").isin(comparable_periods)
    )


def count_segment_moves(members: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Count the people who joined, left, stayed in or moved between segments, per month."""
    from_segment = col("before.segment")
    to_segment = col("after.segment")
    movement = (
        when(isnull("before"), "joined")
        .when(isnull("after"), "left")
        .when(from_segment.eqNullSafe(to_segment), "stayed")
        .otherwise("moved")
    )
    by_movement = compare_month_over_month(
        deduplicate_people(members), struct("segment"), periods
    ).groupBy(
        "periodo",
        movement.alias("movement"),
        from_segment.alias("from_segment"),
        to_segment.alias("to_segment"),
    )
    return by_movement.agg(count("*").alias("n_people"))


def find_eligibility_changes(
    labelled_members: DataFrame, periods: Sequence[int]
) -> DataFrame:
    """Return the people who gained or lost eligibility, with the exclusion reason from the ineligible month."""
    people = labelled_members.where(col("rut").isNotNull())
    comparisons = compare_month_over_month(
        people, struct("eligible", "filter_name"), periods
    )
    return comparisons.where(
        is_set("before.eligible") != is_set("after.eligible")
    ).select(
        "periodo",
        "rut",
        when(col("after.eligible"), "gained").otherwise("lost").alias("direction"),
        coalesce("before.filter_name", "after.filter_name", lit("not_member")).alias(
            "reason"
        ),
    )


def _get_monthly_states(members: DataFrame) -> DataFrame:
    people = deduplicate_people(members.where(is_valid_period("periodo")))
    return people.select(
        "periodo", "rut", "segment", is_preapproved().alias("preapproved")
    )


def compute_snapshot_fingerprints(members: DataFrame) -> dict[int, int]:
    """Return a fingerprint per valid period, in order, that detects row changes in that or any earlier period."""
    row_hash = xxhash64(
        to_json(struct("periodo", "afiliado_rut", "segmento", "preaprobado", "oficina"))
    )
    # Safe to collect: there is at most one row per calendar month.
    hash_sums = (
        members.where(is_valid_period("periodo"))
        .groupBy("periodo")
        .agg(F.sum(row_hash.cast("decimal(28,0)")))
        .collect()
    )
    fingerprints, running_sum = {}, 0
    for period, hash_sum in sorted(hash_sums):
        running_sum += int(hash_sum)
        fingerprints[period] = (period << 64) + running_sum % 2**64
    return fingerprints


def build_history(members: DataFrame, end_period: int) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a person's consecutive months with the same segment and pre-approval."""
    states = _get_monthly_states(members.where(col("periodo") <= end_period))
    # Gaps and islands: month minus rank is constant across a person's consecutive months in the same state.
    rank = row_number().over(
        Window.partitionBy("rut", *_STATE_COLUMNS).orderBy("periodo")
    )
    islands = states.withColumn("run", add_months(period_start("periodo"), -rank))
    intervals = islands.groupBy("rut", *_STATE_COLUMNS, "run").agg(
        F.min("periodo").alias("valid_from"),
        F.max("periodo").alias("valid_to"),
        count("*").alias("n_periods"),
    )
    return _format_history(intervals, end_period)


def extend_history(history: DataFrame, members: DataFrame, period: int) -> DataFrame:
    """Merge a later period into the history. Only intervals ending in the previous month are shuffled."""
    is_adjacent = col("valid_to") == shift_period(period, -1)
    intervals = history.drop("is_current")
    updates = _get_monthly_states(members.where(col("periodo") == period)).withColumns(
        {"valid_from": col("periodo"), "valid_to": col("periodo"), "n_periods": lit(1)}
    )
    merged = (
        intervals.where(is_adjacent)
        .unionByName(updates.drop("periodo"))
        .groupBy("rut", *_STATE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("n_periods").alias("n_periods"),
        )
    )
    return _format_history(intervals.where(~is_adjacent).unionByName(merged), period)


def _format_history(intervals: DataFrame, latest_period: int) -> DataFrame:
    return intervals.select(
        "rut",
        "valid_from",
        "valid_to",
        *_STATE_COLUMNS,
        col("n_periods").cast("int"),
        (col("valid_to") == latest_period).alias("is_current"),
    )
