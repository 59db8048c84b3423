"""Streaming jobs for loan attribution and click-to-loan matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from loanreach.functions.dates import (
    MICROS_PER_DAY,
    explode_day_offsets,
    micros,
    to_period,
)
from loanreach.functions.values import sum_money
from loanreach.operators.attribution import credit_loans, attributable_loans
from loanreach.operators.feed import filter_by_flags, get_person_events
from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize
from loanreach.streaming.runner import FILES_PER_BATCH, StreamFlow, StreamRun

# A loan is late if it arrives more than this many days after it was placed.
LATE_AFTER_DAYS = 7

# A loan matches a click if it is placed on the day of the click or up to this many days later.
CLICK_WINDOW_DAYS = 7


def stream_loan_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Attribute new loans to contacts and update ``daily_credit`` totals by placement date, campaign and channel."""
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("daily_credit")
    group_key = ["placed_on", "cmp_id", "channel"]

    def update_totals(batch_df: DataFrame, epoch_id: int) -> None:
        loans = materialize(batch_df)
        credited_loans = credit_loans(
            loans, runner.inputs.read("contacts"), incremental=True
        )
        is_late = (
            micros("loaded_at") - micros("placed_at") > LATE_AFTER_DAYS * MICROS_PER_DAY
        )
        metrics = credited_loans.select(
            col("placed_at").cast("date").alias("placed_on"),
            "contact.cmp_id",
            "contact.channel",
            lit(1).alias("n_loans"),
            "net_amount",
            when(is_late, 1).otherwise(0).alias("n_late"),
        )
        if sink.exists():
            metrics = metrics.unionByName(sink.read())
        totals = metrics.groupBy(group_key).agg(
            F.sum("n_loans").alias("n_loans"),
            sum_money("net_amount").alias("net_amount"),
            F.sum("n_late").alias("n_late"),
        )
        sink.replace(totals, epoch_id)

    placed_loans = runner.stream("loans").where(isnotnull("placed_at"))
    runner.run(
        StreamFlow(
            placed_loans.select("rut", "placed_at", "loaded_at", "net_amount"),
            sink,
            update_totals,
        )
    )
    return sink.read()


def stream_click_to_loan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append loans placed within a week after a click to ``click_loans``, regardless of arrival order.

    Both inputs are buffered in ``clicks_and_loans``, partitioned by month; each micro-batch reads only the months in
    its join window. Unlike a stream-stream join, these batch joins handle skew from people with many loans.
    """
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("click_loans")
    buffer = runner.outputs.table("clicks_and_loans", partition_by="month")
    is_click = isnull("loan_id")
    click_key = ["rut", "day", "ges_nomina"]

    def append_matches(batch_df: DataFrame, epoch_id: int) -> None:
        events = materialize(
            batch_df.distinct().withColumn("delivery", lit(epoch_id).cast("bigint"))
        )
        if not buffer.has_applied(epoch_id):
            buffer.append(events.withColumn("month", to_period("day")), epoch_id)
        history = buffer.read().where(
            col("month").isin(_get_periods_in_window(events))
            & (col("delivery") < epoch_id)
        )
        existing_clicks = history.where(is_click).select(click_key).distinct()
        new_clicks = (
            events.where(is_click)
            .select(click_key)
            .join(existing_clicks, click_key, "left_anti")
        )
        matches = [
            _match_loans_to_clicks(history.where(~is_click), new_clicks),
            _match_loans_to_clicks(
                events.where(~is_click), existing_clicks.union(new_clicks)
            ),
        ]
        sink.append(union_by_name(matches), epoch_id)

    clicks = get_person_events(
        filter_by_flags(runner.stream("activity"), "clicked")
    ).withColumnRenamed("action_date", "day")
    loans = attributable_loans(runner.stream("loans")).select(
        "rut", col("placed_at").cast("date").alias("day"), "loan_id"
    )
    runner.run(
        StreamFlow(
            union_by_name([clicks.select(click_key).dropna(), loans]),
            sink,
            append_matches,
        )
    )
    return sink.read()


def _get_periods_in_window(df: DataFrame) -> list[int]:
    """Return the periods within a week of any ``day`` in ``df``. Collects at most one row per calendar month."""
    boundary_periods = [
        to_period(date_add("day", offset))
        for offset in (-CLICK_WINDOW_DAYS, CLICK_WINDOW_DAYS)
    ]
    return [
        row[0]
        for row in df.select(explode(array(boundary_periods))).distinct().collect()
    ]


def _match_loans_to_clicks(loans: DataFrame, clicks: DataFrame) -> DataFrame:
    exploded_clicks = clicks.withColumn(
        "days_to_loan", explode_day_offsets(CLICK_WINDOW_DAYS + 1)
    )
    click_lookup = exploded_clicks.withColumns(
        {"click_date": col("day"), "day": date_add("day", "days_to_loan")}
    )
    matched = join_lookup(
        loans.select("loan_id", "rut", "day"), click_lookup, ["rut", "day"], "inner"
    )
    return matched.select("loan_id", "ges_nomina", "click_date", "rut", "days_to_loan")
