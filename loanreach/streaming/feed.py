"""Streaming jobs over the response feed.

State is maintained through aggregations. Partial aggregation before the shuffle prevents a large roster or
many duplicate rows from skewing work onto a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    date_sub,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from loanreach.functions.dates import explode_day_offsets, to_period
from loanreach.functions.values import is_set, safe_divide
from loanreach.operators.contacts import UNUSABLE_RUT
from loanreach.operators.exclusions import get_distinct_ruts
from loanreach.operators.feed import (
    FLAG_COLUMNS,
    get_campaign_events,
    decode_feed,
    filter_by_flags,
    get_person_events,
)
from loanreach.operators.ruts import with_rut
from loanreach.streaming.runner import FILES_PER_BATCH, StreamFlow, StreamRun

NO_ACTION_DATE = "no_action_date"

# Highest precedence first: a contact's stage is the first flag set on any of its rows.
STAGE_PRECEDENCE = ("unsubscribed", "bounced", "clicked", "opened", "sent")

# A roster triggers an alarm when a 7-day window has at least 20 sends and a bounce rate above 20%.
HEALTH_WINDOW_DAYS = 7
ALARM_MIN_SENT = 20
ALARM_ONE_BOUNCE_IN = 5

# Maximum gap in days between consecutive actions in the same session.
SESSION_GAP_DAYS = 3

# approx_top_k is exact up to this many distinct items, which covers over a thousand years of dates.
_EXACT_ITEMS = 1_000_000


def stream_activity_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Normalize and deduplicate events, including late arrivals, into ``events``, partitioned by month.

    Rows without a usable RUT or an action date go to ``events_quarantine``.
    """
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    events_table = runner.outputs.table("events", partition_by="action_month")
    quarantine_table = runner.outputs.table("events_quarantine")
    activity = runner.stream("activity")
    reason = when(isnull("rut"), UNUSABLE_RUT).when(
        isnull("action_date"), NO_ACTION_DATE
    )
    events = with_rut(decode_feed(activity), "ges_afiliado_rut").withColumn(
        "reason", reason
    )

    # current_timestamp is fixed per micro-batch, even on replay, so an event is new if and only if its
    # min and max seen_at are equal. Unlike dropDuplicates, this combines duplicates before the shuffle.
    dedupe_key = ["ges_nomina", "rut", "action_date", "send_date", *FLAG_COLUMNS]
    valid_events = events.where(isnull("reason")).withColumn(
        "seen_at", current_timestamp()
    )
    distinct_events = valid_events.groupBy(dedupe_key).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    new_events = distinct_events.where("is_new").select(
        *dedupe_key, to_period("action_date").alias("action_month")
    )

    rejected = events.where(isnotnull("reason")).select(*activity.columns, "reason")
    runner.run(
        StreamFlow(new_events, events_table), StreamFlow(rejected, quarantine_table)
    )
    return events_table.read().select(dedupe_key)


def stream_contact_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert each contact's funnel stage into ``contact_stages``. The result is independent of arrival order."""
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("contact_stages", key=["cmp_id", "rut", "channel"])
    stage_exprs = [when(bool_or(stage), stage) for stage in STAGE_PRECEDENCE]
    contacts = (
        get_campaign_events(runner.stream("activity"), runner.inputs.read("campaigns"))
        .groupBy(sink.key)
        .agg(
            coalesce(*stage_exprs, lit("none")).alias("stage"),
            F.min("send_date").alias("first_sent"),
            F.max("action_date").alias("last_action"),
            count("*").alias("n_rows"),
        )
    )
    runner.run(StreamFlow(contacts, sink))
    return sink.read()


def stream_roster_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert send, bounce and unsubscribe counts per roster and 7-day sliding window into ``roster_health``."""
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("roster_health", key=["ges_nomina", "window_start"])
    # Build windows from calendar days, because F.window boundaries would shift with the session time zone.
    dated_events = decode_feed(runner.stream("activity")).where(
        isnotnull("action_date")
    )
    exploded_events = dated_events.withColumn(
        "age", explode_day_offsets(HEALTH_WINDOW_DAYS)
    )
    window_counts = exploded_events.groupBy(
        "ges_nomina", date_sub("action_date", "age").alias("window_start")
    ).agg(*[count_if(flag).alias(flag) for flag in ("sent", "bounced", "unsubscribed")])
    sent = col("sent")
    bounced = col("bounced")
    alarm = (sent >= ALARM_MIN_SENT) & (bounced * ALARM_ONE_BOUNCE_IN > sent)
    health_metrics = window_counts.withColumns(
        {"bounce_rate": safe_divide(bounced, sent), "alarm": alarm}
    )
    runner.run(StreamFlow(health_metrics, sink))
    return sink.read()


def stream_unsubscribes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert people who have unsubscribed and are not yet on the blacklist into ``suppressions``."""
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("suppressions", key=["rut"])
    # The collect_set size is bounded by the number of rosters, regardless of a person's row count.
    unsubscribers = (
        get_person_events(filter_by_flags(runner.stream("activity"), "unsubscribed"))
        .groupBy("rut")
        .agg(
            F.min("action_date").alias("unsubscribed_on"),
            array_size(collect_set("ges_nomina")).cast("bigint").alias("n_rosters"),
        )
    )

    def upsert_suppressions(batch_df: DataFrame, epoch_id: int) -> None:
        blacklisted_ruts = get_distinct_ruts(runner.inputs.read("blacklist"))
        sink.append(batch_df.join(blacklisted_ruts, "rut", "left_anti"), epoch_id)

    runner.run(StreamFlow(unsubscribers, sink, upsert_suppressions))
    return sink.read()


def stream_engagement_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Sessionize each person's opens and clicks and upsert the result into ``sessions``.

    The state store holds daily row counts per person, so a micro-batch reads state only for the people it
    contains. A late event can merge two sessions, so all of a person's sessions are stored and replaced as
    one row. The number of sessions per person is bounded by the number of calendar days.
    """
    runner = StreamRun(spark, data_dir, output_dir, files_per_batch, follow)
    sink = runner.outputs.table("sessions", key=["rut"])
    actions = get_person_events(
        filter_by_flags(runner.stream("activity"), "opened", "clicked")
    ).where(isnotnull("action_date"))
    day_click_key = unix_date("action_date") * 2 + col("clicked").cast("int")
    counts = call_function(
        "approx_top_k", day_click_key, lit(_EXACT_ITEMS), lit(_EXACT_ITEMS)
    )
    exact_counts = when(size(counts) < _EXACT_ITEMS, counts).otherwise(
        raise_error("Too many days to count")
    )
    counts_by_person = actions.groupBy("rut").agg(
        sort_array(exact_counts).alias("tallies")
    )
    runner.run(
        StreamFlow(
            counts_by_person.select(
                "rut", _sessionize(col("tallies")).alias("sessions")
            ),
            sink,
        )
    )
    return sink.read().select("rut", inline("sessions"))


def _sessionize(sorted_counts: Column) -> Column:
    """Build a person's sessions from event counts keyed and sorted by ``2 * day + clicked``."""

    def update_sessions(sessions: Column, entry: Column) -> Column:
        day = date_from_unix_date(shiftright(entry["item"], 1))
        previous = try_element_at(sessions, lit(-1))
        is_same_session = is_set(
            datediff(day, previous["last_day"]) <= SESSION_GAP_DAYS
        )
        active_session = when(is_same_session, previous)
        session = struct(
            coalesce(active_session["first_day"], day).alias("first_day"),
            day.alias("last_day"),
            (zeroifnull(active_session["n_rows"]) + entry["count"]).alias("n_rows"),
            (
                zeroifnull(active_session["n_clicks"])
                + entry["count"] * entry["item"].bitwiseAND(1)
            ).alias("n_clicks"),
        )
        return array_append(
            F.slice(sessions, 1, size(sessions) - is_same_session.cast("int")), session
        )

    empty_sessions = array().cast(
        "array<struct<first_day: date, last_day: date, n_rows: bigint, n_clicks: bigint>>"
    )
    return aggregate(sorted_counts, empty_sessions, update_sessions)
