"""Process the providers' raw delivery and response feed, which references rosters but not campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from loanreach.functions.dates import int_date
from loanreach.functions.values import is_set, safe_divide
from loanreach.operators.campaigns import campaign_rosters
from loanreach.operators.contacts import UNUSABLE_RUT
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import join_lookup

# Maps each event type to its flag column in the raw feed.
FLAG_COLUMNS = {
    "sent": "ges_envio",
    "bounced": "ges_rebotado",
    "opened": "ges_abierto",
    "clicked": "ges_click",
    "unsubscribed": "ges_desuscrito",
}

UNKNOWN_ROSTER = "unknown_roster"


def decode_feed(activity: DataFrame) -> DataFrame:
    """Add ``action_date`` (null if unparseable), ``send_date``, and a boolean column per flag."""
    dates = {
        "action_date": int_date("ges_fecha_accion"),
        "send_date": col("ges_fecha_envio"),
    }
    return activity.withColumns(
        dates | {name: is_set(column) for name, column in FLAG_COLUMNS.items()}
    )


def get_person_events(activity: DataFrame) -> DataFrame:
    """Return the decoded feed rows that have a valid RUT, added as ``rut``."""
    return filter_valid_ruts(decode_feed(activity), "ges_afiliado_rut")


def get_campaign_events(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join person events to campaigns on roster, returning one row per event, ``cmp_id`` and ``channel``."""
    return join_lookup(
        get_person_events(activity), campaign_rosters(campaigns), "ges_nomina", "inner"
    )


def build_contact_records(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Map feed rows to contact records, ready to be merged."""
    return get_campaign_events(activity, campaigns).select(
        "cmp_id",
        "rut",
        "channel",
        col("send_date").cast("timestamp_ntz").alias("gst_fecha"),
        col("sent").alias("gst_enviado"),
        when(col("bounced"), 0)
        .when(col("sent"), 1)
        .cast("smallint")
        .alias("gst_recibido"),
        col("opened").alias("gst_abierto"),
        col("clicked").alias("gst_click"),
        col("unsubscribed").alias("gst_desuscrito"),
    )


def find_unmatched_feed_rows(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the raw feed rows that can't be matched to a contact, with a ``reason`` column."""
    known_rosters = (
        campaign_rosters(campaigns)
        .select("ges_nomina")
        .distinct()
        .withColumn("known", lit(True))
    )
    reason = when(isnull("rut"), UNUSABLE_RUT).when(isnull("known"), UNKNOWN_ROSTER)
    joined = join_lookup(
        with_rut(activity, "ges_afiliado_rut"), known_rosters, "ges_nomina"
    )
    return joined.select(*activity.columns, reason.alias("reason")).where(
        col("reason").isNotNull()
    )


def filter_by_flags(activity: DataFrame, *flags: str) -> DataFrame:
    """Return the raw rows with any of ``flags`` set, using a filter that supports predicate pushdown."""
    return activity.where(" OR ".join(f"{FLAG_COLUMNS[flag]} != 0" for flag in flags))


def find_new_unsubscribers(
    blacklist: DataFrame, activity: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return a blacklist row for each unsubscribed (person, campaign, roster) that isn't already blacklisted."""
    join_keys = ["rut", "camp_id", "nomina_id"]
    opt_outs = (
        get_person_events(filter_by_flags(activity, "unsubscribed"))
        .select("rut", "ges_nomina")
        .distinct()
    )
    rosters = campaign_rosters(campaigns).drop("channel").distinct()
    entries = (
        join_lookup(opt_outs, rosters, "ges_nomina", "inner")
        .select("rut", "cmp_id", "ges_nomina")
        .toDF(*join_keys)
    )
    existing_entries = (
        filter_valid_ruts(blacklist, "afiliado_rut").select(join_keys).distinct()
    )
    return entries.join(existing_entries, join_keys, "left_anti").select(
        col("rut").cast("string").alias("afiliado_rut"),
        *join_keys[1:],
        lit(None).cast("string").alias("email"),
    )


def summarize_feed(activity: DataFrame) -> DataFrame:
    """Aggregate row counts, flag counts and mean days since sending, per roster and action date."""
    return (
        decode_feed(activity)
        .groupBy("ges_nomina", "action_date")
        .agg(
            count("*").alias("n_rows"),
            *[count_if(flag).alias(flag) for flag in FLAG_COLUMNS],
            avg(datediff("action_date", "send_date")).alias("mean_days"),
        )
    )


def compute_first_open_curve(activity: DataFrame) -> DataFrame:
    """Compute each roster's cumulative distribution of days from a recipient's earliest send to first open."""
    recipient_keys = ["ges_nomina", "rut"]
    events = get_person_events(activity)
    sends = (
        events.where(isnotnull("send_date"))
        .groupBy(recipient_keys)
        .agg(F.min("send_date").alias("sent_on"))
    )
    opens = (
        get_person_events(filter_by_flags(activity, "opened"))
        .select(*recipient_keys, "action_date")
        .distinct()
    )
    delay = datediff("action_date", "sent_on")
    first_opens = sends.join(opens, recipient_keys, "left").groupBy(recipient_keys)
    first_opens = first_opens.agg(F.min(when(delay >= 0, delay)).alias("days_after"))
    # Keep recipients who never opened (null delay) for now, so they count towards the denominator.
    delay_counts = first_opens.groupBy("ges_nomina", "days_after").agg(
        count("*").alias("openers")
    )
    cumulative_window = Window.partitionBy("ges_nomina").orderBy(
        asc_nulls_last("days_after")
    )
    roster_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        delay_counts.withColumn(
            "cumulative_openers", F.sum("openers").over(cumulative_window)
        )
        .withColumn(
            "cumulative_share",
            safe_divide("cumulative_openers", F.sum("openers").over(roster_window)),
        )
        .where(col("days_after").isNotNull())
    )
