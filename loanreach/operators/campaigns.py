"""Transformations for campaign schedules, channels, rosters and audiences."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from loanreach.functions.dates import int_date, to_period
from loanreach.functions.values import code, is_set
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.operators.skew import join_lookup

# Maps each channel to its campaign columns: (enabled flag, roster id).
CHANNEL_COLUMNS = {
    "SMS": ("cmp_canal_sms", "nomina_sms"),
    "MAIL": ("cmp_canal_mail", "nomina_mail"),
    "CALL": ("cmp_canal_call", "nomina_call"),
}


def with_dates(campaigns: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, null where the source value is missing or unparseable."""
    dates = {
        "start_date": int_date("cmp_fecha_inicio"),
        "end_date": int_date("cmp_fecha_termino"),
    }
    return campaigns.withColumns(dates)


def active_on(campaigns: DataFrame, day: date) -> DataFrame:
    """Return the campaigns active on ``day``. A null date is unbounded; an unparseable one excludes the campaign."""
    started = col("cmp_fecha_inicio").isNull() | (col("start_date") <= day)
    not_ended = col("cmp_fecha_termino").isNull() | (col("end_date") >= day)
    return with_dates(campaigns).where(started & not_ended)


def starting_on(campaigns: DataFrame, day: date) -> DataFrame:
    return campaigns.where(int_date("cmp_fecha_inicio") == day)


def starting_in(campaigns: DataFrame, period: int) -> DataFrame:
    return campaigns.where(to_period(int_date("cmp_fecha_inicio")) == period)


def campaign_concepts(campaigns: DataFrame) -> DataFrame:
    """Return ``(cmp_id, concept)`` for the campaigns that have a concept."""
    return campaigns.select("cmp_id", code("cmp_concepto").alias("concept")).dropna()


def explode_channels(campaigns: DataFrame) -> DataFrame:
    """Explode each campaign into one row per channel, adding ``channel``, ``enabled`` and ``roster_id``."""
    channel_structs = [
        struct(
            lit(name).alias("channel"),
            is_set(flag).alias("enabled"),
            col(roster).alias("roster_id"),
        )
        for name, (flag, roster) in CHANNEL_COLUMNS.items()
    ]
    return campaigns.select("*", inline(array(channel_structs)))


def is_channel_enabled(channel: Column) -> Column:
    """Return whether the given channel code is enabled for a campaign row."""
    flags = [
        when(channel == name, col(flag)) for name, (flag, _) in CHANNEL_COLUMNS.items()
    ]
    return is_set(coalesce(*flags))


def campaign_rosters(campaigns: DataFrame) -> DataFrame:
    """Return ``(ges_nomina, cmp_id, channel)`` for every campaign channel with a roster id, enabled or not."""
    with_roster = explode_channels(campaigns).where(col("roster_id").isNotNull())
    return with_roster.select(col("roster_id").alias("ges_nomina"), "cmp_id", "channel")


def enabled_channels(campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per campaign and enabled channel, with the lowest matching id from the channel dimension."""
    channel_ids = channels.groupBy(code("can_nombre").alias("channel")).agg(
        F.min("can_id").alias("can_id")
    )
    enabled = explode_channels(campaigns).where("enabled")
    return enabled.join(channel_ids, "channel", "left").select(
        "cmp_id", "channel", "can_id", "roster_id"
    )


def build_roster(
    eligible: DataFrame, campaigns: DataFrame, months_ahead: int = 0
) -> DataFrame:
    """Build one row per campaign, enabled channel and audience member, using the contact table's key columns.

    A campaign's audience is the people who are eligible ``months_ahead`` months before it starts.
    """
    audience_period = to_period(add_months(int_date("cmp_fecha_inicio"), -months_ahead))
    enabled = explode_channels(campaigns).where("enabled")
    campaign_channels = enabled.select(
        audience_period.alias("periodo"), "cmp_id", "channel"
    )
    return join_lookup(eligible, campaign_channels, "periodo", "inner").select(
        col("cmp_id").alias("gst_cmp_id"),
        col("rut").cast("string").alias("gst_nom_rut"),
        col("channel").alias("gst_canal"),
        "segment",
    )


def reconcile_roster_sizes(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compare each campaign's planned audience size with the number of distinct people in its contacts."""
    per_campaign = filter_valid_ruts(contacts, "gst_nom_rut").groupBy(
        col("gst_cmp_id").alias("cmp_id")
    )
    actual = per_campaign.agg(count_distinct("rut").alias("actual"))
    planned = campaigns.select("cmp_id", col("cmp_cant_nomina").alias("planned"))
    difference = col("actual") - col("planned")
    status = (
        when(difference == 0, "match")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
        .otherwise("unplanned")
    )
    joined = planned.join(actual, "cmp_id", "left").fillna(0, ["actual"])
    return joined.withColumns({"difference": difference, "status": status})
