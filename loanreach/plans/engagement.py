"""Engagement jobs: message delivery, contact state and recipient response."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanreach.operators import feed, pressure, sketches
from loanreach.operators.campaigns import reconcile_roster_sizes, starting_on
from loanreach.operators.compliance import find_breaches
from loanreach.operators.conformance import parse_valid_lines
from loanreach.operators.constraints import mark_requested
from loanreach.operators.contacts import (
    count_funnel,
    merge_records,
    unidentified_contacts,
    upsert_contacts,
)
from loanreach.operators.frames import union_by_name
from loanreach.operators.overlap import measure_overlap
from loanreach.session import run_concurrently
from loanreach.sources.declared import CONTACTS, PLACEMENTS
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import materialize
from loanreach.sources.store import Outputs


def activity_consolidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed to one contact per campaign, person and channel, and quarantine unmatched rows."""
    activity, campaigns = Inputs(spark, data_dir).read_all("activity", "campaigns")
    quarantine = Outputs(spark, output_dir).table("activity_set_aside")
    quarantine.replace(feed.find_unmatched_feed_rows(activity, campaigns))
    return merge_records(feed.build_contact_records(activity, campaigns))


def update_contact_state(
    outputs: Outputs,
    contacts: DataFrame,
    activity: DataFrame,
    campaigns: DataFrame,
    with_origin: bool = False,
) -> DataFrame:
    """Upsert contacts and feed rows into the stored ``contacts`` and return the result, optionally with ``origin``.

    Contacts that can't be merged are quarantined in ``contacts_set_aside``, which accumulates across runs because
    the merged table no longer contains them. Unmatched feed rows are written to ``activity_set_aside``.
    """
    target = outputs.table(CONTACTS.name)
    quarantine = outputs.table("contacts_set_aside")
    feed_records = feed.build_contact_records(activity, campaigns)
    merged = upsert_contacts(
        contacts, feed_records, target.read() if target.exists() else None
    )
    merged = materialize(merged) if with_origin else merged
    unidentified = unidentified_contacts(contacts)
    writes = [
        partial(
            quarantine.append,
            (
                unidentified.exceptAll(quarantine.read())
                if quarantine.exists()
                else unidentified
            ),
        ),
        partial(target.replace, merged.drop("origin")),
        partial(
            outputs.table("activity_set_aside").replace,
            feed.find_unmatched_feed_rows(activity, campaigns),
        ),
    ]
    if target.exists():
        # The contacts may be read from the table being overwritten, so persist the quarantined rows first.
        writes.pop(0)()
    run_concurrently(outputs.spark, writes)
    return merged if with_origin else target.read()


def contact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored contact state. Idempotent and independent of delivery order."""
    tables = Inputs(spark, data_dir).read_all("contacts", "activity", "campaigns")
    return update_contact_state(Outputs(spark, output_dir), *tables, with_origin=True)


def blacklist_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's unsubscribers to the do-not-contact list and persist it. Entries are never removed.

    This run's new entries are also written to ``blacklist_additions``.
    """
    entries, activity, campaigns = Inputs(spark, data_dir).read_all(
        "blacklist", "activity", "campaigns"
    )
    outputs = Outputs(spark, output_dir)
    target = outputs.table("blacklist")
    additions = outputs.table("blacklist_additions")
    # When input and output are the same database, the entries already come from the target table.
    if target.exists() and outputs.folder != data_dir:
        entries = entries.unionByName(
            target.read().select(entries.columns).exceptAll(entries)
        )
    additions.replace(feed.find_new_unsubscribers(entries, activity, campaigns))
    refreshed = union_by_name(
        [
            entries.withColumn("added", lit(False)),
            additions.read().withColumn("added", lit(True)),
        ]
    )
    target.replace(refreshed.drop("added"))
    return refreshed


def key_lookup(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return contacts that match an exported placement's key or belong to a campaign starting on ``day``."""
    inputs = Inputs(spark, data_dir)
    placement_keys = parse_valid_lines(inputs.read("export_lines"), PLACEMENTS).select(
        *PLACEMENTS.key
    )
    key_prefixes = starting_on(inputs.read("campaigns"), day).select("cmp_id")
    flagged = mark_requested(
        inputs.read("contacts"), CONTACTS, key_prefixes, "by_prefix"
    )
    flagged = mark_requested(flagged, CONTACTS, placement_keys, "by_key")
    matched_by = when(col("by_key"), "key").otherwise("prefix").alias("matched_by")
    matched = flagged.where(col("by_key") | col("by_prefix"))
    return matched.select(*CONTACTS.key, "gst_fecha", "gst_recibido", matched_by)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sends, bounces, opens, clicks, unsubscribes and response delay per roster and day."""
    return feed.summarize_feed(Inputs(spark, data_dir).read("activity"))


def response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roster's cumulative first opens by days since sending."""
    return feed.compute_first_open_curve(Inputs(spark, data_dir).read("activity"))


def contact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response funnel, from sent to unsubscribed, per campaign and channel."""
    return count_funnel(Inputs(spark, data_dir).read("contacts"))


def roster_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's planned roster size with the number of distinct people contacted."""
    inputs = Inputs(spark, data_dir)
    return reconcile_roster_sizes(inputs.read("campaigns"), inputs.read("contacts"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise audience overlap between campaigns."""
    return measure_overlap(Inputs(spark, data_dir).read("contacts"))


def contact_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages sent after a recipient died or unsubscribed, outside campaign dates or on a disabled channel."""
    tables = Inputs(spark, data_dir).read_all(
        "contacts", "campaigns", "members_deceased", "activity"
    )
    return find_breaches(*tables)


def bounce_suppression(
    spark: SparkSession, data_dir: str, *, min_bounces: int = 3
) -> DataFrame:
    """Find person and channel pairs to suppress because their latest ``min_bounces`` or more messages bounced."""
    return pressure.find_trailing_bounce_streaks(
        Inputs(spark, data_dir).read("contacts"), min_bounces
    )


def contact_fatigue(spark: SparkSession, data_dir: str, *, days: int = 30) -> DataFrame:
    """Compute open and unsubscribe rates by the number of messages a person received in the lookback window."""
    return pressure.response_by_pressure(Inputs(spark, data_dir).read("contacts"), days)


def frequency_cap(
    spark: SparkSession, data_dir: str, *, rest_days: int = 7
) -> DataFrame:
    """Measure the sends and clicks each campaign would lose under a per-person cooldown between messages."""
    return pressure.measure_cooldown_impact(
        Inputs(spark, data_dir).read("contacts"), rest_days
    )


def approx_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct recipients per roster and month, with totals merged from the stored sketches."""
    sketch_table = Outputs(spark, output_dir).table("reach_sketches")
    sketch_table.replace(
        sketches.sketch_monthly_reach(Inputs(spark, data_dir).read("activity"))
    )
    return sketches.roll_up_reach(sketch_table.read())


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate, per channel and day, the number of distinct people who received a message in the trailing window."""
    return sketches.estimate_rolling_reach(
        Inputs(spark, data_dir).read("contacts"), days
    )
