"""Membership jobs: deduplication, segment reports, monthly history and shared-email analysis."""

from pyspark.sql import DataFrame, SparkSession

from loanreach.operators import history, mailboxes
from loanreach.operators.members import (
    select_members,
    list_snapshot_periods,
    summarize_segments,
    deduplicate_members,
)
from loanreach.sources.declared import MEMBERS
from loanreach.sources.inputs import Inputs
from loanreach.sources.store import Outputs


def member_unify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the office feeds to one row per period and person, and write the result partitioned by period."""
    unified_table = Outputs(spark, output_dir).table(
        "unified_members", partition_by="periodo"
    )
    unified_table.replace(deduplicate_members(Inputs(spark, data_dir).read("members")))
    return unified_table.read()


def member_select(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = 202401,
    segments: tuple[str, ...] = ("PRIVADOS", "PENSIONADOS", "CESANTÍA"),
    preapproved: bool = True,
) -> DataFrame:
    """Filter member rows by period and segment, keeping only pre-approved members by default."""
    members = Inputs(spark, data_dir).read("members")
    return select_members(members, period, segments, preapproved).select(
        MEMBERS.columns
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct members and pre-approved members per period and segment."""
    return summarize_segments(Inputs(spark, data_dir).read("members"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who join, leave, stay in or move between segments each month."""
    members = Inputs(spark, data_dir).read("members")
    return history.count_segment_moves(members, list_snapshot_periods(members))


def member_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the SCD Type 2 history of each member's segment and pre-approval status.

    Each row covers consecutive months with the same values. The first run builds the table from all periods
    except the latest, and each subsequent period is merged in. The table is rebuilt if a snapshot in the
    range already processed arrives late, changes or is deleted.
    """
    members = Inputs(spark, data_dir).read("members")
    fingerprints = history.compute_snapshot_fingerprints(members)
    history_table = Outputs(spark, output_dir).table("member_history")
    watermark = {
        fingerprint: period for period, fingerprint in fingerprints.items()
    }.get(history_table.sequence)
    if watermark is None:
        watermark = max(list(fingerprints)[:-1], default=0)
        history_table.replace(
            history.build_history(members, watermark), fingerprints.get(watermark, 0)
        )
    for period, fingerprint in fingerprints.items():
        if period > watermark:
            history_table.replace(
                history.extend_history(history_table.read(), members, period),
                fingerprint,
            )
    return history_table.read()


def shared_email_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into connected components linked by shared email addresses."""
    return mailboxes.cluster_by_mailbox(Inputs(spark, data_dir).read("members"))


def blacklist_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's distance, in shared-email hops, to the nearest person on the do-not-contact list."""
    inputs = Inputs(spark, data_dir)
    return mailboxes.trace_blacklist(inputs.read("members"), inputs.read("blacklist"))
