"""Jobs that select the monthly audience and build its send lists."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from loanreach.functions.dates import before_period, shift_period
from loanreach.operators import allocation, audiences, campaigns, exclusions
from loanreach.operators.cascade import LABEL_COLUMNS, FilterCascade
from loanreach.operators.conformance import parse_valid_lines
from loanreach.operators.history import find_eligibility_changes
from loanreach.operators.members import select_members, list_snapshot_periods
from loanreach.operators.skew import collect_bounded
from loanreach.session import run_concurrently
from loanreach.sources.declared import CHANNELS, MEMBERS
from loanreach.sources.exports import write_lists
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import leaves_no_scratch, materialize
from loanreach.sources.store import Outputs

log = logging.getLogger(__name__)

# Maps each FilterCascade field to its input table.
CASCADE_TABLES = {
    "filters": "cascade_filters",
    "on_leave": "members_on_leave",
    "deceased": "members_deceased",
    "employers": "employers_leaving",
    "blacklist": "blacklist",
}


def read_cascade(inputs: Inputs) -> FilterCascade:
    """Build the filter cascade from the input filter definitions and exclusion lists."""
    inputs.check("members", *CASCADE_TABLES.values())
    return FilterCascade(
        **{field: inputs.read(table) for field, table in CASCADE_TABLES.items()}
    )


def _read_period_members(inputs: Inputs, period: int) -> DataFrame:
    return select_members(inputs.read("members"), period)


def _read_period_audience(inputs: Inputs, period: int) -> DataFrame:
    return read_cascade(inputs).eligible(_read_period_members(inputs, period))


def exclude_on_leave(
    spark: SparkSession, data_dir: str, *, period: int = 202401
) -> DataFrame:
    """Return a period's member rows, excluding members on leave."""
    inputs = Inputs(spark, data_dir)
    filtered = exclusions.exclude_members_on_leave(
        _read_period_members(inputs, period), inputs.read("members_on_leave")
    )
    return filtered.select(MEMBERS.columns)


def exclude_deceased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member rows for all periods, excluding members who had died by the end of each period."""
    inputs = Inputs(spark, data_dir)
    filtered = exclusions.exclude_deceased_members(
        inputs.read("members"), inputs.read("members_deceased")
    )
    return filtered.select(MEMBERS.columns)


def exclude_employer(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = 202401,
    statuses: tuple[str, ...] = (
        exclusions.STATUS_DISAFFILIATED,
        exclusions.STATUS_DISAFFILIATION_PENDING,
    ),
) -> DataFrame:
    """Return a period's member rows, excluding members whose employer is disaffiliated or pending disaffiliation."""
    inputs = Inputs(spark, data_dir)
    members = _read_period_members(inputs, period)
    employers = inputs.read("employers_leaving")
    return exclusions.exclude_members_by_employer_status(
        members, employers, statuses
    ).select(MEMBERS.columns)


def exclude_blacklist(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = 202401,
    campaign: int | None = None,
) -> DataFrame:
    """Return a period's member rows, excluding members blacklisted for a campaign.

    Defaults to the campaign with the most blacklist entries.
    """
    inputs = Inputs(spark, data_dir)
    members = _read_period_members(inputs, period)
    blacklist = inputs.read("blacklist")
    if campaign is None:
        campaign = exclusions.find_most_blacklisted_campaign(blacklist)
    return exclusions.exclude_blacklisted_members(members, blacklist, campaign).select(
        MEMBERS.columns
    )


def cascade_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each member in every period with the first filter that excludes them, or as eligible."""
    inputs = Inputs(spark, data_dir)
    return read_cascade(inputs).label(inputs.read("members")).select(*LABEL_COLUMNS)


def cascade_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members entering, removed and remaining at each cascade step, per period and segment."""
    inputs = Inputs(spark, data_dir)
    cascade = read_cascade(inputs)
    members = inputs.read("members")
    return cascade.waterfall(cascade.label(members), list_snapshot_periods(members))


def eligibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and eligible members per period and segment."""
    per_segment = cascade_apply(spark, data_dir).groupBy("periodo", "segment")
    return per_segment.agg(
        count("*").alias("n_members"), count_if("eligible").alias("n_eligible")
    )


def filter_impact(
    spark: SparkSession, data_dir: str, *, period: int = 202401
) -> DataFrame:
    """Count the members each filter matches, and how many would become eligible without it."""
    inputs = Inputs(spark, data_dir)
    return read_cascade(inputs).impact(_read_period_members(inputs, period))


def eligibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members who gained or lost eligibility between consecutive months, with the reason."""
    inputs = Inputs(spark, data_dir)
    members = inputs.read("members")
    return find_eligibility_changes(
        read_cascade(inputs).label(members), list_snapshot_periods(members)
    )


def targeting_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401,
) -> DataFrame:
    """Select a month's audience, build its campaign rosters, and return the cascade's waterfall.

    Writes ``labelled``, ``waterfall`` and ``roster`` partitioned by period; a rerun overwrites only its own partition.
    Filters with an unknown source exclude their whole segment; they are logged and written to ``unknown_sources``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    cascade = read_cascade(inputs)

    def write_partition(name: str, df: DataFrame) -> DataFrame:
        table = outputs.table(name, partition_by="periodo")
        table.replace_partitions(df.withColumn("periodo", lit(period)), [period])
        return table.read().where(col("periodo") == period)

    labelled = write_partition(
        "labelled", cascade.label(_read_period_members(inputs, period))
    )
    starting_campaigns = campaigns.starting_in(inputs.read("campaigns"), period)
    tables = {
        "waterfall": cascade.waterfall(labelled, [period]),
        "roster": campaigns.build_roster(
            labelled.where("eligible"), starting_campaigns
        ),
        "unknown_sources": cascade.steps_with_unknown_source(),
    }
    waterfall, _, unknown_sources = run_concurrently(
        spark, [partial(write_partition, *table) for table in tables.items()]
    )
    for step in collect_bounded(unknown_sources, "filters with an unknown source"):
        message = "Filter %s (%s) has the unknown source %r, so nobody in segment %s is eligible"
        log.warning(
            message, step.id_filtro, step.filter_name, step.source, step.segment
        )
    return waterfall


def campaign_active(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return the campaigns that are active on ``day``."""
    active = campaigns.active_on(Inputs(spark, data_dir).read("campaigns"), day)
    return active.select("cmp_id", "cmp_nombre", "start_date", "end_date")


def campaign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per campaign and enabled channel, joined to the exported channel dimension."""
    inputs = Inputs(spark, data_dir)
    channels = parse_valid_lines(inputs.read("export_lines"), CHANNELS)
    return campaigns.enabled_channels(inputs.read("campaigns"), channels)


def roster_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date = date(2024, 1, 15),
) -> DataFrame:
    """Write send lists for the campaigns that start on ``day``, partitioned by campaign and channel."""
    inputs = Inputs(spark, data_dir)
    audience = materialize(_read_period_audience(inputs, day.year * 100 + day.month))
    roster = campaigns.build_roster(
        audience, campaigns.starting_on(inputs.read("campaigns"), day)
    )
    folder = Outputs(spark, output_dir).new_version(f"send_lists/{day}")
    write_lists(roster, folder, ["gst_cmp_id", "gst_canal"])
    return roster


@leaves_no_scratch
def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401,
    seed: int = 1,
) -> DataFrame:
    """Hold out a reproducible random 10% of each segment's audience, and store the split with its period and seed."""
    audience = _read_period_audience(Inputs(spark, data_dir), period).select(
        "periodo", "rut", "segment"
    )
    assignments = audiences.assign_control_group(audience, seed).withColumn(
        "seed", lit(seed).cast("bigint")
    )
    holdout_table = Outputs(spark, output_dir).table("holdout", partition_by="periodo")
    holdout_table.replace_partitions(assignments, [period])
    return (
        holdout_table.read()
        .where(col("periodo") == period)
        .select("rut", "segment", "arm")
    )


def call_list_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202402,
    list_size: int = 50,
) -> DataFrame:
    """Write ordered call lists for each office, excluding members called in the previous month."""
    inputs = Inputs(spark, data_dir)
    called = audiences.people_called_in(
        inputs.read("contacts"), shift_period(period, -1)
    )
    lists = audiences.build_call_lists(
        _read_period_audience(inputs, period).join(called, "rut", "left_anti"),
        list_size,
    )
    folder = Outputs(spark, output_dir).new_version(f"call_lists/{period}")
    write_lists(
        lists.repartitionByRange("oficina", "call_order"),
        folder,
        ["oficina"],
        ["call_order"],
    )
    return lists


def campaign_allocation(
    spark: SparkSession, data_dir: str, *, period: int = 202402
) -> DataFrame:
    """Allocate each eligible member to one of the month's campaigns, based on past opens and subject to quotas."""
    inputs = Inputs(spark, data_dir)
    all_campaigns, contacts = inputs.read_all("campaigns", "contacts")
    offers = allocation.collect_competing_offers(
        campaigns.starting_in(all_campaigns, period)
    )
    interest = allocation.concept_interest(
        contacts.where(before_period("gst_fecha", period)), all_campaigns
    )
    return allocation.allocate(_read_period_audience(inputs, period), offers, interest)
