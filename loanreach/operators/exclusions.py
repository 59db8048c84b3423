"""Build do-not-contact exclusion lists and apply them to member rows.

Each list is first reduced to distinct valid keys, so duplicates and nulls don't affect the result. Member rows
with an invalid RUT can't be matched to a person and are never excluded here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from loanreach.functions.dates import period_end
from loanreach.functions.values import address, code, is_set
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import join_lookup

# Employer statuses: disaffiliation is complete or still in progress.
STATUS_DISAFFILIATED = "DESAFILIADA"
STATUS_DISAFFILIATION_PENDING = "EN TRAMITE"


def get_distinct_ruts(df: DataFrame) -> DataFrame:
    """Return the distinct valid RUTs in ``afiliado_rut`` as ``rut``."""
    return filter_valid_ruts(df, "afiliado_rut").select("rut").distinct()


def get_blacklisted_addresses(blacklist: DataFrame) -> DataFrame:
    """Return the blacklist's distinct normalized emails as ``address``."""
    return blacklist.select(address("email").alias("address")).dropna().distinct()


def get_death_dates(deceased: DataFrame) -> DataFrame:
    """Return the earliest recorded date of death per person as ``(rut, died_on)``."""
    return (
        filter_valid_ruts(deceased, "afiliado_rut")
        .groupBy("rut")
        .agg(F.min("fecha_defuncion").alias("died_on"))
    )


def get_employers_by_status(employers: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return the distinct ``employer_rut`` values with any of the given statuses."""
    matching = employers.where(
        code("estado").isin([code(lit(status)) for status in statuses])
    )
    return (
        filter_valid_ruts(matching, "empresa_rut", "employer_rut")
        .select("employer_rut")
        .distinct()
    )


def find_blacklisted_members(members: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return ``(periodo, rut)`` for members blacklisted by RUT or by an email address they have in that period."""
    people = filter_valid_ruts(members, "afiliado_rut").select(
        "periodo", "rut", address("email").alias("address")
    )
    rut_matches = join_lookup(people, get_distinct_ruts(blacklist), "rut", "left_semi")
    email_matches = join_lookup(
        people, get_blacklisted_addresses(blacklist), "address", "left_semi"
    )
    return rut_matches.unionByName(email_matches).select("periodo", "rut").distinct()


def _exclude_members(members: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    filtered = join_lookup(
        with_rut(members, "afiliado_rut"),
        excluded_keys,
        excluded_keys.columns,
        "left_anti",
    )
    return filtered.select(members.columns)


def exclude_members_on_leave(members: DataFrame, on_leave: DataFrame) -> DataFrame:
    """Exclude members on leave. The list has no dates, so it applies to every period."""
    return _exclude_members(members, get_distinct_ruts(on_leave))


def exclude_deceased_members(members: DataFrame, deceased: DataFrame) -> DataFrame:
    """Exclude rows for members who died on or before the last day of the row's period."""
    enriched = join_lookup(
        with_rut(members, "afiliado_rut"), get_death_dates(deceased), "rut"
    )
    return enriched.where(~is_set(col("died_on") <= period_end("periodo"))).select(
        members.columns
    )


def exclude_members_by_employer_status(
    members: DataFrame, employers: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Exclude all of a member's rows in a period if any of them references an employer with a given status."""
    employments = filter_valid_ruts(
        filter_valid_ruts(members, "afiliado_rut"), "empresa_rut", "employer_rut"
    )
    excluded = join_lookup(
        employments,
        get_employers_by_status(employers, statuses),
        "employer_rut",
        "left_semi",
    )
    return _exclude_members(members, excluded.select("periodo", "rut").distinct())


def exclude_blacklisted_members(
    members: DataFrame, blacklist: DataFrame, campaign_id: int | None = None
) -> DataFrame:
    """Exclude blacklisted members. If ``campaign_id`` is given, only its entries and those with no campaign apply."""
    if campaign_id is not None:
        blacklist = blacklist.where(
            col("camp_id").isNull() | (col("camp_id") == campaign_id)
        )
    return _exclude_members(members, find_blacklisted_members(members, blacklist))


def find_most_blacklisted_campaign(blacklist: DataFrame) -> int | None:
    """Return the campaign ID with the most blacklist entries (lowest ID on ties), or None if no entry has one."""
    campaign_counts = (
        blacklist.where(col("camp_id").isNotNull()).groupBy("camp_id").count()
    )
    top_campaign = campaign_counts.orderBy(desc("count"), "camp_id").first()
    return top_campaign.camp_id if top_campaign else None
