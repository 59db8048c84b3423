"""Reports on loans and borrowers, independent of campaign attribution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from loanreach.functions.dates import (
    explode_day_offsets,
    is_valid_period,
    micros,
    to_period,
)
from loanreach.functions.values import (
    clean_name,
    code,
    is_preapproved,
    is_set,
    money_or_zero,
    safe_divide,
)
from loanreach.operators.contacts import decode_contacts
from loanreach.operators.exclusions import (
    STATUS_DISAFFILIATED,
    find_blacklisted_members,
)
from loanreach.operators.frames import union_by_name
from loanreach.operators.members import select_members, deduplicate_people
from loanreach.operators.numbering import add_group_row_number
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.operators.skew import join_lookup

DECILES = 10


def summarize_loans_by_person(loans: DataFrame) -> DataFrame:
    """Return each borrower's loan count, total net amount and latest loan timestamp."""
    return (
        filter_valid_ruts(loans, "rut")
        .groupBy("rut")
        .agg(
            count("*").alias("n_loans"),
            F.sum("net_amount").alias("net_amount"),
            F.max("placed_at").alias("last_loan_at"),
        )
    )


def profile_members(
    members: DataFrame,
    contacts: DataFrame,
    loans: DataFrame,
    blacklist: DataFrame,
    period: int,
) -> DataFrame:
    """Build one profile per person in a period. Each input is aggregated by person before the join."""
    snapshot = select_members(members, period)
    valid_members = filter_valid_ruts(
        members.where(is_valid_period("periodo")), "afiliado_rut"
    )
    tenure = valid_members.groupBy("rut").agg(
        count_distinct("periodo").alias("n_periods")
    )
    recency_key = when(
        isnotnull("gst_fecha"), struct(-micros("gst_fecha"), "cmp_id", "channel")
    )
    contact_stats = (
        filter_valid_ruts(decode_contacts(contacts), "gst_nom_rut")
        .groupBy("rut")
        .agg(
            count("*").alias("n_contacts"),
            count_if("opened").alias("n_opened"),
            count_if("clicked").alias("n_clicked"),
            F.max("gst_fecha").alias("last_contact_at"),
            F.min(recency_key)["channel"].alias("last_channel"),
        )
    )
    blacklisted = find_blacklisted_members(snapshot, blacklist).select(
        "rut", lit(True).alias("blacklisted")
    )

    profiles = deduplicate_people(snapshot).select("rut", "segment", "preaprobado")
    for features in (
        tenure,
        contact_stats,
        summarize_loans_by_person(loans),
        blacklisted,
    ):
        profiles = profiles.join(features, "rut", "left")
    return profiles.fillna(
        0, ["n_periods", "n_contacts", "n_opened", "n_clicked", "n_loans"]
    ).withColumns(
        {
            "net_amount": money_or_zero("net_amount"),
            "blacklisted": is_set("blacklisted"),
        }
    )


def exposure_by_employer(
    employers: DataFrame, members: DataFrame, loans: DataFrame
) -> DataFrame:
    """Per listed employer, count employees and those with no other employer, and total all employees' loans."""
    statuses = filter_valid_ruts(employers, "empresa_rut", "employer_rut").groupBy(
        "employer_rut"
    )
    statuses = statuses.agg(
        bool_or(code("estado") == STATUS_DISAFFILIATED).alias("has_left")
    )
    employments = filter_valid_ruts(
        filter_valid_ruts(members, "afiliado_rut"), "empresa_rut", "employer_rut"
    )
    employments = employments.select("rut", "employer_rut").distinct()
    employees = employments.groupBy("rut").agg(count("*").alias("n_employers"))
    employees = employees.join(summarize_loans_by_person(loans), "rut", "left")
    employer_totals = (
        join_lookup(employments, employees, "rut")
        .groupBy("employer_rut")
        .agg(
            count("*").alias("n_people"),
            count_if(col("n_employers") == 1).alias("n_sole"),
            F.sum("n_loans").alias("n_loans"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
    exposure = statuses.join(employer_totals, "employer_rut", "left").fillna(
        0, ["n_people", "n_sole", "n_loans"]
    )
    return exposure.withColumn("net_amount", money_or_zero("net_amount"))


def take_up_by_decile(people: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute next-month loan take-up per period and exact decile of pre-approved people, highest limits first."""
    previous_period = to_period(add_months(col("placed_at").cast("date"), -1)).alias(
        "periodo"
    )
    borrowers = (
        filter_valid_ruts(loans, "rut")
        .select(previous_period, "rut", lit(True).alias("borrowed"))
        .distinct()
    )
    preapproved = people.where(is_preapproved()).select("periodo", "rut", "preaprobado")
    preapproved = preapproved.join(borrowers, ["periodo", "rut"], "left")
    ranked = add_group_row_number(
        preapproved, "periodo", [desc("preaprobado"), "rut"], "rank"
    )
    decile = floor((col("rank") - 1) * DECILES / col("group_size")).cast("int") + 1
    deciles = ranked.groupBy("periodo", decile.alias("decile")).agg(
        count("*").alias("n_people"),
        F.min("preaprobado").alias("min_preaprobado"),
        F.max("preaprobado").alias("max_preaprobado"),
        count("borrowed").alias("borrowers"),
        safe_divide(count("borrowed"), count("*")).alias("take_up"),
    )
    cumulative_window = Window.partitionBy("periodo").orderBy("decile")
    period_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = safe_divide(
        F.sum("borrowers").over(cumulative_window),
        F.sum("borrowers").over(period_window),
    )
    return deciles.withColumn("cumulative_share", cumulative_share)


def compute_daily_backlog(
    loans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each office's end-of-day backlog of loans that are placed but not yet disbursed.

    The backlog is a running sum of deltas: a loan is added on placement and subtracted on disbursement.
    This avoids exploding each loan into one row per pending day.
    """
    loans = loans.withColumn("office", code("office"))
    placed_date = col("placed_at").cast("date")
    disbursed_date = col("disbursed_at").cast("date")
    queued = loans.where(
        placed_date.isNotNull() & ~is_set(disbursed_date <= placed_date)
    )
    events = queued.select(
        "office",
        "net_amount",
        stack(lit(2), placed_date, lit(1), disbursed_date, lit(-1)),
    )
    deltas = (
        events.toDF("office", "net_amount", "day", "sign")
        .where(col("day") <= end_date)
        .select(
            "office",
            greatest("day", lit(start_date)).alias("report_date"),
            "sign",
            (col("net_amount") * col("sign")).alias("net_change"),
        )
    )
    offices = (
        loans.select("office")
        .distinct()
        .withColumn("age", explode_day_offsets((end_date - start_date).days + 1))
    )
    date_spine = offices.select(
        "office", date_add(lit(start_date), "age").alias("report_date")
    )

    by_office_day = union_by_name([deltas, date_spine]).groupBy("office", "report_date")
    cumulative_window = Window.partitionBy("office").orderBy("report_date")
    return by_office_day.agg(
        F.sum("sign").alias("n_change"), F.sum("net_change").alias("net_change")
    ).select(
        "office",
        "report_date",
        zeroifnull(F.sum("n_change").over(cumulative_window)).alias("n_waiting"),
        money_or_zero(F.sum("net_change").over(cumulative_window)).alias("net_waiting"),
    )


def list_executives(loans: DataFrame) -> DataFrame:
    """Return one row per executive with their most frequent name, latest office and a duplicate-name flag."""
    has_assignment = isnotnull("placed_at") & isnotnull("office")
    office_assignment = when(
        has_assignment, struct("placed_at", "loan_id", code("office").alias("office"))
    )
    name_counts = (
        filter_valid_ruts(loans, "executive_rut", "executive")
        .groupBy(
            col("executive").alias("executive_rut"),
            clean_name("executive_name").alias("name"),
        )
        .agg(count("*").alias("n_loans"), F.max(office_assignment).alias("posting"))
    )
    frequency_key = when(isnotnull("name"), struct(-col("n_loans"), "name"))
    executives = name_counts.groupBy("executive_rut").agg(
        F.min(frequency_key)["name"].alias("full_name"),
        count("name").alias("n_names"),
        F.max("posting")["office"].alias("office"),
        F.sum("n_loans").alias("n_loans"),
    )
    # This window runs over one row per executive, not per loan.
    n_with_same_name = count("full_name").over(Window.partitionBy("full_name"))
    return executives.withColumn("has_namesake", n_with_same_name > 1)
