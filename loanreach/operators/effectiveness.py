"""Campaign effectiveness reports. ``placements`` is the output of ``attribution.find_placements``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from loanreach.functions.dates import explode_day_offsets, to_period
from loanreach.functions.values import code, is_preapproved, safe_divide, sum_money
from loanreach.operators.attribution import (
    ATTRIBUTION_DAYS,
    credit_loans,
    attributable_loans,
)
from loanreach.operators.campaigns import with_dates
from loanreach.operators.contacts import decode_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.members import deduplicate_people
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize


def _union_outcomes(contacts: DataFrame, placements: DataFrame) -> DataFrame:
    """Union contacts and placements so that both can be counted without a join."""
    contact_rows = decode_contacts(contacts).withColumn("is_placement", lit(False))
    placement_rows = placements.withColumns(
        {
            "cmp_id": col("eco_cmp_id"),
            "channel": code("eco_canal"),
            "is_placement": lit(True),
        }
    )
    return union_by_name([contact_rows, placement_rows])


def _aggregate_conversions(
    outcomes: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    n_contacts = count_if(~col("is_placement"))
    n_converted = count_if("is_placement")
    return outcomes.groupBy(*group_cols).agg(
        n_contacts.alias("n_contacts"),
        n_converted.alias("converted"),
        safe_divide(n_converted, n_contacts).alias("conversion_rate"),
        *[sum_money(column).alias(column) for column in amount_cols],
    )


def conversion_by_campaign(contacts: DataFrame, placements: DataFrame) -> DataFrame:
    """Aggregate contacts, conversions and placed amounts per campaign and channel."""
    return _aggregate_conversions(
        _union_outcomes(contacts, placements),
        ["cmp_id", "channel"],
        ["net_amount", "gross_amount"],
    )


def conversion_by_segment(
    contacts: DataFrame, placements: DataFrame, members: DataFrame
) -> DataFrame:
    """Aggregate conversions by channel and by the member's segment and pre-approval as of the contact month."""
    outcomes = _union_outcomes(with_rut(contacts, "gst_nom_rut"), placements)
    people = deduplicate_people(members).select(
        "periodo", "rut", "segment", is_preapproved().alias("preapproved")
    )
    enriched = join_lookup(
        outcomes.withColumn("periodo", to_period("gst_fecha")),
        people,
        ["periodo", "rut"],
    )
    return _aggregate_conversions(
        enriched, ["segment", "preapproved", "channel"], ["net_amount"]
    )


def roll_up_concepts(placements: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up placements by concept and sub-concept (``level`` 0), by concept (1) and to a grand total (2)."""
    group_cols = ["concept", "sub_concept"]
    lookup = campaigns.select("cmp_id", code("cmp_concepto"), code("cmp_sub_concepto"))
    levels = (
        join_lookup(placements, lookup.toDF("eco_cmp_id", *group_cols), "eco_cmp_id")
        .rollup(*group_cols)
        .agg(
            bit_count(grouping_id()).alias("level"),
            count("*").alias("n_placements"),
            F.sum("net_amount").alias("net_amount"),
            F.sum("gross_amount").alias("gross_amount"),
        )
    )
    # A rollup over empty input returns no grand total row, so add one explicitly.
    grand_total = placements.sparkSession.sql("SELECT 2 AS level")
    return (
        union_by_name([levels, grand_total])
        .groupBy("level", *group_cols)
        .agg(
            zeroifnull(F.sum("n_placements")).alias("n_placements"),
            sum_money("net_amount").alias("net_amount"),
            sum_money("gross_amount").alias("gross_amount"),
        )
    )


def summarize_placements(placements: DataFrame) -> DataFrame:
    """Summarize volume, charges, term, rate and days to disbursement by office, by month and by campaign."""
    dimensions = {
        "office": code("office"),
        "month": to_period("placed_at"),
        "campaign": col("eco_cmp_id"),
    }
    group_keys = [
        struct(lit(name).alias("dimension"), value.cast("string").alias("group_value"))
        for name, value in dimensions.items()
    ]
    net = col("net_amount")
    rate = col("rate")
    payout_days = datediff(
        col("disbursed_at").cast("date"), col("placed_at").cast("date")
    )
    return (
        placements.select("*", inline(array(group_keys)))
        .groupBy("dimension", "group_value")
        .agg(
            count("*").alias("n_placements"),
            sum_money(net).alias("net_amount"),
            sum_money("gross_amount").alias("gross_amount"),
            sum_money(col("gross_amount") - net).alias("charges"),
            avg("term_months").alias("mean_term"),
            safe_divide(F.sum(rate * net), F.sum(when(rate.isNotNull(), net))).alias(
                "weighted_rate"
            ),
            count_if(isnull("disbursed_at")).alias("undisbursed"),
            avg(payout_days).alias("mean_payout_days"),
        )
    )


def rank_executives(placements: DataFrame, top_n: int) -> DataFrame:
    """Return each office's top executives by net amount, grouping by RUT because names aren't unique."""
    executives = (
        with_rut(placements, "executive_rut", "executive")
        .groupBy(
            code("office").alias("office"), col("executive").alias("executive_rut")
        )
        .agg(
            count("*").alias("n_placements"),
            sum_money("net_amount").alias("net_amount"),
        )
    )
    # Placements without a valid executive RUT count toward the office total; their row ranks last and is dropped.
    is_unknown = isnull("executive_rut")
    rank_window = Window.partitionBy("office").orderBy(
        is_unknown, desc("net_amount"), "executive_rut"
    )
    office_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return executives.select(
        "office",
        row_number().over(rank_window).alias("office_rank"),
        "executive_rut",
        "n_placements",
        "net_amount",
        safe_divide("net_amount", F.sum("net_amount").over(office_window)).alias(
            "office_share"
        ),
    ).where((col("office_rank") <= top_n) & ~is_unknown)


def compare_attribution_windows(
    loans: DataFrame, contacts: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    """Aggregate attributed loans per channel for each window length. Unattributed loans have a null channel.

    A loan's latest contact is the same in every window that includes it, so attribution runs only once.
    """
    attributed = credit_loans(loans, contacts, max(window_lengths))
    exploded = attributed.withColumn(
        "window_days", explode(lit(sorted(set(window_lengths))))
    )
    attributed_contact = when(
        col("days_since_contact") < col("window_days"), col("contact")
    )
    by_contact = exploded.groupBy(
        "window_days", attributed_contact.alias("winner")
    ).agg(count("*").alias("n_loans"), F.sum("net_amount").alias("net_amount"))
    return by_contact.groupBy("window_days", "winner.channel").agg(
        F.sum("n_loans").alias("n_loans"),
        count("winner").alias("n_contacts"),
        sum_money("net_amount").alias("net_amount"),
    )


def measure_lift(
    eligible: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    loans: DataFrame,
    window_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Compare loan conversion rates of contacted and uncontacted eligible members after each campaign's start.

    Uncontacted counts are the month's totals minus the contacted counts, which avoids enumerating those members
    per campaign. The groups aren't randomized, so the lift is descriptive rather than causal.
    """
    population = materialize(eligible.select("periodo", "rut"))
    campaign_dates = with_dates(campaigns).select(
        "cmp_id", "start_date", to_period("start_date").alias("periodo")
    )
    starts = campaign_dates.dropna()
    borrowers = _find_borrowers_after_start(starts, loans, window_days).join(
        population, ["periodo", "rut"], "left_semi"
    )

    audiences = (
        filter_valid_ruts(decode_contacts(contacts), "gst_nom_rut")
        .select("cmp_id", "rut")
        .distinct()
    )
    contacted_counts = (
        join_lookup(audiences, starts, "cmp_id", "inner")
        .join(population, ["periodo", "rut"], "left_semi")
        .join(
            borrowers.withColumn("converted", lit(True)),
            ["periodo", "rut", "start_date"],
            "left",
        )
        .groupBy("cmp_id")
        .agg(
            count("*").alias("n_contacted"),
            count("converted").alias("contacted_converted"),
        )
    )
    totals = (
        starts.join(
            population.groupBy("periodo").agg(count("*").alias("n_eligible")), "periodo"
        )
        .join(
            borrowers.groupBy("start_date").agg(count("*").alias("n_converted")),
            "start_date",
            "left",
        )
        .join(contacted_counts, "cmp_id", "left")
        .fillna(0)
    )
    group_counts = totals.select(
        "cmp_id",
        "n_contacted",
        "contacted_converted",
        (col("n_eligible") - col("n_contacted")).alias("n_others"),
        (col("n_converted") - col("contacted_converted")).alias("others_converted"),
    )
    conversion_rates = safe_divide("contacted_converted", "n_contacted"), safe_divide(
        "others_converted", "n_others"
    )
    return group_counts.withColumn("lift", safe_divide(*conversion_rates))


def _find_borrowers_after_start(
    starts: DataFrame, loans: DataFrame, window_days: int
) -> DataFrame:
    """Return the distinct borrowers in the window beginning on each ``start_date``, with its ``periodo``."""
    day_offsets = (
        starts.select("periodo", "start_date")
        .distinct()
        .withColumn("age", explode_day_offsets(window_days))
    )
    calendar = day_offsets.select(
        "periodo", "start_date", date_add("start_date", "age").alias("day")
    )
    loan_dates = attributable_loans(loans).select(
        "rut", col("placed_at").cast("date").alias("day")
    )
    return join_lookup(loan_dates, calendar, "day", "inner").drop("day").distinct()
