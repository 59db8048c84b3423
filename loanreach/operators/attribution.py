"""Last-touch attribution of loans to contacts. A contact's earliest attributed loan is its placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from loanreach.functions.dates import MICROS_PER_DAY, micros
from loanreach.operators.contacts import contact_sort_key, received_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import find_hot_keys, join_lookup
from loanreach.operators.timeline import Timeline, running_min
from loanreach.sources.declared import PLACEMENTS

ATTRIBUTION_DAYS = 30

# Maps each non-key column of the declared placements table to its source column in loans.
_LOAN_COLUMNS = {
    "eco_fecha_colocacion": "placed_at",
    "eco_fecha_desembolso": "disbursed_at",
    "eco_monto_credito_neto": "net_amount",
    "eco_monto_credito_bruto": "gross_amount",
    "eco_plazo": "term_months",
    "eco_tasa": "rate",
    "eco_nombre_ejecutivo": "executive_name",
    "eco_rut_ejecutivo": "executive_rut",
    "eco_oficina_colocacion": "office",
}


def attributable_loans(loans: DataFrame) -> DataFrame:
    """Return the loans with a valid ``rut`` and a timestamp, adding the timestamp as ``at`` in microseconds."""
    placed = loans.where(col("placed_at").isNotNull())
    return filter_valid_ruts(placed, "rut").withColumn("at", micros("placed_at"))


def unattributable_loans(loans: DataFrame) -> DataFrame:
    """Return the loans that cannot be attributed because they lack a valid ``rut`` or a timestamp."""
    return with_rut(loans, "rut").where(isnull("rut") | isnull("placed_at"))


def find_skewed_borrowers(loans: DataFrame, contacts: DataFrame) -> DataFrame | None:
    """Find hot keys: people whose combined loan and contact count is too large for one task."""
    return find_hot_keys((loans, "rut"), (contacts, "gst_nom_rut"))


def credit_loans(
    loans: DataFrame,
    contacts: DataFrame,
    lookback_days: int = ATTRIBUTION_DAYS,
    *,
    incremental: bool = False
) -> DataFrame:
    """Attribute each loan to the latest contact its borrower received in the ``lookback_days`` up to ``placed_at``.

    Adds the contact's key as the struct ``contact``, its timestamp ``gst_fecha``, and the whole days between
    contact and loan as ``days_since_contact``; all three are null for unattributed loans.

    Use ``incremental`` for a batch of recent loans: it reads only the contacts in their attribution window
    and shuffles only those of their borrowers. The result is the same.
    """
    if incremental:
        contacts = _filter_to_attribution_window(contacts, loans, lookback_days)
    recency_key = struct(
        (-col("at")).alias("negated_at"), contact_sort_key().alias("key"), "gst_fecha"
    )
    contact_events = received_contacts(contacts).select(
        "rut", "at", recency_key.alias("offer")
    )
    # Shift loans by one microsecond so that the lookback includes contacts with the same timestamp.
    loan_events = attributable_loans(loans).withColumn("at", col("at") + 1)
    if incremental:
        contact_events = join_lookup(
            contact_events, loan_events.select("rut").distinct(), "rut", "left_semi"
        )
    timeline = Timeline.of(
        union_by_name([contact_events, loan_events]),
        find_skewed_borrowers(loans, contacts),
    )
    events = timeline.before(latest=running_min("offer")).events

    elapsed_micros = col("at") - 1 + col("latest.negated_at")
    attribution_cols = {
        "contact": col("latest.key"),
        "gst_fecha": col("latest.gst_fecha"),
        "days_since_contact": floor(elapsed_micros / MICROS_PER_DAY),
    }
    in_window = elapsed_micros < lookback_days * MICROS_PER_DAY
    attributed = events.where(col("placed_at").isNotNull()).select(
        *loans.columns,
        *[
            when(in_window, value).alias(name)
            for name, value in attribution_cols.items()
        ]
    )
    return union_by_name([attributed, unattributable_loans(loans)])


def _filter_to_attribution_window(
    contacts: DataFrame, loans: DataFrame, lookback_days: int
) -> DataFrame:
    window_start = F.min("placed_at") - make_dt_interval(lit(lookback_days))
    bounds = loans.agg(
        window_start.cast("string"), F.max("placed_at").cast("string")
    ).first()
    return contacts.where(
        col("gst_fecha").between(
            *[lit(bound).cast("timestamp_ntz") for bound in bounds]
        )
    )


def first_loan_per_contact(attributed: DataFrame) -> DataFrame:
    """Return the earliest attributed loan per contact, identified by placement key; break ties by ``loan_id``."""
    key_cols = ["rut", *PLACEMENTS.key]
    other_cols = [
        name
        for name in attributed.columns
        if name not in (*key_cols, "placed_at", "loan_id")
    ]
    earliest = attributed.groupBy(key_cols).agg(
        F.min(struct("placed_at", "loan_id", *other_cols)).alias("loan")
    )
    return earliest.select(*key_cols, "loan.*")


def find_placements(
    loans: DataFrame,
    contacts: DataFrame,
    lookback_days: int = ATTRIBUTION_DAYS,
    *,
    incremental: bool = False
) -> DataFrame:
    """Return each contact's earliest attributed loan, with the contact's key (as placement key) and ``gst_fecha``.

    A contact's later loans are not reattributed to other contacts. All columns of ``loans`` are carried
    through, so prune unneeded ones first.
    """
    contact_key = ("contact.cmp_id", "contact.gst_nom_rut", "contact.gst_canal")
    key_cols = [
        col(source).alias(name) for source, name in zip(contact_key, PLACEMENTS.key)
    ]
    attributed = credit_loans(
        loans, contacts, lookback_days, incremental=incremental
    ).where(col("contact").isNotNull())
    return first_loan_per_contact(
        attributed.select(*key_cols, "gst_fecha", *loans.columns)
    )


def to_declared_schema(placements: DataFrame) -> DataFrame:
    """Select and rename placement columns to match the declared table schema."""
    loan_cols = [col(source).alias(name) for name, source in _LOAN_COLUMNS.items()]
    return placements.select(*PLACEMENTS.key, *loan_cols)


def from_declared_schema(placements: DataFrame) -> DataFrame:
    """Rename the loan columns of a stored placements table to their ``loans`` names, which the reports expect."""
    return placements.withColumnsRenamed(_LOAN_COLUMNS)


def merge_late_loans(
    placements: DataFrame, late_loans: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Merge late-arriving loans into the stored placements. The merge is idempotent."""
    candidates = find_placements(late_loans, contacts, incremental=True)
    return first_loan_per_contact(placements.unionByName(candidates))


def compare_placements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each placement with its previous loan id and outcome: ``inserted``, ``unchanged`` or ``replaced``."""
    previous = before.select(*PLACEMENTS.key, col("loan_id").alias("old_loan_id"))
    outcome = (
        when(isnull("old_loan_id"), "inserted")
        .when(col("old_loan_id") == col("loan_id"), "unchanged")
        .otherwise("replaced")
    )
    return after.join(previous, list(PLACEMENTS.key), "left").select(
        *PLACEMENTS.key,
        "loan_id",
        "net_amount",
        "old_loan_id",
        outcome.alias("outcome")
    )
