"""Detect messages sent in breach of contact compliance rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from loanreach.functions.values import is_set
from loanreach.operators.campaigns import is_channel_enabled, with_dates
from loanreach.operators.contacts import decode_contacts
from loanreach.operators.feed import get_person_events
from loanreach.operators.frames import union_by_name
from loanreach.operators.ruts import filter_valid_ruts, with_rut
from loanreach.operators.skew import join_lookup
from loanreach.sources.declared import CONTACTS


def find_breaches(
    contacts: DataFrame, campaigns: DataFrame, deceased: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return sent, dated contacts that breach a rule, with one flag per rule. Dates are compared by calendar day."""
    deaths = filter_valid_ruts(deceased, "afiliado_rut").select(
        "rut", "fecha_defuncion"
    )
    unsubscribes = (
        get_person_events(activity).where("unsubscribed").select("rut", "action_date")
    )
    cutoff_dates = (
        union_by_name([deaths, unsubscribes])
        .groupBy("rut")
        .agg(
            F.min("fecha_defuncion").alias("died_on"),
            F.min("action_date").alias("unsubscribed_on"),
        )
    )

    sent = decode_contacts(
        contacts.where(col("gst_enviado") & col("gst_fecha").isNotNull())
    )
    sent = join_lookup(with_rut(sent, "gst_nom_rut"), cutoff_dates, "rut")
    sent = join_lookup(
        sent, with_dates(campaigns).withColumn("exists", lit(True)), "cmp_id"
    )
    sent_date = col("gst_fecha").cast("date")
    rules = {
        "after_death": sent_date > col("died_on"),
        "after_unsubscribe": sent_date > col("unsubscribed_on"),
        "outside_dates": (sent_date < col("start_date"))
        | (sent_date > col("end_date")),
        "channel_disabled": col("exists") & ~is_channel_enabled(col("channel")),
    }
    flagged = sent.select(
        *CONTACTS.key,
        *[is_set(condition).alias(name) for name, condition in rules.items()]
    )
    return flagged.where(greatest(*rules))
