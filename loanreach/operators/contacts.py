"""Decode, upsert and aggregate contacts, which are stored as one row per campaign, RUT and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from loanreach.functions.dates import micros
from loanreach.functions.values import code, is_set, safe_divide
from loanreach.operators.frames import union_by_name
from loanreach.operators.ruts import filter_valid_ruts, with_rut

# Maps each response funnel stage to its source column.
STAGE_COLUMNS = {
    "sent": "gst_enviado",
    "received": "gst_recibido",
    "opened": "gst_abierto",
    "clicked": "gst_click",
    "unsubscribed": "gst_desuscrito",
}

# Aggregate used per column to merge records of the same contact. gst_recibido uses min to preserve bounces.
_MERGE_AGGREGATES = {
    "gst_fecha": F.min,
    "gst_enviado": bool_or,
    "gst_recibido": F.min,
    "gst_abierto": bool_or,
    "gst_click": bool_or,
    "gst_desuscrito": bool_or,
}

UNUSABLE_RUT = "unusable_rut"


def decode_contacts(contacts: DataFrame) -> DataFrame:
    """Add ``cmp_id``, the ``channel`` code, and a boolean column for each funnel stage."""
    stage_flags = {stage: is_set(column) for stage, column in STAGE_COLUMNS.items()}
    return contacts.withColumns(
        {"cmp_id": col("gst_cmp_id"), "channel": code("gst_canal"), **stage_flags}
    )


def contact_sort_key() -> Column:
    """Return the sort key that breaks ties between decoded contacts with the same timestamp."""
    return struct("cmp_id", "channel", "gst_nom_rut", "gst_canal")


def dated_contacts(contacts: DataFrame) -> DataFrame:
    """Return decoded contacts with a valid ``rut`` and a timestamp, which is added as ``at`` in microseconds."""
    dated = decode_contacts(contacts.where(col("gst_fecha").isNotNull()))
    return filter_valid_ruts(dated, "gst_nom_rut").withColumn("at", micros("gst_fecha"))


def received_contacts(contacts: DataFrame) -> DataFrame:
    """Return the dated contacts that were delivered."""
    return dated_contacts(contacts.where(col("gst_recibido") != 0))


def unidentified_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts that a merge drops for an invalid RUT, with a ``reason`` column."""
    invalid_df = with_rut(contacts, "gst_nom_rut").where(col("rut").isNull())
    return invalid_df.select(*contacts.columns, lit(UNUSABLE_RUT).alias("reason"))


def merge_records(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate contact records to one row per ``cmp_id``, ``rut`` and ``channel``.

    Every value column uses min or boolean OR, so duplicates, batching and row order don't affect the result.
    ``extra_aggs`` are additional aggregates to include in the output.
    """
    aggs = [
        agg_func(column).alias(column) for column, agg_func in _MERGE_AGGREGATES.items()
    ]
    merged = records.groupBy("cmp_id", "rut", "channel").agg(*aggs, *extra_aggs)
    return merged.withColumn("rut", col("rut").cast("string")).withColumnsRenamed(
        {"cmp_id": "gst_cmp_id", "rut": "gst_nom_rut", "channel": "gst_canal"}
    )


def upsert_contacts(
    existing_df: DataFrame, updates: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Upsert feed records into stored contacts in a single shuffle, recording each key's ``origin``.

    Stored rows with the same normalized key are also merged, and contacts with an invalid RUT are dropped.
    ``prior_state``, a previous merge's output, is included but doesn't count as an origin, so replays are idempotent.
    """
    contact_dfs = [
        existing_df.withColumn("is_stored", lit(True)),
        *([] if prior_state is None else [prior_state]),
    ]
    valid_df = filter_valid_ruts(
        decode_contacts(union_by_name(contact_dfs)), "gst_nom_rut"
    )
    origin = (
        when(isnull(F.max("is_fed")), "stored")
        .when(isnull(F.max("is_stored")), "feed")
        .otherwise("both")
    )
    return merge_records(
        union_by_name([valid_df, updates.withColumn("is_fed", lit(True))]),
        origin.alias("origin"),
    )


def count_funnel(contacts: DataFrame) -> DataFrame:
    """Compute funnel counts and rates per campaign and channel. Stages are independent, so rates may exceed 1."""
    stage_counts = (
        decode_contacts(contacts)
        .groupBy("cmp_id", "channel")
        .agg(
            count("*").alias("n_contacts"),
            *[count_if(stage).alias(stage) for stage in STAGE_COLUMNS]
        )
    )
    return stage_counts.withColumns(
        {
            "receive_rate": safe_divide("received", "sent"),
            "open_rate": safe_divide("opened", "received"),
            "click_rate": safe_divide("clicked", "opened"),
            "unsubscribe_rate": safe_divide("unsubscribed", "received"),
        }
    )
