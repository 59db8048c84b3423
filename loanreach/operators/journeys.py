"""Markov-chain attribution: the share of loans that would be lost if a channel were removed.

A journey is a person's received contacts up to their next loan (converted), or after their last loan (not
converted). Spark counts the transitions between channels, which define a chain with one state per channel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from loanreach.functions.values import is_set, safe_divide
from loanreach.operators.attribution import find_skewed_borrowers, attributable_loans
from loanreach.operators.contacts import contact_sort_key, received_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.matrices import TILE_SIZE, invert
from loanreach.operators.numbering import add_row_number
from loanreach.operators.timeline import Timeline, running_min
from loanreach.sources.scratch import materialize


def count_transitions(contacts: DataFrame, loans: DataFrame) -> DataFrame:
    """Count transitions from each ``channel`` to a ``next_channel``, a loan (``converts``) or no further event."""
    touchpoints = received_contacts(contacts).select(
        "rut", "at", contact_sort_key().alias("key")
    )
    events = union_by_name([touchpoints, attributable_loans(loans).select("rut", "at")])
    events = events.select(
        "rut", "at", struct(isnull("key").alias("is_loan"), "key").alias("tie")
    )
    timeline = Timeline.of(events, find_skewed_borrowers(loans, contacts), tie="tie")
    events_with_next = timeline.after(next=running_min(struct("at", "tie"))).events
    by_transition = events_with_next.where(~col("tie.is_loan")).groupBy(
        col("tie.key.channel").alias("channel"),
        col("next.tie.key.channel").alias("next_channel"),
        is_set("next.tie.is_loan").alias("converts"),
    )
    return by_transition.agg(count("*").alias("n"))


def compute_removal_effects(
    transitions: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the conversion probability with and without each channel, and the resulting removal effect.

    Removing a channel loses the journeys that reach it and would have converted from there. Both probabilities
    come from a single inversion for all channels: the diagonal matrix of contact counts minus the matrix of
    transition counts.
    """
    transitions = materialize(transitions)
    n = col("n")
    edges = transitions.where(isnotnull("next_channel"))
    endpoints = union_by_name(
        [
            transitions,
            edges.select(col("next_channel").alias("channel"), n.alias("arrivals")),
        ]
    )
    channel_counts = endpoints.groupBy("channel").agg(
        F.sum(n).alias("n_touches"),
        F.sum(n * col("converts").cast("int")).alias("conversions"),
        (F.sum(n) - zeroifnull(F.sum("arrivals"))).alias("starts"),
    )
    states = add_row_number(channel_counts, ["channel"], "state").withColumn(
        "state", col("state") - 1
    )
    n_states, n_journeys = states.agg(count("*"), F.sum("starts")).first()

    def select_states(index_name: str, *columns: str) -> DataFrame:
        return states.select(col("state").alias(index_name), *columns)

    targets = select_states("column", "channel").withColumnRenamed(
        "channel", "next_channel"
    )
    indexed_edges = edges.join(select_states("row", "channel"), "channel").join(
        targets, "next_channel"
    )
    entries = indexed_edges.select("row", "column", -n).union(
        states.select("state", "state", "n_touches")
    )
    inverse = invert(entries.toDF("row", "column", "value"), n_states, tile_size)

    value = col("value")
    row = col("row")
    column = col("column")
    weighted = inverse.join(select_states("row", "starts"), "row").join(
        select_states("column", "conversions"), "column"
    )
    conversion_probs = weighted.groupBy(row.alias("state")).agg(
        F.sum(value * col("conversions")).alias("p_onward")
    )
    p_reach = (
        F.sum(value * col("starts"))
        / (n_journeys or 1)
        / F.sum(when(row == column, value))
    )
    reach_probs = weighted.groupBy(column.alias("state")).agg(p_reach.alias("p_reach"))
    channels = materialize(
        states.join(conversion_probs, "state").join(reach_probs, "state")
    )

    p_convert = lit(
        (channels.agg(F.sum(col("starts") * col("p_onward"))).first()[0] or 0)
        / (n_journeys or 1)
    )
    p_without = greatest(p_convert - col("p_reach") * col("p_onward"), lit(0.0))
    channel_probs = channels.select(
        "channel",
        "n_touches",
        p_convert.alias("p_convert"),
        p_without.alias("p_without"),
    )
    return channel_probs.withColumn(
        "removal_effect", 1 - safe_divide("p_without", "p_convert")
    )
