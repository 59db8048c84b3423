"""Allocate each person to one of several competing campaigns in priority order, subject to campaign quotas.

Each assignment depends on earlier ones only through which campaigns are full. Once each campaign's cutoff
(the rank, ``turn``, at which it fills up) is known, everyone can be assigned in parallel. Cutoffs are found
by deferred acceptance: assign everyone using the current cutoffs, then move each oversubscribed campaign's
cutoff to the rank where its running count of assignments reaches its quota. Cutoffs only decrease, and each
iteration finalises at least one more of them.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    col,
    collect_list,
    desc_nulls_last,
    floor,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from loanreach.functions.values import code
from loanreach.operators.campaigns import campaign_concepts
from loanreach.operators.contacts import decode_contacts
from loanreach.operators.numbering import add_row_number
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.operators.skew import collect_bounded, join_lookup

# Ranks per block, equal to the bits in a Spark bitmap. With under a billion RUTs, there are under 31,000 blocks.
BLOCK_SIZE = 2**15


@dataclass(frozen=True)
class Offer:
    """A competing campaign and its planned audience size."""

    cmp_id: int
    concept: str | None
    planned: int


def collect_competing_offers(campaigns: DataFrame) -> list[Offer]:
    """Collect the campaigns with a positive planned audience size, sorted by id."""
    competing = campaigns.where(col("cmp_cant_nomina") > 0)
    rows = collect_bounded(
        competing.select("cmp_id", code("cmp_concepto"), "cmp_cant_nomina"), "campaigns"
    )
    return [Offer(*row) for row in sorted(rows, key=lambda row: row.cmp_id)]


def concept_interest(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return ``(rut, opens)``, where ``opens`` maps each concept to the person's count of opened contacts."""
    opened = filter_valid_ruts(decode_contacts(contacts).where("opened"), "gst_nom_rut")
    open_counts = (
        join_lookup(opened, campaign_concepts(campaigns), "cmp_id", "inner")
        .groupBy("rut", "concept")
        .count()
    )
    opens = map_from_entries(collect_list(struct("concept", "count")))
    return open_counts.groupBy("rut").agg(opens.alias("opens"))


def allocate(
    people: DataFrame,
    offers: list[Offer],
    interest: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign people to their preferred available campaign by descending credit limit, as ``(rut, cmp_id, interest)``.

    Quotas are proportional to the planned audience sizes and rounded up, so total capacity covers everyone.
    """
    if not 0 < block_size <= BLOCK_SIZE:
        raise ValueError(f"A block must hold between 1 and {BLOCK_SIZE:,} turns")
    if not offers:
        null_bigint = lit(None).cast("bigint")
        return people.select(
            "rut", null_bigint.alias("cmp_id"), null_bigint.alias("interest")
        )

    candidates = people.select("rut", "preaprobado").join(interest, "rut", "left")
    candidates = candidates.withColumn("wishes", _ranked_preferences(offers)).drop(
        "opens"
    )
    ranked = add_row_number(candidates, [desc_nulls_last("preaprobado"), "rut"], "turn")
    n_people = ranked.count()
    n_planned = sum(offer.planned for offer in offers)
    quotas = [ceil(Fraction(n_people * offer.planned, n_planned)) for offer in offers]

    cutoffs = [n_people] * len(offers)
    while new_cutoffs := _find_quota_cutoffs(
        ranked.select("turn", _best_available_offer(cutoffs)["offer"].alias("offer")),
        quotas,
        block_size,
    ):
        cutoffs = [
            new_cutoffs.get(offer_index, cutoff)
            for offer_index, cutoff in enumerate(cutoffs)
        ]
    return ranked.withColumn("choice", _best_available_offer(cutoffs)).select(
        "rut",
        lit([offer.cmp_id for offer in offers])[col("choice.offer")]
        .cast("bigint")
        .alias("cmp_id"),
        (-col("choice.disinterest")).alias("interest"),
    )


def _ranked_preferences(offers: list[Offer]) -> Column:
    """Return a person's offer preferences by descending interest, breaking ties by offer index (id order)."""

    def build_preference(index: int, offer: Offer) -> Column:
        opens = zeroifnull(try_element_at("opens", lit(offer.concept).cast("string")))
        return struct((-opens).alias("disinterest"), lit(index).alias("offer"))

    return sort_array(
        array([build_preference(index, offer) for index, offer in enumerate(offers)])
    )


def _best_available_offer(cutoffs: list[int]) -> Column:
    """Return a person's top preference among the offers whose cutoff is at or after their rank."""
    return F.filter(
        "wishes", lambda preference: col("turn") <= lit(cutoffs)[preference["offer"]]
    )[0]


def _find_quota_cutoffs(
    assignments: DataFrame, quotas: list[int], block_size: int
) -> dict[int, int]:
    """Return the rank at which each oversubscribed offer reaches its quota.

    A single scan aggregates an offer's assignments into one bitmap per block of ranks. A running count finds
    the block in which the quota is reached, and that block's bitmap gives the exact rank.
    """
    block = floor(col("turn") / block_size).alias("block")
    offset = col("turn") % block_size
    blocks = assignments.groupBy("offer", block).agg(
        bitmap_construct_agg(offset).alias("takers")
    )
    offer_window = Window.partitionBy("offer")
    quota = lit(quotas)[col("offer")]
    n_assigned = bitmap_count("takers")
    remaining_quota = (
        quota - F.sum(n_assigned).over(offer_window.orderBy("block")) + n_assigned
    )
    blocks = blocks.withColumn(
        "left", when(F.sum(n_assigned).over(offer_window) > quota, remaining_quota)
    )
    cutoff_blocks = blocks.where(col("left").between(1, n_assigned)).collect()
    return {
        row.offer: row.block * block_size + _set_bit_positions(row.takers)[row.left - 1]
        for row in cutoff_blocks
    }


def _set_bit_positions(bitmap: bytes) -> list[int]:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
    ).tolist()
