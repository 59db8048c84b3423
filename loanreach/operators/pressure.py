"""Measure contact frequency and its effect on response, detect bounce streaks and apply contact cooldowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loanreach.functions.dates import MICROS_PER_DAY
from loanreach.functions.values import is_set, safe_divide
from loanreach.operators.contacts import (
    dated_contacts,
    contact_sort_key,
    received_contacts,
)
from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import (
    force_reshuffle,
    find_hot_keys,
    join_lookup,
    split_by_hot_keys,
)
from loanreach.operators.timeline import Timeline, running_min, running_sum
from loanreach.sources.scratch import materialize


def get_received_with_prior_counts(
    contacts: DataFrame, lookback_days: int, columns: Sequence[str]
) -> DataFrame:
    """Return received contacts with ``prior_contacts``, the person's count over the preceding ``lookback_days``.

    Contacts with the same timestamp don't count toward each other. ``rut`` and ``columns`` are retained.
    """
    # Sliding-window count as a running sum: +1 when a contact occurs, -1 when it leaves the window.
    arrival = struct("at", lit(1).alias("step"), struct(*columns).alias("contact"))
    expires_at = (col("at") + lookback_days * MICROS_PER_DAY).alias("at")
    expiry = struct(expires_at, lit(-1).alias("step"), lit(None).alias("contact"))
    deltas = received_contacts(contacts).select("rut", inline(array(arrival, expiry)))
    events = (
        Timeline.of(deltas, find_hot_keys((contacts, "gst_nom_rut")))
        .before(prior=running_sum("step"))
        .events
    )
    return events.where(col("step") > 0).select(
        "rut", "contact.*", zeroifnull("prior").alias("prior_contacts")
    )


def response_by_pressure(contacts: DataFrame, lookback_days: int) -> DataFrame:
    """Compute open and unsubscribe rates by channel and number of contacts received in the lookback window."""
    received = get_received_with_prior_counts(
        contacts, lookback_days, ["channel", "opened", "unsubscribed"]
    )
    counts = received.groupBy("channel", "prior_contacts").agg(
        count("*").alias("n_contacts"),
        count_if("opened").alias("opened"),
        count_if("unsubscribed").alias("unsubscribed"),
    )
    return counts.withColumns(
        {
            "open_rate": safe_divide("opened", "n_contacts"),
            "unsubscribe_rate": safe_divide("unsubscribed", "n_contacts"),
        }
    )


def find_trailing_bounce_streaks(contacts: DataFrame, min_bounces: int) -> DataFrame:
    """Find person and channel pairs whose latest ``min_bounces`` or more deliveries all bounced.

    The trailing streak is every bounce after the last successful delivery, so no sort is needed.
    """
    deliveries = dated_contacts(contacts.where(col("gst_recibido").isNotNull()))
    keys = ["rut", "channel"]
    is_bounce = col("gst_recibido") == 0
    sort_key = struct("gst_fecha", contact_sort_key().alias("key"))
    delivery_stats = deliveries.groupBy(keys).agg(
        F.max(when(~is_bounce, sort_key)).alias("last_received"),
        count_if(is_bounce).alias("all_bounces"),
    )
    candidates = delivery_stats.where(col("all_bounces") >= min_bounces)
    bounces = force_reshuffle(
        join_lookup(deliveries.where(is_bounce), candidates, keys, "inner"), keys
    )
    streaks = (
        bounces.where(~is_set(sort_key < col("last_received")))
        .groupBy(keys)
        .agg(
            count("*").alias("n_bounces"),
            F.min("gst_fecha").alias("first_bounce_at"),
            F.max("gst_fecha").alias("last_bounce_at"),
            F.max("last_received.gst_fecha").alias("last_received_at"),
        )
    )
    return streaks.where(col("n_bounces") >= min_bounces)


def get_sent_contacts(contacts: DataFrame) -> DataFrame:
    """Return dated contacts that were sent, regardless of delivery status."""
    return dated_contacts(contacts.where("gst_enviado"))


def apply_cooldown(contacts: DataFrame, cooldown_days: int) -> DataFrame:
    """Keep sent contacts that occur at least ``cooldown_days`` after the person's previous allowed contact.

    Regular keys use a single fold over their history. Hot keys' histories are never collected in one task.
    """
    if cooldown_days < 1:
        raise ValueError("The rest period must be at least one day")
    cooldown_micros = cooldown_days * MICROS_PER_DAY
    hot_keys = find_hot_keys((contacts, "gst_nom_rut"))
    contact = struct("at", contact_sort_key().alias("key"), "clicked").alias("contact")
    regular_df, hot_df = split_by_hot_keys(
        get_sent_contacts(contacts).select("rut", "at", contact), hot_keys
    )
    allowed = _apply_cooldown_by_fold(regular_df, cooldown_micros)
    if hot_keys is not None:
        allowed = allowed.unionByName(
            _apply_cooldown_by_pointer_jumping(hot_df, cooldown_micros, hot_keys)
        )
    return allowed.select("rut", "contact.at", "contact.key.*", "contact.clicked")


def _apply_cooldown_by_fold(contacts: DataFrame, cooldown_micros: int) -> DataFrame:
    def append_if_allowed(acc: Column, contact: Column) -> Column:
        cooldown_elapsed = contact["at"] - element_at(acc, -1)["at"] >= cooldown_micros
        return when(cooldown_elapsed, concat(acc, array(contact))).otherwise(acc)

    histories = contacts.groupBy("rut").agg(
        sort_array(collect_list("contact")).alias("history")
    )
    allowed = aggregate("history", F.slice("history", 1, 1), append_if_allowed)
    return histories.select("rut", explode(allowed).alias("contact"))


def _apply_cooldown_by_pointer_jumping(
    contacts: DataFrame, cooldown_micros: int, hot_keys: DataFrame
) -> DataFrame:
    """Link each timestamp to the first one after its cooldown, and keep those reachable from the earliest.

    Each iteration doubles both the resolved chain length and the pointer distance, so a year of weekly
    contacts takes six iterations.
    """
    keys = ["rut", "at"]
    deduped = materialize(contacts.groupBy(keys).agg(F.min("contact").alias("contact")))
    expiries = deduped.select(
        "rut", col("at").alias("origin"), (col("at") + cooldown_micros - 1).alias("at")
    )
    timeline = Timeline.of(
        union_by_name([deduped.select(*keys, col("at").alias("candidate")), expiries]),
        hot_keys,
    )
    successors = timeline.after(target=running_min("candidate")).events
    pointers = materialize(
        successors.select("rut", col("origin").alias("at"), "target").dropna()
    )

    chain = deduped.groupBy("rut").agg(F.min("at").alias("at"))
    while not pointers.isEmpty():
        next_nodes = pointers.join(chain, keys, "left_semi").select(
            "rut", col("target").alias("at")
        )
        chain = materialize(chain.unionByName(next_nodes))
        next_hops = pointers.toDF("rut", "target", "beyond")
        two_hop_pointers = join_lookup(pointers, next_hops, ["rut", "target"], "inner")
        pointers = materialize(
            two_hop_pointers.select(*keys, col("beyond").alias("target"))
        )
    return deduped.join(chain, keys, "left_semi").select("rut", "contact")


def measure_cooldown_impact(contacts: DataFrame, cooldown_days: int) -> DataFrame:
    """Count the sent contacts a cooldown would allow and block, and the clicks lost, per campaign and channel."""

    def count_contacts_and_clicks(df: DataFrame, suffix: str) -> DataFrame:
        counts = count("*").alias(f"n_{suffix}"), count_if("clicked").alias(
            f"clicks_{suffix}"
        )
        return df.groupBy("cmp_id", "channel").agg(*counts)

    allowed = count_contacts_and_clicks(
        apply_cooldown(contacts, cooldown_days), "allowed"
    )
    joined = (
        count_contacts_and_clicks(get_sent_contacts(contacts), "sent")
        .join(allowed, ["cmp_id", "channel"], "left")
        .fillna(0)
    )
    return joined.select(
        "cmp_id",
        "channel",
        "n_allowed",
        (col("n_sent") - col("n_allowed")).alias("n_blocked"),
        (col("clicks_sent") - col("clicks_allowed")).alias("clicks_lost"),
    )
