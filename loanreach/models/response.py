"""Message response models: open propensity, unsubscribe risk and concept recommendation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
)

from loanreach.functions.dates import before_period, shift_period
from loanreach.models.features import (
    USUAL_OPEN_RATE,
    latest_member_features,
    log_odds,
    open_rate,
    smoothed_mean,
)
from loanreach.models.fitting import fit_classifier, with_probability
from loanreach.operators.campaigns import campaign_concepts
from loanreach.operators.contacts import received_contacts
from loanreach.operators.pressure import get_received_with_prior_counts
from loanreach.operators.skew import join_lookup
from loanreach.sources.declared import CONTACTS
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import materialize
from loanreach.sources.store import Outputs

PRESSURE_DAYS = 30

# Prior weight, in contacts, used to smooth a person's open rate for a channel or concept toward their
# overall open rate.
TASTE_PRIOR_CONTACTS = 4


def _message_groups(preference_cols: Sequence[str]) -> dict[str, Column]:
    """Return a message's grouping keys: ``all``, plus one per preference column."""
    return {"all": lit("all")} | {
        name: concat(lit(f"{name}="), name) for name in preference_cols
    }


def build_recipient_profiles(
    training: DataFrame, members: DataFrame, preference_cols: Sequence[str]
) -> DataFrame:
    """Return each person's ``segment`` and ``habits``, a map of open and message counts by message group."""
    exploded = training.withColumn(
        "facet", explode(array(*_message_groups(preference_cols).values()))
    ).where(isnotnull("facet"))
    counts = struct(count_if("opened").alias("opens"), count("*").alias("n"))
    group_counts = exploded.groupBy("rut", "facet").agg(counts.alias("tally"))
    # The map size is bounded by the number of channels and concepts, regardless of message volume.
    profiles = group_counts.groupBy("rut").agg(
        map_from_entries(collect_list(struct("facet", "tally"))).alias("habits")
    )
    return profiles.join(members.select("rut", "segment"), "rut", "full")


def message_features(preference_cols: Sequence[str]) -> dict[str, Column]:
    """Return the feature expressions for messages joined to their recipient profiles.

    Counts are leave-one-out to prevent target leakage: each training message is subtracted from its
    recipient's ``habits``.
    """
    group_keys = _message_groups(preference_cols)

    def leave_one_out_counts(group: str) -> tuple[Column, Column]:
        counts = try_element_at("habits", group_keys[group])
        is_training = col("is_training")
        return counts["opens"] - (is_training & col("opened")).cast("int"), counts[
            "n"
        ] - is_training.cast("int")

    overall_rate = open_rate(*leave_one_out_counts("all"))
    features = {
        "segment": col("segment"),
        "segment_channel": concat_ws("/", "segment", "channel"),
        "pressure": log1p("prior_contacts"),
        "openness": log_odds(overall_rate),
    }
    for name in preference_cols:
        features[name] = col(name)
        group_rate = smoothed_mean(
            *leave_one_out_counts(name), overall_rate, TASTE_PRIOR_CONTACTS
        )
        features[f"likes_{name}"] = log_odds(group_rate) - log_odds(overall_rate)
    return features


def _load_messages(inputs: Inputs, period: int) -> DataFrame:
    """Load received contacts with ``prior_contacts``, flagging those through ``period`` as training data."""
    contacts = inputs.read("contacts").withColumn(
        "is_training", before_period("gst_fecha", shift_period(period, 1))
    )
    columns = [*CONTACTS.key, "channel", "opened", "unsubscribed", "is_training"]
    return materialize(get_received_with_prior_counts(contacts, PRESSURE_DAYS, columns))


def _score_later_messages(
    messages: DataFrame,
    members: DataFrame,
    label_col: str,
    preference_cols: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    """Fit a classifier on the training messages, save ``recipients`` and ``model``, and score the rest."""
    recipients = outputs.table("recipients")
    recipients.replace(
        build_recipient_profiles(
            messages.where("is_training"), members, preference_cols
        )
    )
    features = message_features(preference_cols)
    examples = (
        join_lookup(messages, recipients.read(), "rut")
        .withColumns(features)
        .drop("habits")
    )
    model = fit_classifier(
        examples.where("is_training"),
        label_col,
        list(features),
        outputs.new_version("model"),
    )
    scored = with_probability(examples.where(~col("is_training")), model, "score")
    return scored.select(*CONTACTS.key, label_col, "score")


def open_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202402,
) -> DataFrame:
    """Predict the open probability of each contact received after ``period``."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir).within("open_propensity")
    concepts = campaign_concepts(inputs.read("campaigns")).withColumnRenamed(
        "cmp_id", "gst_cmp_id"
    )
    messages = join_lookup(_load_messages(inputs, period), concepts, "gst_cmp_id")
    members = latest_member_features(inputs.read("members"), period)
    return _score_later_messages(
        messages, members, "opened", ["channel", "concept"], outputs
    )


def unsubscribe_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401,
) -> DataFrame:
    """Predict the unsubscribe probability of each contact received after ``period``."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir).within("unsubscribe_risk")
    members = latest_member_features(inputs.read("members"), period)
    return _score_later_messages(
        _load_messages(inputs, period), members, "unsubscribed", ["channel"], outputs
    )


def concept_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202401,
) -> DataFrame:
    """Recommend to each person the previously offered concept that they are most likely to open.

    Estimated open rates are written to ``concept_preferences``. Each is smoothed toward the person's overall
    rate, scaled by the concept's popularity, so a single open doesn't outweigh a consistent history.
    """
    inputs = Inputs(spark, data_dir)
    preferences_table = Outputs(spark, output_dir).table("concept_preferences")
    past_contacts = inputs.read("contacts").where(
        before_period("gst_fecha", shift_period(period, 1))
    )
    offers = join_lookup(
        received_contacts(past_contacts),
        campaign_concepts(inputs.read("campaigns")),
        "cmp_id",
        "inner",
    )
    counts = offers.groupBy("rut", "concept").agg(
        count_if("opened").alias("opens"), count("*").alias("n")
    )
    counts = materialize(counts)

    def compute_open_odds(group_col: str) -> DataFrame:
        rate = open_rate(F.sum("opens"), F.sum("n"))
        return counts.groupBy(group_col).agg(
            (rate / (1 - rate)).alias(f"{group_col}_odds")
        )

    prior_odds = (
        col("rut_odds") * col("concept_odds") * (1 - USUAL_OPEN_RATE) / USUAL_OPEN_RATE
    )
    preference = smoothed_mean(
        col("opens"), col("n"), prior_odds / (1 + prior_odds), TASTE_PRIOR_CONTACTS
    )
    with_odds = join_lookup(
        join_lookup(counts, compute_open_odds("concept"), "concept"),
        compute_open_odds("rut"),
        "rut",
    )
    preferences_table.replace(
        with_odds.select(*counts.columns, preference.alias("preference"))
    )
    return (
        preferences_table.read()
        .groupBy("rut")
        .agg(
            F.sum("opens").alias("n_opened"),
            F.min(struct(-col("preference"), "concept"))["concept"].alias("concept"),
        )
    )
