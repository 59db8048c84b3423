from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from loanreach.operators.feed import find_new_unsubscribers
from loanreach.operators.journeys import compute_removal_effects
from loanreach.operators.skew import MAX_GROUP_ROWS_KEY
from loanreach.operators.touches import count_channel_paths
from loanreach.plans import engagement, measurement
from loanreach.plans.engagement_sql import CONTACT_UPSERT_SQL
from loanreach.plans.measurement_sql import CHANNEL_PATHS_SQL
from loanreach.plans.shared_sql import KEY_ORDER, query
from loanreach.sources.declared import CONTACTS, PLACEMENTS
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    collect_sorted_rows,
    settings,
    stopping_before_commit,
)

NOON = datetime(2024, 1, 1, 12)


def test_attribution_window_includes_start_and_excludes_end(spark, tables):
    window = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    input_dir = tables(
        contacts=[
            (2, "7", "SMS", NOON, True, 1),
            (1, "07-5", "sms ", NOON, True, 1),
            (3, "7", "SMS", NOON + microsecond, True, 0),
        ],
        loans=[
            (1, 7, NOON - microsecond),
            (2, 7, NOON),
            (3, 7, NOON + window - microsecond),
            (4, 7, NOON + window),
        ],
    )
    attributed_df = measurement.placement_attribute(spark, input_dir).select(
        "loan_id", "gst_cmp_id", "gst_nom_rut"
    )
    assert collect_sorted_rows(attributed_df) == [(2, 1, "07-5"), (3, 1, "07-5")]


def test_loan_attribution_uses_one_shuffle_and_no_join(spark, sample_dir):
    plan = executed_plan(measurement.placement_attribute(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_channel_paths_are_complete_across_chunks(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    paths_df = count_channel_paths(
        inputs.read("loans"), inputs.read("contacts"), piece_size=3
    )
    assert_matches_sql(paths_df, awkward_dir, CHANNEL_PATHS_SQL)


def _expected_journeys(input_dir: str) -> list[list]:
    events_sql = f"""
        SELECT rut, channel FROM (
            SELECT *, gst_fecha AS time FROM received_row UNION ALL BY NAME
            SELECT rut, placed_at AS time FROM loan_row WHERE rut IS NOT NULL AND placed_at IS NOT NULL)
        ORDER BY rut, time, channel IS NULL, {KEY_ORDER}"""
    journeys = []
    for _, history in groupby(
        connect_duckdb(input_dir).sql(query(events_sql)).fetchall(),
        key=lambda event: event[0],
    ):
        channels = []
        for _, channel in history:
            if channel is None:
                journeys.append([None, *channels, True])
            channels = [] if channel is None else [*channels, channel]
        journeys.append([None, *channels, False])
    return [journey for journey in journeys if len(journey) > 2]


@pytest.mark.parametrize(
    ("folder", "group_rows"),
    [("awkward_dir", 5_000), ("awkward_dir", 12), ("sample_dir", 5_000)],
)
def test_removal_effects_match_iterative_markov_solution(
    spark, request, folder, group_rows
):
    folder = request.getfixturevalue(folder)
    transitions = Counter(
        transition
        for journey in _expected_journeys(folder)
        for transition in pairwise(journey)
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())

    def compute_conversion_prob(removed_channel: object) -> float:
        probs = {True: 1.0}
        for _ in range(3_000):
            next_probs = Counter({True: 1.0})
            for (source, target), n in transitions.items():
                next_probs[source] += (
                    0
                    if source == removed_channel
                    else probs.get(target, 0) * n / outgoing_counts[source]
                )
            probs = next_probs
        return probs[None]

    baseline = compute_conversion_prob(removed_channel=...)
    channels = [state for state in outgoing_counts if state is not None]
    expected = [
        (
            name,
            outgoing_counts[name],
            baseline,
            compute_conversion_prob(name),
            1 - compute_conversion_prob(name) / baseline,
        )
        for name in channels
    ]
    with settings(spark, {MAX_GROUP_ROWS_KEY: group_rows}):
        assert_same_rows(measurement.markov_attribution(spark, folder), expected)


def test_removal_effect_is_null_without_loans(spark, tables):
    input_dir = tables(contacts=[(1, "7", "SMS", NOON, True, 1)])
    assert collect_sorted_rows(measurement.markov_attribution(spark, input_dir)) == [
        ("SMS", 1, 0.0, 0.0, None)
    ]


def test_measurement_run_is_idempotent_and_keeps_keys_unique(
    spark, awkward_dir, output_dir
):
    def run_and_collect() -> list[list[tuple]]:
        measurement.measurement_run(spark, awkward_dir, output_dir)
        stored_dfs = [
            Outputs(spark, output_dir).table(table.name).read()
            for table in (CONTACTS, PLACEMENTS)
        ]
        assert [df.schema.simpleString() for df in stored_dfs] == [
            table.schema.simpleString() for table in (CONTACTS, PLACEMENTS)
        ]
        return [collect_sorted_rows(df) for df in stored_dfs]

    first_run = run_and_collect()
    assert all(0 < len(rows) == len({row[:3] for row in rows}) for rows in first_run)
    assert run_and_collect() == first_run


def test_placement_restate_is_idempotent(spark, awkward_dir, output_dir):
    first_run = collect_sorted_rows(
        measurement.placement_restate(spark, awkward_dir, output_dir)
    )
    second_run = collect_sorted_rows(
        measurement.placement_restate(spark, awkward_dir, output_dir)
    )
    assert {row[-1] for row in first_run} == {"inserted", "replaced", "unchanged"}
    assert second_run == [(*row[:5], row[3], "unchanged") for row in first_run]


def test_contact_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tables, output_dir
):
    rows = generate_edge_case_tables(seed=1)
    late_dir, early_dir = (
        tables(**rows | {"activity": batch})
        for batch in (rows["activity"][300:], rows["activity"][:400])
    )
    rows_before = collect_sorted_rows(
        engagement.contact_upsert(spark, late_dir, output_dir).drop("origin")
    )
    with stopping_before_commit("contacts"):
        engagement.contact_upsert(spark, early_dir, output_dir)
    assert (
        collect_sorted_rows(Outputs(spark, output_dir).table("contacts").read())
        == rows_before
    )
    merged_df = engagement.contact_upsert(spark, early_dir, output_dir).drop("origin")
    assert_matches_sql(
        merged_df, awkward_dir, f"SELECT * EXCLUDE (origin) FROM ({CONTACT_UPSERT_SQL})"
    )


def test_contact_upsert_quarantines_unmatched_rows_with_reason(
    spark, tables, output_dir
):
    input_dir = tables(
        campaigns=[{"cmp_id": 1, "nomina_sms": 10, "nomina_mail": 10}],
        activity=[(10, "7"), (10, "junk"), (11, "7"), (11, "7"), (11, None)],
        contacts=[(1, "0", "SMS"), (1, "8", "SMS")],
    )
    engagement.contact_upsert(spark, input_dir, output_dir)
    outputs = Outputs(spark, output_dir)
    reasons = [
        (10, "unusable_rut"),
        (11, "unknown_roster"),
        (11, "unknown_roster"),
        (11, "unusable_rut"),
    ]
    assert (
        collect_sorted_rows(
            outputs.table("activity_set_aside").read().select("ges_nomina", "reason")
        )
        == reasons
    )
    assert collect_sorted_rows(
        outputs.table("contacts_set_aside").read().select("gst_nom_rut")
    ) == [("0",)]


def test_blacklist_refresh_keeps_earlier_additions_and_recovers_from_interruption(
    spark, tables, output_dir
):
    def write_unsubscribe_feed(rut: str) -> str:
        unsubscribe = {
            "ges_nomina": 10,
            "ges_afiliado_rut": rut,
            "ges_desuscrito": 1,
            "ges_fecha_envio": date.min,
        }
        return tables(
            campaigns=[{"cmp_id": 1, "nomina_sms": 10}],
            blacklist=[("0.5-1", 1, 10)] * 2,
            activity=[unsubscribe],
        )

    def read_blacklist() -> list[tuple]:
        return collect_sorted_rows(
            Outputs(spark, output_dir)
            .table("blacklist")
            .read()
            .drop("camp_id", "nomina_id", "email")
        )

    engagement.blacklist_refresh(spark, write_unsubscribe_feed("007"), output_dir)
    with stopping_before_commit("blacklist"):
        engagement.blacklist_refresh(spark, write_unsubscribe_feed("8"), output_dir)
    assert read_blacklist() == [("0.5-1",), ("0.5-1",), ("7",)]
    for rut in ("7", "5", "8"):
        refreshed_df = engagement.blacklist_refresh(
            spark, write_unsubscribe_feed(rut), output_dir
        ).select("afiliado_rut", "added")
    assert collect_sorted_rows(refreshed_df) == [
        ("0.5-1", False),
        ("0.5-1", False),
        ("7", False),
        ("8", True),
    ]
    assert read_blacklist() == [("0.5-1",), ("0.5-1",), ("7",), ("8",)]


def test_unsubscribe_filter_is_pushed_down_to_scan(spark, sample_dir):
    unsubscribers_df = find_new_unsubscribers(
        *Inputs(spark, sample_dir).read_all("blacklist", "activity", "campaigns")
    )
    assert "Not(EqualTo(ges_desuscrito,0))" in executed_plan(unsubscribers_df)


def test_touches_are_shuffled_before_explode_and_without_raw_keys(spark, tables):
    input_dir = tables(
        contacts=[(1, "7", "SMS", datetime(2024, 1, 1), True, 1)],
        loans=[(1, 7, datetime(2024, 1, 2))],
    )
    plan = executed_plan(measurement.multi_touch_attribution(spark, input_dir))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(rut")
    assert "explode([1,-1])" not in before_shuffle and "[1,-1]" in after_shuffle
    assert "struct(cmp_id" in before_shuffle and ", gst_nom_rut, " not in before_shuffle


def test_removal_effects_with_400_channels(spark):
    rng = np.random.default_rng(3)
    transition_counts = rng.integers(1, 4, (400, 400))
    conversion_counts = rng.integers(1, 300, 400)
    rows = [
        (f"C{i:03}", f"C{j:03}", False, int(n))
        for (i, j), n in np.ndenumerate(transition_counts)
    ]
    for i, n in enumerate(conversion_counts):
        rows += [(f"C{i:03}", None, True, int(n)), (f"C{i:03}", None, False, 200)]
    touch_counts = transition_counts.sum(axis=1) + conversion_counts + 200
    start_counts = touch_counts - transition_counts.sum(axis=0)

    def compute_conversion_prob(removed_channels: list[int]) -> float:
        remaining = np.delete(np.arange(400), removed_channels)
        probs = np.linalg.solve(
            (np.diag(touch_counts) - transition_counts)[np.ix_(remaining, remaining)],
            conversion_counts[remaining],
        )
        return start_counts[remaining] @ probs / start_counts.sum()

    transitions_df = literal_table(
        spark, rows, "channel string, next_channel string, converts boolean, n bigint"
    )
    actual = collect_sorted_rows(compute_removal_effects(transitions_df, tile_size=150))
    assert [row[1] for row in actual] == touch_counts.tolist()
    for i in (0, 149, 150, 399):
        assert actual[i][2:4] == pytest.approx(
            (compute_conversion_prob([]), compute_conversion_prob([i])), rel=1e-9
        )


def test_holdout_readout_detects_only_the_simulated_effect(spark, tables):
    rng, holdouts, loans = Random(1), [], []
    for rut in range(1, 8001):
        segment = rng.choice(["MOVED", "UNMOVED"])
        arm = rng.choice(["CONTROL", "TREATED"])
        holdouts.append((202312, rut, segment, arm))
        loans += [(rut, rut, NOON)] * (
            rng.random() < (0.3 if (segment, arm) == ("MOVED", "TREATED") else 0.1)
        )
    affected, unaffected = sorted(
        measurement.holdout_readout(
            spark, tables(holdouts=holdouts, loans=loans)
        ).collect()
    )
    assert (
        0.1 < affected.ci_low < 0.2 < affected.ci_high
        and unaffected.ci_low < 0 < unaffected.ci_high
    )


def test_confidence_interval_matches_published_newcombe_example(spark, tables):
    holdouts = [
        (202401, rut, None, "TREATED" if rut <= 70 else "CONTROL")
        for rut in range(1, 151)
    ]
    loans = [(rut, rut, NOON) for rut in range(15, 119)]
    row = measurement.holdout_readout(
        spark, tables(holdouts=holdouts, loans=loans)
    ).first()
    assert row[2:6] == (80, 48, 70, 56) and row[-2:] == pytest.approx(
        (0.0524, 0.3339), abs=5e-5
    )


def test_campaign_income_matches_per_loan_amortization(spark, sample_dir, output_dir):
    terms_sql = query(
        "SELECT gst_cmp_id, disbursed_at, gross_amount, rate / 100, term_months FROM placed_loan"
    )
    expected = defaultdict(lambda: np.zeros(4))
    n_unscheduled = 0
    for cmp_id, disbursed_at, amount, rate, term in (
        connect_duckdb(sample_dir).sql(terms_sql).fetchall()
    ):
        if (
            None in (disbursed_at, amount, rate, term)
            or amount <= 0
            or rate < 0
            or not 1 <= term <= 360
        ):
            n_unscheduled += 1
            continue
        payment = float(amount) / sum((1 + rate) ** -k for k in range(1, term + 1))
        balance = 0.0
        for month in reversed(range(disbursed_at.month, disbursed_at.month + term)):
            balance = (balance + payment) / (1 + rate)
            due_period = (disbursed_at.year + month // 12) * 100 + month % 12 + 1
            expected[cmp_id, due_period] += (1, balance, payment, balance * rate)
    income_df = measurement.campaign_income(spark, sample_dir, output_dir)
    assert_same_rows(
        income_df, [(*key, *sums.tolist()) for key, sums in expected.items()]
    )
    assert (
        Outputs(spark, output_dir).table("placements_not_scheduled").read().count()
        == n_unscheduled
        > 0
    )


def test_campaign_income_with_zero_and_extreme_interest_rates(spark, tables):
    disbursed_at = datetime(2024, 11, 30)
    amount = Decimal(100)
    input_dir = tables(
        contacts=[(rut, str(rut), "SMS", NOON, True, 1) for rut in (1, 2)],
        loans=[
            (1, 1, NOON, disbursed_at, None, amount, 2, Decimal(0)),
            (2, 2, NOON, NOON, None, amount, 360, amount**3),
        ],
    )
    income = collect_sorted_rows(measurement.campaign_income(spark, input_dir))
    assert income[:2] == [
        (1, 202412, 1, 100.0, 50.0, 0.0),
        (1, 202501, 1, 50.0, 50.0, 0.0),
    ]
    assert sum(
        payment - interest for *_, payment, interest in income[2:]
    ) == pytest.approx(100)
