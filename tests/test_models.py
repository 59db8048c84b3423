"""Test that models outperform simple baselines on out-of-time data without data leakage."""

from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from loanreach.jobs import JOBS
from loanreach.models import clusters, loan_size, response, take_up
from loanreach.models.fitting import fit_regression, with_prediction
from loanreach.plans.shared_sql import query
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

CONTACT_KEY_COLUMNS = "gst_cmp_id, gst_nom_rut, gst_canal"
OFFERS_JOIN_SQL = (
    "received_row JOIN campaign_row ON cmp_id = gst_cmp_id AND concept IS NOT NULL"
)

# The rows each model must score, with the non-prediction columns of its output.
SCORED_ROWS_SQL = {
    "loan_propensity": """
        SELECT rut, EXISTS (FROM loan_row l WHERE l.rut = w.rut AND strftime(placed_at, '%Y%m') = '202403')
            AS took_loan
        FROM winning_row w WHERE periodo = 202402""",
    "contact_uplift": "SELECT rut, segment FROM winning_row WHERE periodo = 202403",
    "open_propensity": f"SELECT {CONTACT_KEY_COLUMNS}, opened FROM received_row WHERE gst_fecha >= '2024-03-01'",
    "unsubscribe_risk": f"SELECT {CONTACT_KEY_COLUMNS}, unsubscribed FROM received_row WHERE gst_fecha >= '2024-02-01'",
    "loan_amount_model": "SELECT loan_id, net_amount FROM loans WHERE net_amount > 0 AND placed_at >= '2024-03-01'",
    "concept_recommend": f"""
        SELECT rut, count(*) FILTER (opened) AS n_opened FROM {OFFERS_JOIN_SQL} WHERE gst_fecha < '2024-02-01' GROUP BY rut""",
    "member_clusters": """
        SELECT rut, count(*) FILTER (received) AS n_received, count(*) FILTER (opened) AS n_opened,
            count(*) FILTER (clicked) AS n_clicked, (SELECT count(*) FROM loan_row l WHERE l.rut = w.rut) AS n_loans
        FROM winning_row w LEFT JOIN contact_row USING (rut) WHERE periodo = 202403 GROUP BY rut""",
}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def join_with_query(df, input_dir: str, sql: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and left join a DuckDB query result on their common columns."""
    return (
        df.toArrow()
        .to_pandas()
        .merge(connect_duckdb(input_dir).sql(query(sql)).df(), how="left")
    )


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
def test_models_score_every_row_on_edge_case_tables(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    expected_sql = query(SCORED_ROWS_SQL[name])
    base_columns = connect_duckdb(awkward_dir).sql(expected_sql).columns
    assert_matches_sql(result.select(base_columns), awkward_dir, expected_sql)
    predictions = result.drop(*base_columns).toArrow().to_pandas()
    assert len(predictions) > 0 and predictions.notna().all(axis=None)


@pytest.mark.parametrize(
    ("name", "cutoff"),
    [
        ("loan_propensity", datetime(2024, 3, 1)),
        ("open_propensity", datetime(2024, 3, 1)),
        ("unsubscribe_risk", datetime(2024, 2, 1)),
        ("loan_amount_model", datetime(2024, 3, 1)),
        ("concept_recommend", datetime(2024, 2, 1)),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tables, name, cutoff
):
    rows = generate_edge_case_tables(seed=1)
    rows["members"] = [
        row for row in rows["members"] if row[0] < cutoff.year * 100 + cutoff.month
    ]
    rows["contacts"] = [
        (
            (*row[:6], *[not flag for flag in row[6:]])
            if row[3] and row[3] >= cutoff
            else row
        )
        for row in rows["contacts"]
    ]
    future_loans = [row for row in rows["loans"] if row[2] and row[2] >= cutoff]
    altered_loans = [
        (*row[:4], 5)
        for row in future_loans
        if name == "loan_amount_model" and row[4] and row[4] > 0
    ]
    rows["loans"] = [
        row for row in rows["loans"] if row not in future_loans
    ] + altered_loans

    def get_predictions(input_dir: str):
        return JOBS[name](spark, input_dir).drop(
            "took_loan", "opened", "unsubscribed", "net_amount"
        )

    assert_same_rows(
        get_predictions(tables(**rows)),
        collect_sorted_rows(get_predictions(awkward_dir)),
    )


def test_loan_propensity(spark, large_sample_dir, output_dir):
    prior_loans_sql = "SELECT rut, count(*) AS baseline FROM loan_row WHERE placed_at < '2024-03-01' AND rut > 0 GROUP BY rut"
    scored = join_with_query(
        take_up.loan_propensity(spark, large_sample_dir, output_dir),
        large_sample_dir,
        prior_loans_sql,
    ).fillna(0)
    assert area_under_roc(scored.score, scored.took_loan) > area_under_roc(
        scored.baseline, scored.took_loan
    )
    assert 1 / 1.5 < scored.score.mean() / scored.took_loan.mean() < 1.5
    assert PipelineModel.load(f"{output_dir}/loan_propensity/version=1").stages


def test_open_propensity(spark, large_sample_dir):
    smoothed_open_rate_sql = f"""
        SELECT {CONTACT_KEY_COLUMNS}, baseline FROM received_row JOIN (
            SELECT rut, (count_if(opened) + 1) / (count(*) + 2) AS baseline FROM received_row
            WHERE gst_fecha < '2024-03-01' GROUP BY rut) USING (rut)"""
    scored = join_with_query(
        response.open_propensity(spark, large_sample_dir),
        large_sample_dir,
        smoothed_open_rate_sql,
    ).fillna(0.5)
    assert area_under_roc(scored.score, scored.opened) > area_under_roc(
        scored.baseline, scored.opened
    )
    assert abs(scored.score.mean() - scored.opened.mean()) < 0.05


def test_unsubscribe_risk(spark, large_sample_dir):
    contact_frequency_sql = f"""
        SELECT {CONTACT_KEY_COLUMNS}, count(*) OVER (PARTITION BY rut ORDER BY gst_fecha
            RANGE INTERVAL 30 DAY PRECEDING EXCLUDE GROUP) AS baseline
        FROM received_row"""
    scored = join_with_query(
        response.unsubscribe_risk(spark, large_sample_dir),
        large_sample_dir,
        contact_frequency_sql,
    )
    assert area_under_roc(scored.score, scored.unsubscribed) > area_under_roc(
        scored.baseline, scored.unsubscribed
    )
    assert 1 / 2 < scored.score.mean() / scored.unsubscribed.mean() < 2


def test_loan_amount_model(spark, large_sample_dir):
    scored = (
        loan_size.loan_amount_model(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    training_median_sql = "SELECT median(net_amount::DOUBLE) FROM loans WHERE net_amount > 0 AND placed_at < '2024-03-01'"
    [(median,)] = connect_duckdb(large_sample_dir).sql(training_median_sql).fetchall()

    def mean_absolute_log_error(predicted) -> float:
        return np.abs(np.log(predicted / scored.net_amount)).mean()

    assert mean_absolute_log_error(
        scored.predicted_amount
    ) < 0.9 * mean_absolute_log_error(median)


def test_recommended_concepts_have_higher_open_rate(spark, large_sample_dir):
    future_opens_sql = f"""
        SELECT rut, concept, opened::INTEGER AS opened, avg(opened::INTEGER) OVER (PARTITION BY rut) AS expected
        FROM {OFFERS_JOIN_SQL} WHERE gst_fecha >= '2024-02-01'"""
    evaluated = join_with_query(
        response.concept_recommend(spark, large_sample_dir),
        large_sample_dir,
        future_opens_sql,
    ).dropna()
    assert (
        len(evaluated) > 2_000
        and evaluated.opened.sum() > 1.08 * evaluated.expected.sum()
    )


def test_uplift_identifies_persuadable_segment(spark, tables):
    rng = Random(7)
    members = []
    contacts = []
    loans = []
    # Loan probability per segment: (not contacted, contacted).
    loan_probs = {"PERSUADABLE": (0.1, 0.5), "SURE": (0.6, 0.6), "LOST": (0.05, 0.05)}
    for rut in range(1, 3001):
        segment = rng.choice(list(loan_probs))
        for month in (1, 2, 3):
            members.append((202400 + month, rut, segment))
            # Selection bias: campaigns favour members who borrow anyway, which a naive comparison mistakes for uplift.
            treated = rng.random() < (0.8 if segment == "SURE" else 0.3)
            contacts += [
                (month, str(rut), "SMS", datetime(2024, month, 2), True, 1)
            ] * treated
            loans += [(len(loans), rut, datetime(2024, month, 9))] * (
                rng.random() < loan_probs[segment][treated]
            )
    input_dir = tables(
        members=members, contacts=contacts, loans=loans, campaigns=[(1,), (2,), (3,)]
    )
    scored_df = take_up.contact_uplift(spark, input_dir, min_uplift=0.2)
    segment_means = scored_df.toArrow().to_pandas().groupby("segment").mean()
    for segment, (untreated, treated) in loan_probs.items():
        assert segment_means.uplift[segment] == pytest.approx(
            treated - untreated, abs=0.06
        )
        assert segment_means.worth_contacting[segment] == pytest.approx(
            float(treated > untreated), abs=0.02
        )


@pytest.mark.parametrize("contact_day", [5, 25])
def test_contacts_triggered_by_loans_have_no_uplift(spark, tables, contact_day):
    rng = Random(7)
    members = []
    contacts = []
    loans = []
    for rut in range(1, 2001):
        for month in (1, 2, 3):
            members.append((202400 + month, rut, "A"))
            if rng.random() < 0.3:
                loans.append((len(loans), rut, datetime(2024, month, 2)))
                contacts.append(
                    (
                        month,
                        str(rut),
                        "SMS",
                        datetime(2024, month, contact_day),
                        True,
                        1,
                    )
                )
            loans += [(len(loans), rut, datetime(2024, month, 15))] * (
                rng.random() < 0.1
            )
    input_dir = tables(
        members=members, contacts=contacts, loans=loans, campaigns=[(1,), (2,), (3,)]
    )
    assert take_up.contact_uplift(
        spark, input_dir
    ).toArrow().to_pandas().uplift.mean() == pytest.approx(0, abs=0.03)


def test_regression_distinguishes_closely_spaced_features_and_labels(spark, output_dir):
    train_df = literal_table(
        spark, [(i / 1000, 0.3 + i / 500) for i in range(40)], "x double, y double"
    )
    predictions = (
        with_prediction(train_df, fit_regression(train_df, "y", ["x"], output_dir), "p")
        .toArrow()
        .to_pandas()
    )
    assert (
        predictions.p.is_unique and (predictions.p - predictions.y).abs().max() < 0.005
    )


def _best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(8), []
    for _ in range(10):
        centroids, labels = (
            rng.choice(np.unique(points, axis=0), 5, replace=False),
            None,
        )
        while not np.array_equal(
            labels, nearest := ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        ):
            labels = nearest
            centroids = np.array(
                [
                    points[labels == cluster_id].mean(0)
                    for cluster_id in np.unique(labels)
                ]
            )
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_clustering_cost_is_close_to_best_kmeans_restart(
    spark, request, output_dir, folder
):
    result = clusters.member_clusters(
        spark, request.getfixturevalue(folder), output_dir
    )
    members = result.toArrow().to_pandas()
    log_counts = np.log1p(members[list(clusters.COUNTS)].to_numpy())
    labels = members.cluster_id.to_numpy()
    points = (log_counts - log_counts.mean(0)) / log_counts.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.2 * _best_kmeans_cost(points)

    model_dfs = [
        Outputs(spark, output_dir).table(name).read()
        for name in ("cluster_scaling", "cluster_means")
    ]
    assert collect_sorted_rows(
        clusters.assign_clusters(result.drop("cluster_id"), *model_dfs)
    ) == collect_sorted_rows(result)


@pytest.mark.parametrize("n_kinds", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tables, n_kinds):
    loans = [(rut * 10 + n, rut) for rut in range(1, n_kinds) for n in range(rut)]
    result = clusters.member_clusters(
        spark, tables(members=[(202403, rut) for rut in range(1, 200)], loans=loans)
    )
    assert sorted(
        cluster_id
        for _, cluster_id in set(
            collect_sorted_rows(result.select("n_loans", "cluster_id"))
        )
    ) == [*range(n_kinds)]
