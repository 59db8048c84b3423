"""Test that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from loanreach.plans import engagement, lending, quality
from loanreach.plans.shared_sql import normalized_code, period_of, query
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_reach_is_close(approx_rows: list[tuple], exact_rows: list[tuple]) -> None:
    exact_reach = {row[:3]: row[3] for row in exact_rows}
    assert (
        len(approx_rows) == len(exact_reach)
        and {row[:3] for row in approx_rows} == exact_reach.keys()
    )
    errors = [
        (abs(row[3] - exact_reach[row[:3]]), exact_reach[row[:3]])
        for row in approx_rows
    ]
    assert all(error <= max(0.05 * reach, 2) for error, reach in errors)


def test_monthly_reach(spark, folder):
    exact_sql = f"""
        SELECT ges_nomina, {period_of("action_date")} AS periodo, count(*), count(DISTINCT rut) FROM feed_row
        WHERE sent AND rut IS NOT NULL AND action_date IS NOT NULL GROUP BY CUBE (ges_nomina, periodo)"""
    assert_reach_is_close(
        collect_sorted_rows(engagement.approx_reach(spark, folder)),
        connect_duckdb(folder).sql(query(exact_sql)).fetchall(),
    )


def test_rolling_reach(spark, folder):
    exact_sql = """
        SELECT channel, report_date, count(*), count(DISTINCT rut)
        FROM (SELECT *, gst_fecha::DATE + unnest(range(30))::INTEGER AS report_date FROM received_row)
        GROUP BY ALL"""
    approx_rows = collect_sorted_rows(engagement.approx_rolling_reach(spark, folder))
    assert_reach_is_close(
        approx_rows, connect_duckdb(folder).sql(query(exact_sql)).fetchall()
    )


def test_loan_quantiles(spark, folder):
    exact_sql = f"SELECT {normalized_code('office')}, list_sort(list(net_amount)) FROM loans WHERE net_amount NOTNULL GROUP BY 1"
    amounts_by_office = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    approx_rows = collect_sorted_rows(lending.approx_loan_quantiles(spark, folder))
    assert {row[0]: row[1] for row in approx_rows} == {
        office: len(amounts) for office, amounts in amounts_by_office.items()
    }
    for office, n_loans, *estimates in approx_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts_by_office[office], estimate) + 1,
                bisect_right(amounts_by_office[office], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * n_loans) <= 0.005 * n_loans + 1 for rank in ranks
            )


def test_frequent_ruts(spark, folder):
    exact_sql = """
        SELECT ges_nomina, rut, sum(count(*)) OVER (PARTITION BY ges_nomina), count(*) FROM feed_row
        WHERE rut IS NOT NULL GROUP BY ges_nomina, rut"""
    exact_counts = {
        row[:3]: row[3]
        for row in connect_duckdb(folder).sql(query(exact_sql)).fetchall()
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(quality.approx_frequent_ruts(spark, folder))
    }
    assert approx_counts and approx_counts.keys() >= {
        key for key, n_rows in exact_counts.items() if n_rows * 100 > key[2]
    }
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.005 * key[2]
            and abs(estimate - exact_counts[key]) <= 0.005 * key[2]
        )
