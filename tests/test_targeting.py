import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from math import ceil, sqrt
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from loanreach.functions.dates import before_period
from loanreach.operators import allocation
from loanreach.operators.campaigns import starting_in
from loanreach.plans import membership, targeting
from loanreach.plans.membership_sql import MEMBER_HISTORY_SQL
from loanreach.plans.shared_sql import query
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    append_input_file,
    connect_duckdb,
    executed_plan,
    collect_sorted_rows,
)


def test_first_matching_filter_excludes_member(spark, tables):
    segment_by_rut = {
        1: "A",
        2: "a ",
        3: "A",
        4: "TYPO",
        5: "UNCONFIGURED",
        6: None,
        0: "A",
    }
    input_dir = tables(
        members=[(202401, rut, segment) for rut, segment in segment_by_rut.items()],
        members_on_leave=[(1,), (2,), (0,)],
        members_deceased=[
            ("1-9", "9", date(2024, 1, 31)),
            ("3", "5", date(2024, 2, 1)),
        ],
        cascade_filters=[
            (3, "leave", "A", "LEAVE", 5),
            (2, "dead", "A", "deceased ", 5),
            (9, "manual", "A", None, 1),
            (4, "typo", "TYPO", "LEVAE", 1),
        ],
    )
    assert collect_sorted_rows(
        targeting.cascade_apply(spark, input_dir).select("rut", "step", "filter_name")
    ) == [
        (None, 0, "invalid_rut"),
        (1, 2, "dead"),
        (2, 3, "leave"),
        (3, None, None),
        (4, 1, "typo"),
        (5, 1, "no_cascade"),
        (6, 1, "no_cascade"),
    ]


def test_filter_order_affects_exclusion_reasons_but_not_eligibility(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    cascade = targeting.read_cascade(inputs)
    members_df = inputs.read("members")
    reordered = replace(
        cascade, filters=cascade.filters.withColumn("orden", -col("orden"))
    )
    assert collect_sorted_rows(cascade.eligible(members_df)) == collect_sorted_rows(
        reordered.eligible(members_df)
    )
    assert collect_sorted_rows(cascade.label(members_df)) != collect_sorted_rows(
        reordered.label(members_df)
    )


def test_cascade_accepts_custom_exclusion_list_as_source(spark, tables):
    input_dir = tables(
        members=[(202401, 1, "A"), (202401, 2, "A")],
        cascade_filters=[(1, "late", "A", "in.arrears", 1)],
    )
    inputs = Inputs(spark, input_dir)
    in_arrears_df = literal_table(
        spark, [("2-7",), ("02",), (None,)], "afiliado_rut string"
    )
    cascade = replace(
        targeting.read_cascade(inputs), other_lists={"IN.ARREARS": in_arrears_df}
    )
    assert collect_sorted_rows(
        cascade.label(inputs.read("members")).select("rut", "filter_name")
    ) == [(1, None), (2, "late")]
    assert collect_sorted_rows(cascade.impact(inputs.read("members"))) == [
        (1, "A", 1, 1, 1, 1)
    ]
    assert cascade.steps_with_unknown_source().isEmpty()


def test_period_filter_is_pushed_down(spark, sample_dir):
    verbose_plan_session = spark.newSession()
    verbose_plan_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    for job in (
        targeting.filter_impact,
        targeting.exclude_on_leave,
        membership.member_select,
    ):
        assert "EqualTo(periodo,202401)" in executed_plan(
            job(verbose_plan_session, sample_dir)
        )


def test_rerun_overwrites_only_target_period(spark, awkward_dir, output_dir, caplog):
    for period in (202401, 202402, 202401):
        targeting.targeting_run(spark, awkward_dir, output_dir, period=period)

    outputs = Outputs(spark, output_dir)
    period_filter = "periodo IN (202401, 202402)"
    labelled_df = outputs.table("labelled").read()
    labelled_sql = f"SELECT {', '.join(labelled_df.columns)} FROM labelled_member WHERE {period_filter}"
    assert_matches_sql(labelled_df, awkward_dir, query(labelled_sql))
    roster_sql = f"""
        SELECT cmp_id AS gst_cmp_id, rut::VARCHAR AS gst_nom_rut, channel AS gst_canal, segment, periodo
        FROM labelled_member JOIN campaign_slot ON date_trunc('month', start_date) = month_start
        WHERE eligible AND enabled AND {period_filter}"""
    assert_matches_sql(outputs.table("roster").read(), awkward_dir, query(roster_sql))
    assert outputs.table("waterfall").folders() == [
        "commit=2/periodo=202402",
        "commit=3/periodo=202401",
    ]
    unknown_sources_df = (
        outputs.table("unknown_sources").read().select("periodo", "segment", "source")
    )
    assert collect_sorted_rows(unknown_sources_df) == [
        (202401, "TYPO", " LEAVE"),
        (202402, "TYPO", " LEAVE"),
    ]
    assert "unknown source ' LEAVE'" in caplog.text


def _read_partitioned_rows(base_dir: Path) -> list[tuple[list[str], dict[str, str]]]:
    """Read partitioned pipe-delimited files as (partition values, row) pairs, in file and line order."""
    return [
        (
            [part.partition("=")[2] for part in file.relative_to(base_dir).parts[:-1]],
            row,
        )
        for file in sorted(base_dir.rglob("*.csv"))
        for row in csv.DictReader(
            file.read_text(encoding="utf-8").splitlines(), delimiter="|"
        )
    ]


def test_send_lists_match_roster(spark, awkward_dir, output_dir):
    roster_df = targeting.roster_build(spark, awkward_dir, output_dir)
    written_rows = _read_partitioned_rows(
        Path(output_dir, "send_lists", "2024-01-15", "version=1")
    )
    assert_same_rows(
        roster_df,
        [
            (int(partition[0]), row["gst_nom_rut"], partition[1], row["segment"])
            for partition, row in written_rows
        ],
    )


def test_call_lists_are_written_in_call_order(spark, sample_dir, output_dir):
    call_lists_df = targeting.call_list_build(spark, sample_dir, output_dir)
    written_rows = _read_partitioned_rows(
        Path(output_dir, "call_lists", "202402", "version=1")
    )
    office_counts = Counter()
    for (office,), row in written_rows:
        office_counts[office] += 1
        assert int(row["call_order"]) == office_counts[office]
    assert_same_rows(
        call_lists_df.select("rut"), [(int(row["rut"]),) for _, row in written_rows]
    )


def test_control_group_is_balanced_ten_percent_of_each_segment(
    spark, large_sample_dir, output_dir
):
    arm_by_rut = dict(
        collect_sorted_rows(
            targeting.holdout_split(spark, large_sample_dir, output_dir, seed=7).select(
                "rut", "arm"
            )
        )
    )
    audiences_sql = """
        SELECT list(rut ORDER BY rut), list(rut ORDER BY preaprobado, rut) FROM labelled_member
        WHERE periodo = 202401 AND eligible GROUP BY segment"""
    segments = connect_duckdb(large_sample_dir).sql(query(audiences_sql)).fetchall()
    assert sorted(arm_by_rut) == sorted(
        rut for sorted_ruts, _ in segments for rut in sorted_ruts
    )
    for ruts in (ordering for orderings in segments for ordering in orderings):
        is_control = [arm_by_rut[rut] == "control" for rut in ruts]
        assert sum(is_control) == ceil(len(ruts) / 10)
        assert abs(
            sum(is_control[: len(ruts) // 2]) - sum(is_control) / 2
        ) <= 2.5 * sqrt(sum(is_control))
    holdout_df = Outputs(spark, output_dir).table("holdout").read()
    assert collect_sorted_rows(holdout_df.groupBy("periodo", "seed").count()) == [
        (202401, 7, len(arm_by_rut))
    ]


def test_holdout_split_depends_on_seed_but_not_row_order(spark, awkward_dir, tables):
    reversed_dir = tables(
        **{name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()}
    )
    assignments = collect_sorted_rows(targeting.holdout_split(spark, awkward_dir))
    assert assignments == collect_sorted_rows(
        targeting.holdout_split(spark, reversed_dir)
    )
    assert assignments != collect_sorted_rows(
        targeting.holdout_split(spark, awkward_dir, seed=2)
    )


def _allocate_sequentially(input_dir: str) -> list[tuple]:
    def fetch_rows(sql: str) -> list[tuple]:
        return connect_duckdb(input_dir).sql(query(sql)).fetchall()

    members = fetch_rows(
        "SELECT rut, preaprobado FROM labelled_member WHERE periodo = 202402 AND eligible"
    )
    offers = fetch_rows("""SELECT cmp_id, concept, cmp_cant_nomina FROM campaign_row
        WHERE strftime(start_date, '%Y%m') = '202402' AND cmp_cant_nomina > 0""")
    open_counts = Counter(
        fetch_rows(
            """SELECT rut, concept FROM contact_row JOIN campaign_row ON cmp_id = gst_cmp_id
            WHERE opened AND gst_fecha < TIMESTAMP '2024-02-01' AND concept IS NOT NULL"""
        )
    )
    total_planned = sum(size for _, _, size in offers)
    remaining_capacity = {
        cmp_id: ceil(len(members) * size / total_planned) for cmp_id, _, size in offers
    }
    assignments = []
    for rut, _ in sorted(
        members, key=lambda member: (member[1] is None, -(member[1] or 0), member[0])
    ):
        negated_opens, cmp_id = min(
            (-open_counts[rut, concept], cmp_id)
            for cmp_id, concept, _ in offers
            if remaining_capacity[cmp_id]
        )
        remaining_capacity[cmp_id] -= 1
        assignments.append((rut, cmp_id, -negated_opens))
    return assignments


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_allocation_matches_sequential_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        targeting.campaign_allocation(spark, folder), _allocate_sequentially(folder)
    )


@pytest.mark.parametrize("block_size", [1, 37])
def test_allocation_is_independent_of_block_size(spark, sample_dir, block_size):
    inputs = Inputs(spark, sample_dir)
    eligible_df = targeting.read_cascade(inputs).eligible(
        inputs.read("members").where("periodo = 202402")
    )
    offers = allocation.collect_competing_offers(
        starting_in(inputs.read("campaigns"), 202402)
    )
    prior_contacts_df = inputs.read("contacts").where(
        before_period("gst_fecha", 202402)
    )
    interest_df = allocation.concept_interest(
        prior_contacts_df, inputs.read("campaigns")
    )
    assert_same_rows(
        allocation.allocate(eligible_df, offers, interest_df, block_size),
        _allocate_sequentially(sample_dir),
    )


def test_members_are_unassigned_when_no_campaigns_exist(spark, tables):
    input_dir = tables(
        members=[(202402, 7, "A")], cascade_filters=[(1, "none", "A", None, 1)]
    )
    assert collect_sorted_rows(targeting.campaign_allocation(spark, input_dir)) == [
        (7, None, None)
    ]


def test_incremental_history_matches_full_rebuild(spark, tables, output_dir):
    members = generate_edge_case_tables(seed=2)["members"]
    input_dir = tables(members=[row for row in members if row[0] <= 202310])
    membership.member_history(spark, input_dir, output_dir)
    append_input_file(
        input_dir,
        "members",
        make_arrow_table("members", [row for row in members if row[0] > 202310]),
    )
    for _ in range(2):
        assert_matches_sql(
            membership.member_history(spark, input_dir, output_dir),
            input_dir,
            MEMBER_HISTORY_SQL,
        )


def test_history_handles_late_arriving_and_updated_periods(spark, tables, output_dir):
    input_dir = tables(members=[(202401, 7, "A"), (202403, 7, "A")])
    assert membership.member_history(spark, input_dir, output_dir).count() == 2
    append_input_file(
        input_dir, "members", make_arrow_table("members", [(202402, 7, "A")])
    )
    merged_row = (7, 202401, 202403, "A", False, 3, True)
    assert collect_sorted_rows(
        membership.member_history(spark, input_dir, output_dir)
    ) == [merged_row]
    append_input_file(
        input_dir, "members", make_arrow_table("members", [(202403, 8, "B", 1)])
    )
    new_member_row = (8, 202403, 202403, "B", True, 1, True)
    assert collect_sorted_rows(
        membership.member_history(spark, input_dir, output_dir)
    ) == [merged_row, new_member_row]
