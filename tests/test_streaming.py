"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from loanreach.jobs import JOBS
from loanreach.sources.store import Outputs, StoredTable
from loanreach.streaming import exports, feed, results_sql, runner
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    append_input_file,
    collect_sorted_rows,
    stopping_before_commit,
)

# Maps each job to its streaming source tables and one of its output tables.
STREAMS = {
    "stream_export_ingest": (["export_lines"], "contacts"),
    "stream_activity_dedupe": (["activity"], "events"),
    "stream_contact_state": (["activity"], "contact_stages"),
    "stream_roster_health": (["activity"], "roster_health"),
    "stream_unsubscribes": (["activity"], "suppressions"),
    "stream_engagement_sessions": (["activity"], "sessions"),
    "stream_loan_attribution": (["loans"], "daily_credit"),
    "stream_click_to_loan": (["activity", "loans"], "click_loans"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_batching_and_restarts(
    spark, tables, output_dir, name
):
    (source_tables, sink_table), rows_by_table = STREAMS[
        name
    ], generate_edge_case_tables(seed=1)
    input_dir = tables(
        **{
            table: rows
            for table, rows in rows_by_table.items()
            if table not in source_tables
        }
    )
    for table in source_tables:
        Random(6).shuffle(rows_by_table[table])

    def append_chunks(*chunk_ids: int) -> None:
        for chunk_id in chunk_ids:
            for table in source_tables:
                append_input_file(
                    input_dir,
                    table,
                    make_arrow_table(table, rows_by_table[table][chunk_id::4]),
                )

    def run_job(files_per_batch: int = 10):
        return JOBS[name](spark, input_dir, output_dir, files_per_batch=files_per_batch)

    def publish_then_fail(
        table: StoredTable, *args, original_publish=StoredTable._publish
    ) -> None:
        original_publish(table, *args)
        if table.path.endswith(f"/{sink_table}"):
            raise InterruptedError("stop after the commit")

    append_chunks(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stop after the commit"
    ):
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        run_job()
    append_chunks(1)
    with stopping_before_commit(sink_table):
        run_job()
    append_chunks(2, 3)
    for _ in range(2):
        assert_matches_sql(
            run_job(files_per_batch=1),
            input_dir,
            getattr(results_sql, f"{name.upper()}_SQL"),
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, output_dir, name):
    source_tables = STREAMS[name][0]
    rows_by_table = generate_edge_case_tables(seed=3)
    input_dir = tmp_path / "inputs"
    for table in rows_by_table:
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        if table not in source_tables:
            append_input_file(
                input_dir, table, make_arrow_table(table, rows_by_table[table])
            )
    assert JOBS[name](spark, str(input_dir), output_dir).count() == 0
    for table in reversed(source_tables):
        append_input_file(
            input_dir, table, make_arrow_table(table, rows_by_table[table])
        )
        result_df = JOBS[name](spark, str(input_dir), output_dir)
    assert_matches_sql(
        result_df, str(input_dir), getattr(results_sql, f"{name.upper()}_SQL")
    )


def test_processes_file_with_old_modification_time(spark, tables, output_dir):
    input_dir = tables(activity=[(1, "7", 20240101, 1)])
    feed.stream_engagement_sessions(spark, input_dir, output_dir)
    append_input_file(
        input_dir, "activity", make_arrow_table("activity", [(1, "8", 20240101, 1)])
    )
    os.utime(max(Path(input_dir, "activity.parquet").iterdir()), (10**9, 10**9))
    assert feed.stream_engagement_sessions(spark, input_dir, output_dir).count() == 2


def test_follow_mode_processes_files_added_while_running(
    spark, tables, output_dir, monkeypatch
):
    input_dir = tables(activity=[(1,)])
    seen_roster_ids = []

    def record_batch_and_append_file(batch_df, batch_id: int) -> None:
        seen_roster_ids.extend(row.ges_nomina for row in batch_df.collect())
        if batch_id == 1:
            raise InterruptedError("seen enough")
        append_input_file(input_dir, "activity", make_arrow_table("activity", [(2,)]))

    monkeypatch.setattr(runner, "POLL_INTERVAL", "100 milliseconds")
    stream_run = runner.StreamRun(
        spark, input_dir, output_dir, files_per_batch=1, follow=True
    )
    with pytest.raises(StreamingQueryException, match="seen enough"):
        stream_run.run(
            runner.StreamFlow(
                stream_run.stream("activity"),
                stream_run.outputs.table("unused"),
                record_batch_and_append_file,
            )
        )
    assert seen_roster_ids == [1, 2]


def test_late_event_merges_two_sessions(spark, tables, output_dir):
    input_dir = tables(activity=[(1, "7", 20240101, 1), (1, "7", 20240107, 1)])
    assert feed.stream_engagement_sessions(spark, input_dir, output_dir).count() == 2
    append_input_file(
        input_dir,
        "activity",
        make_arrow_table("activity", [(2, "07", 20240104, 0, 0, 0, 1)]),
    )
    sessions_df = feed.stream_engagement_sessions(spark, input_dir, output_dir)
    assert collect_sorted_rows(sessions_df) == [
        (7, date(2024, 1, 1), date(2024, 1, 7), 3, 1)
    ]


def test_partitions_events_by_month_and_quarantines_invalid_rows(
    spark, tables, output_dir
):
    activity = [
        (1, "7", 20240131, 2),
        (1, "0.7-5", 20240131, -1),
        (1, "7", 20240201),
        (2, "x", 0),
        (3, "7", 0),
    ]
    feed.stream_activity_dedupe(spark, tables(activity=activity), output_dir)
    events, quarantine = (
        Outputs(spark, output_dir).table(name)
        for name in ("events", "events_quarantine")
    )
    assert events.folders() == [
        "commit=1/action_month=202401",
        "commit=1/action_month=202402",
    ]
    assert events.read().count() == 2
    assert collect_sorted_rows(quarantine.read().select("ges_nomina", "reason")) == [
        (2, "unusable_rut"),
        (3, "no_action_date"),
    ]


def test_staged_rows_are_typed_and_quarantined_lines_have_a_reason(
    spark, tables, output_dir
):
    lines = [
        (1, 5, "channels", " 07 |SMS"),
        (2, 5, "channels", "7|"),
        (3, 5, "channels", "|SMS"),
        (4, 6, "x", ""),
    ]
    exports.stream_export_ingest(spark, tables(export_lines=lines), output_dir)
    outputs = Outputs(spark, output_dir)
    assert collect_sorted_rows(outputs.table("staging/channels").read()) == [
        (1, 5, 7, "SMS"),
        (2, 5, 7, None),
    ]
    expected_reasons = [(3, "missing_required"), (4, "unknown_table")]
    assert (
        collect_sorted_rows(
            outputs.table("staging_quarantine").read().select("line_id", "reason")
        )
        == expected_reasons
    )


def test_stream_does_not_modify_session_conf(spark, empty_dir):
    original_conf = spark.conf.getAll
    feed.stream_roster_health(spark, empty_dir)
    assert spark.conf.getAll == original_conf and spark.streams.active == []
