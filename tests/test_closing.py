from pathlib import Path

import pyarrow as pa
import pytest

from loanreach.plans.closing import monthly_close
from loanreach.plans.engagement_sql import BLACKLIST_REFRESH_SQL
from loanreach.plans.measurement_sql import MEASUREMENT_RUN_SQL
from loanreach.plans.shared_sql import int_date, query
from loanreach.sources.files import Folder
from loanreach.sources.inputs import InputSchemaError
from loanreach.sources.store import Outputs
from tests.support import (
    assert_same_rows,
    append_input_file,
    connect_duckdb,
    evaluate_rules,
    collect_sorted_rows,
    stopping_before_commit,
)

STAGES = (
    "blacklist",
    "labelled",
    "validation_errors",
    "roster",
    "contacts",
    "placements",
)


def _expected_counts(input_dir: str) -> dict[str, int]:
    connection = connect_duckdb(input_dir)

    def replace_view(table: str, sql: str) -> None:
        connection.execute(
            f"CREATE TABLE known_{table} AS {sql}; CREATE OR REPLACE VIEW {table} AS FROM known_{table}"
        )

    def count_rows(sql: str) -> int:
        return len(connection.sql(query(sql)).fetchall())

    event_time_exprs = {
        "activity": int_date("ges_fecha_accion"),
        "contacts": "gst_fecha",
        "loans": "placed_at",
    }
    for table, time_expr in event_time_exprs.items():
        replace_view(
            table, f"FROM {table} WHERE ({time_expr} >= DATE '2024-02-01') IS NOT TRUE"
        )
    replace_view(
        "blacklist", f"SELECT * EXCLUDE (added) FROM ({BLACKLIST_REFRESH_SQL})"
    )
    n_failed_rules = sum(
        violations != 0 for *_, violations in evaluate_rules(connection, 202401)
    )
    n_slots = count_rows(
        "FROM campaign_slot WHERE enabled AND strftime(start_date, '%Y%m') = '202402'"
    )
    measurement_totals = connection.sql(
        f"SELECT sum(n_contacts), sum(converted) FROM ({MEASUREMENT_RUN_SQL})"
    ).fetchall()[0]
    n_roster_rows = n_slots * count_rows("FROM labelled WHERE eligible")
    return dict(
        zip(
            STAGES,
            (
                count_rows("FROM blacklist"),
                count_rows("FROM labelled"),
                n_failed_rules,
                n_roster_rows,
                *measurement_totals,
            ),
        )
    )


def test_stage_counts(spark, sample_dir):
    assert_same_rows(
        monthly_close(spark, sample_dir), _expected_counts(sample_dir).items()
    )


def test_resume_from_any_stage_matches_uninterrupted_run_and_skips_completed_stages(
    spark, awkward_dir, tmp_path
):
    baseline_dir = str(tmp_path / "smooth")
    resumed_dir = str(tmp_path / "stopped")
    monthly_close(spark, awkward_dir, baseline_dir)
    for stage_index, table in enumerate(STAGES):
        with stopping_before_commit(table):
            monthly_close(spark, awkward_dir, resumed_dir)
        assert not Outputs(spark, f"{resumed_dir}/202401").table(table).exists()
        assert sorted(
            Folder(spark, f"{resumed_dir}/202401/finished_stages").names()
        ) == sorted(STAGES[:stage_index])
    for _ in range(2):
        assert_same_rows(
            monthly_close(spark, awkward_dir, resumed_dir),
            _expected_counts(awkward_dir).items(),
        )

    for stage in STAGES:
        resumed_table, baseline_table = (
            Outputs(spark, f"{run_dir}/202401").table(stage)
            for run_dir in (resumed_dir, baseline_dir)
        )
        assert collect_sorted_rows(resumed_table.read()) == collect_sorted_rows(
            baseline_table.read()
        )
        assert resumed_table.folders() == ["commit=2"]


def test_rerun_is_idempotent_when_stage_committed_without_completion_marker(
    spark, awkward_dir, output_dir
):
    def publish_or_fail(
        folder: Folder, name: str, text: str, original_publish=Folder.publish_text
    ) -> None:
        if name == "contacts":
            raise InterruptedError
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        monthly_close(spark, awkward_dir, output_dir)
    contacts_table = Outputs(spark, f"{output_dir}/202401").table("contacts")
    rows_before_rerun = collect_sorted_rows(contacts_table.read())
    monthly_close(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(contacts_table.read()) == rows_before_rerun


def test_input_schema_mismatch_writes_no_output(spark, tmp_path, output_dir):
    append_input_file(tmp_path / "inputs", "loans", pa.table({"loan_id": ["1"]}))
    with pytest.raises(InputSchemaError, match="loans.loan_id should be bigint"):
        monthly_close(spark, str(tmp_path / "inputs"), output_dir)
    assert not Path(output_dir).exists()
