"""Tests for jobs that share one persisted database. All personal data and export lines are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from loanreach.plans import database, engagement, loading, membership, targeting
from loanreach.plans.engagement_sql import BLACKLIST_REFRESH_SQL
from loanreach.plans.shared_sql import query
from loanreach.plans.targeting_sql import ELIGIBILITY_SUMMARY_SQL
from loanreach.session import run_concurrently
from loanreach.sources.backups import (
    BYTE_COUNTS_FILE,
    BackupError,
    require_same_rows,
    restore_backup,
    write_backup,
)
from loanreach.sources.declared import DECLARED_TABLES
from loanreach.sources.exports import read_export_files
from loanreach.sources.inputs import Inputs, InputSchemaError
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    connect_duckdb,
    recording_scans,
    collect_sorted_rows,
    stopping_before_commit,
    write_tables,
)


@pytest.fixture(scope="module")
def restored(spark, tmp_path_factory) -> Outputs:
    """Restore a database with all 13 tables, excluding lines with embedded newlines, which exports don't support."""
    lines = [
        line
        for line in generate_edge_case_tables(seed=1)["export_lines"]
        if "\n" not in (line[3] or "")
    ]
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("database")))
    loading.database_restore(
        spark,
        write_tables(tmp_path_factory.mktemp("raw"), export_lines=lines),
        outputs.folder,
    )
    return outputs


def _expected_eligibility_by_stage(input_dir: str) -> list[tuple]:
    connection = connect_duckdb(input_dir)

    def apply_and_summarize(stage: str, sql_by_table: dict[str, str]) -> list[tuple]:
        for name, sql in sql_by_table.items():
            connection.execute(f"CREATE TABLE {stage}_{name} AS {sql}")
            connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM {stage}_{name}")
        return [
            (stage, *row) for row in connection.sql(ELIGIBILITY_SUMMARY_SQL).fetchall()
        ]

    load_queries = {
        name: query(f"FROM {name} UNION ALL BY NAME FROM valid_{name}")
        for name in database.GROWING_TABLES
    }
    load_queries = {
        name: f"SELECT * EXCLUDE (line_id, batch_id) FROM ({sql})"
        for name, sql in load_queries.items()
    }
    return (
        apply_and_summarize("start", {})
        + apply_and_summarize("loaded", load_queries)
        + apply_and_summarize("refreshed", {"blacklist": BLACKLIST_REFRESH_SQL})
    )


def test_each_stage_reads_upstream_outputs(spark, sample_dir):
    assert_same_rows(
        database.database_run(spark, sample_dir),
        _expected_eligibility_by_stage(sample_dir),
    )


def test_load_is_idempotent_across_failures_and_reruns(spark, awkward_dir, output_dir):
    for table in ("activity_rejected_lines", "blacklist_additions"):
        with stopping_before_commit(table):
            database.database_run(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            database.database_run(spark, awkward_dir, output_dir),
            _expected_eligibility_by_stage(awkward_dir),
        )
    database.database_load(spark, awkward_dir, output_dir)
    inputs = Inputs(spark, awkward_dir)
    outputs = Outputs(spark, output_dir)
    for name in ("members", "activity"):
        n_input_rows = (
            inputs.read(name).count()
            + inputs.read("export_lines").where(f"table_name = '{name}'").count()
        )
        assert (
            outputs.table(name).read().count()
            + outputs.table(f"{name}_rejected_lines").read().count()
            == n_input_rows
        )


def test_load_scans_exports_once_for_all_tables(spark, tables, output_dir):
    input_dir = tables(
        export_lines=[(1, 1, "members", "202401|7||"), (2, 1, "members_on_leave", "7")]
    )
    with recording_scans(spark) as scans:
        database.database_load(spark, input_dir, output_dir)
    # The extra scan reads only the line IDs, to find the high-water mark.
    assert sum("/export_lines.parquet" in scan for scan in scans) == 2


def test_each_table_resumes_from_its_own_high_water_mark(spark, tables, output_dir):
    first_batch = [
        (1, 1, "members", "202401|7||"),
        (2, 1, "members", None),
        (3, 1, "members_on_leave", "7"),
    ]
    edge_case_lines = [
        (None, 1, "members", "202401|||"),
        (4, 1, None, "202401|5||"),
        (5, 1, "channels", "1|SMS"),
    ]
    input_dir = tables(export_lines=first_batch * 2 + edge_case_lines)
    outputs = Outputs(spark, output_dir)
    database.database_load(spark, input_dir, output_dir)
    assert outputs.table("members").sequence == 5

    second_batch = [
        (6, 2, "members", "202401|8||"),
        (7, 2, "members_on_leave", "8"),
        (8, 2, "members", "x|8||"),
    ]
    append_input_file(
        input_dir, "export_lines", make_arrow_table("export_lines", second_batch)
    )
    with stopping_before_commit("members"):
        database.database_load(spark, input_dir, output_dir)
    rejected_counts_df = database.database_load(spark, input_dir, output_dir)
    assert collect_sorted_rows(rejected_counts_df) == [
        ("members", "bad_value", 1),
        ("members", "malformed", 2),
    ]
    assert collect_sorted_rows(
        outputs.table("members").read().select("afiliado_rut")
    ) == [(None,), (7,), (7,), (8,)]
    assert collect_sorted_rows(outputs.table("members_on_leave").read()) == [
        (7,),
        (7,),
        (8,),
    ]


def test_in_place_refresh_does_not_merge_blacklist_with_itself(
    spark, tables, output_dir
):
    blacklist_rows = [("5", None, None, None), (None, None, None, None)] * 2
    input_dir = tables(
        blacklist=blacklist_rows,
        campaigns=[{"cmp_id": 1, "cmp_canal_sms": 1, "nomina_sms": 10}],
        activity=[{"ges_nomina": 10, "ges_afiliado_rut": "7-8", "ges_desuscrito": 1}],
    )
    database.database_start(
        spark, input_dir, output_dir, tables=("blacklist", "campaigns", "activity")
    )
    with recording_scans(spark) as scans:
        engagement.blacklist_refresh(spark, output_dir, output_dir)
    assert_same_rows(
        Outputs(spark, output_dir).table("blacklist").read(),
        [*blacklist_rows, ("7", 1, 10, None)],
    )
    assert sum("/blacklist/" in scan for scan in scans) == 2


def test_targeting_excludes_members_blacklisted_by_refresh(spark, tables, output_dir):
    input_dir = tables(
        members=[(202401, 7, "A"), (202401, 8, "A")],
        cascade_filters=[(1, "listed", "A", "BLACKLIST", 1)],
        campaigns=[
            {
                "cmp_id": 1,
                "cmp_fecha_inicio": 20240105,
                "cmp_canal_sms": 1,
                "nomina_sms": 10,
            }
        ],
        activity=[{"ges_nomina": 10, "ges_afiliado_rut": "7-8", "ges_desuscrito": 1}],
    )
    database.database_start(spark, input_dir, output_dir)
    engagement.blacklist_refresh(spark, output_dir, output_dir)
    targeting.targeting_run(spark, output_dir, output_dir)
    assert collect_sorted_rows(
        Outputs(spark, output_dir).table("roster").read().select("gst_nom_rut")
    ) == [("8",)]


def test_reports_read_restored_database(spark, restored):
    summary_df = membership.segment_summary(spark, restored.folder)
    assert (
        sum(row.n_rows for row in summary_df.collect())
        == restored.table("members").read().count()
        > 0
    )
    assert targeting.cascade_apply(spark, restored.folder).count() > 0


def test_rejects_stored_table_missing_declared_column(spark, output_dir):
    Outputs(spark, output_dir).table("members").replace(
        literal_table(spark, [(202401,)], "periodo int")
    )
    with pytest.raises(InputSchemaError, match="members.afiliado_rut"):
        membership.segment_summary(spark, output_dir)


def test_all_tables_round_trip_through_export_and_restore(
    spark, restored, tables, tmp_path
):
    def export_table(name: str) -> list[tuple]:
        loading.table_export(spark, restored.folder, str(tmp_path), table_name=name)
        return collect_sorted_rows(
            read_export_files(spark, f"{tmp_path}/exports/{name}/version=1", name)
        )

    exported_rows = sum(
        run_concurrently(
            spark, [lambda name=name: export_table(name) for name in DECLARED_TABLES]
        ),
        [],
    )
    target_db = Outputs(spark, str(tmp_path / "again"))
    lines = [
        (line_id, 1, name, text)
        for line_id, (_, name, text, _) in enumerate(exported_rows)
    ]
    loading.database_restore(spark, tables(export_lines=lines), target_db.folder)
    require_same_rows(restored, target_db)


def test_restore_preserves_special_characters_and_rejects_incomplete_backups(
    spark, restored, tmp_path
):
    first_backup = tmp_path / "first"
    second_backup = tmp_path / "second"
    modified_db, target_db, empty_db = (
        Outputs(spark, str(tmp_path / name)) for name in ("changed", "again", "unused")
    )
    write_backup(restored, str(first_backup))
    restore_backup(str(first_backup), modified_db)
    edge_case_rows = [(70, ""), (71, 'a|b\r\n"\\ '), (72, None)]
    modified_db.table("channels").append(
        literal_table(spark, edge_case_rows, "can_id int, can_nombre string")
    )
    with pytest.raises(BackupError, match="in channels$"):
        require_same_rows(restored, modified_db)

    with pytest.raises(BackupError, match="never finished"):
        restore_backup(str(second_backup), target_db)
    write_backup(modified_db, str(second_backup))
    restore_backup(str(second_backup), target_db)
    require_same_rows(modified_db, target_db)
    with pytest.raises(FileExistsError):
        restore_backup(str(second_backup), target_db)

    spark.read.text(str(first_backup / "channels")).write.mode("overwrite").text(
        str(second_backup / "channels")
    )
    with pytest.raises(BackupError, match="lost rows or values of channels"):
        restore_backup(str(second_backup), empty_db)
    assert not Path(empty_db.folder).exists()


def test_backup_needs_no_extra_scans_for_row_counts(spark, tables, output_dir):
    input_dir = tables(
        export_lines=[(1, 1, "members", "202401|7||"), (2, 1, "members", "202401|7||")]
    )
    with recording_scans(spark) as scans:
        result_df = database.database_backup(spark, input_dir, output_dir)
    assert collect_sorted_rows(result_df) == [("members", "202401|7||")] * 2
    # The source table is scanned once for the backup and once for the comparison.
    expected = {
        "/export_lines.parquet": 1,
        "/database/members/": 2,
        "/backups/version=1/": len(DECLARED_TABLES),
    }
    assert {
        subpath: sum(subpath in scan for scan in scans) for subpath in expected
    } == expected


# Simulated corruption that preserves the file size: a value that fails type conversion, and a missing row.
@pytest.mark.parametrize("damaged", ['{"can_id":"7x"}', " " * 15])
def test_restore_commits_no_tables_on_row_level_corruption(spark, tmp_path, damaged):
    source_db = Outputs(spark, str(tmp_path / "original"))
    target_db = Outputs(spark, str(tmp_path / "again"))
    backup_dir = tmp_path / "backup"
    for name, table in DECLARED_TABLES.items():
        source_db.table(name).create(table.schema)
    source_db.table("channels").append(
        literal_table(spark, [(70, None)], "can_id int, can_nombre string")
    )
    write_backup(source_db, str(backup_dir))
    [part_file] = (backup_dir / "channels").glob("part-*")
    part_file.with_name(f".{part_file.name}.crc").unlink()
    original_text = part_file.read_text()

    part_file.write_text(original_text.replace('{"can_id":"70"}', damaged))
    with pytest.raises(BackupError, match="lost rows or values of channels$"):
        restore_backup(str(backup_dir), target_db)
    assert not any(target_db.table(name).exists() for name in DECLARED_TABLES)

    part_file.write_text(original_text)
    restore_backup(str(backup_dir), target_db)
    require_same_rows(source_db, target_db)


def test_restores_backup_without_byte_counts_file(spark, restored, tmp_path):
    backup_dir = tmp_path / "backup"
    target_db = Outputs(spark, str(tmp_path / "again"))
    write_backup(restored, str(backup_dir))
    (backup_dir / BYTE_COUNTS_FILE).unlink()
    restore_backup(str(backup_dir), target_db)
    require_same_rows(restored, target_db)


def test_model_scoring_works_after_backup_in_same_session(spark, empty_dir):
    database.database_backup(spark, empty_dir)
    train_df = literal_table(
        spark, [(0.0, [0.0]), (1.0, [1.0])], "label double, features array<double>"
    )
    train_df = train_df.withColumn("features", array_to_vector("features"))
    predictions_df = (
        LogisticRegression(maxIter=2).fit(train_df).transform(train_df.repartition(1))
    )
    assert collect_sorted_rows(predictions_df.select("label", "prediction")) == [
        (0.0, 0.0),
        (1.0, 1.0),
    ]


@pytest.fixture
def with_request(tables) -> str:
    return tables(
        blacklist=[("0.7-8", None), ("8", 1), ("junk", None)],
        members=[(202401, 7), (0, 7), *[(202401, 8, "A", 1, 1, 7)] * 2, (202401, None)],
        members_deceased=[("7K".ljust(15), "K", date(2024, 1, 1))],
        activity=[(1, " 007"), (1, "junk"), (1, "8")],
        loans=[
            (1, 7, datetime(2024, 1, 1)),
            {"loan_id": 2, "rut": 8, "executive_rut": "7"},
        ],
    )


def test_erased_rows_are_never_written_to_new_database_even_after_failure(
    spark, with_request, output_dir
):
    def read_values_on_disk(table: str, column: str) -> set:
        files = Path(output_dir, table).rglob("*.parquet")
        return {
            value
            for file in files
            for value in pq.ParquetFile(file).read()[column].to_pylist()
        }

    with stopping_before_commit("activity"):
        database.person_erase(spark, with_request, output_dir)
    database.person_erase(spark, with_request, output_dir)
    assert (
        read_values_on_disk("members", "afiliado_rut")
        == read_values_on_disk("loans", "rut")
        == {8, None}
    )
    assert read_values_on_disk("activity", "ges_afiliado_rut") == {
        "junk",
        "8",
    } and not read_values_on_disk("members_deceased", "afiliado_rut")
    outputs = Outputs(spark, output_dir)
    assert collect_sorted_rows(
        outputs.table("loans").read().select("loan_id", "executive_rut")
    ) == [(1, None), (2, "7")]
    assert outputs.table("members").read().count() == 3 and outputs.table(
        "members"
    ).folders() == ["commit=1"]


def test_in_place_erasure_lists_stale_versions_to_delete(
    spark, with_request, output_dir
):
    database.database_start(spark, with_request, output_dir)
    assert ("members", 5, 2, 1, 3, 1) in collect_sorted_rows(
        database.person_erase(spark, output_dir, output_dir)
    )
    stale_paths = [
        (f"{output_dir}/{name}/commit=1",)
        for name in ("activity", "loans", "members", "members_deceased")
    ]
    assert_same_rows(
        Outputs(spark, output_dir).table("folders_to_delete").read(), stale_paths
    )
