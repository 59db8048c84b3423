from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from loanreach.jobs import JOBS
from loanreach.session import fork_session, run_concurrently
from loanreach.sources import store
from loanreach.sources.files import Folder
from loanreach.sources.inputs import Inputs, InputSchemaError
from loanreach.sources.scratch import (
    literal_table,
    materialize,
    scratch_space,
    shared_folder,
)
from loanreach.sources.store import Outputs
from tests.support import (
    append_input_file,
    collect_sorted_rows,
    settings,
    stopping_before_commit,
)


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_table(spark, rows, "periodo int, value string")


def test_create_makes_empty_table_and_fails_if_it_exists(spark, output_dir, frame):
    table = Outputs(spark, output_dir).table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame().schema)
    assert (table.read().dtypes, collect_sorted_rows(table.read())) == (
        frame().dtypes,
        [],
    )
    with pytest.raises(FileExistsError):
        table.create(frame().schema)


def test_append_accumulates_rows_and_tracks_sequence(spark, output_dir, frame):
    table = Outputs(spark, output_dir).table("t")
    table.append(frame((1, "a")), sequence=0)
    table.append(frame((1, "a")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a")]
    assert table.has_applied(0) and not table.has_applied(1)
    with pytest.raises(ValueError, match="holds"):
        table.append(frame((1, "a")).drop("value"))


def test_replace_supports_reading_from_same_table(spark, output_dir, frame):
    table = Outputs(spark, output_dir).table("t")
    table.replace(frame((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("periodo = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_uncommitted_write_is_not_visible(spark, output_dir, frame):
    table = Outputs(spark, output_dir).table("t")
    table.replace(frame((1, "kept")))
    with stopping_before_commit("t"):
        table.append(frame((2, "lost")), sequence=1)
    assert collect_sorted_rows(table.read()) == [(1, "kept")] and not table.has_applied(
        1
    )
    table.append(frame((2, "again")), sequence=1)
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "again")]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, output_dir, frame):
    table = Outputs(spark, output_dir).table("t", partition_by="periodo")
    table.replace(frame((1, "a"), (11, "b"), (-1, "c"), (2, "d")))
    table.replace_partitions(frame((1, "new")), [1, 2])
    assert collect_sorted_rows(table.read()) == [(-1, "c"), (1, "new"), (11, "b")]
    assert table.folders() == [
        "commit=1/periodo=-1",
        "commit=1/periodo=11",
        "commit=2/periodo=1",
    ]
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(frame((11, "stray")), [1])


def test_upsert_keeps_latest_row_per_key_after_compaction(
    spark, output_dir, frame, monkeypatch
):
    monkeypatch.setattr(store, "UPSERTS_PER_COMPACTION", 3)
    table = Outputs(spark, output_dir).table("t", key=["periodo"])
    for sequence in range(5):
        table.append(frame((sequence, "first"), (sequence - 1, None)), sequence)
    reader = Outputs(spark, output_dir).table("t")
    assert collect_sorted_rows(reader.read()) == [
        *[(key, None) for key in range(-1, 4)],
        (4, "first"),
    ]
    assert len(table.folders()) == 3 and table.sequence == 4


def test_publish_text_does_not_overwrite_existing_file(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.publish_text("note", "año")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "año"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_scratch_space_removes_only_files_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        result_table = Outputs(spark).table("result")
        result_table.replace(scoped_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == result_table.read().count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_schema_validation_reports_all_errors(spark, tmp_path):
    append_input_file(
        tmp_path,
        "blacklist",
        pa.table({"Afiliado_Rut": ["1"], "camp_id": ["1"], "nomina_id": [1]}),
    )
    with pytest.raises(InputSchemaError) as exc_info:
        Inputs(spark, str(tmp_path)).check("blacklist", "loans")
    expected_errors = [
        "camp_id should be bigint but is string",
        "email should be string but is missing",
        "loans can't be",
    ]
    assert all(
        message in str(exc_info.value) for message in expected_errors
    ) and "afiliado_rut" not in str(exc_info.value)


@pytest.mark.parametrize(
    "job",
    ["cascade_apply", "exclude_deceased", "targeting_run", "contact_compliance_audit"],
)
def test_job_fails_on_misnamed_exclusion_list_column(spark, tables, job):
    input_dir = tables(members=[(202401, 7, "A")])
    deceased_table = pa.table(
        {"rut": ["7"], "afiliado_dv": ["8"], "fecha_defuncion": [date(2020, 1, 1)]}
    )
    pq.write_table(
        deceased_table, f"{input_dir}/members_deceased.parquet/part-000.parquet"
    )
    with pytest.raises(InputSchemaError, match="members_deceased.afiliado_rut"):
        JOBS[job](spark, input_dir)


def test_read_accepts_narrower_integer_types(spark, tmp_path):
    id_columns = {
        "camp_id": pa.array([1], pa.int32()),
        "nomina_id": pa.array([-2], pa.int16()),
    }
    append_input_file(
        tmp_path,
        "blacklist",
        pa.table({"afiliado_rut": ["7"], **id_columns, "email": [""]}),
    )
    assert collect_sorted_rows(Inputs(spark, str(tmp_path)).read("blacklist")) == [
        ("7", 1, -2, "")
    ]


def test_forked_session_inherits_conf_and_isolates_state(spark):
    assert (
        SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
        is spark
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        forked_session = fork_session(spark)
    forked_session.range(1).createTempView("private")
    assert forked_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not spark.catalog.tableExists("private")
