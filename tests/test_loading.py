"""All export lines in these tests, including the malformed ones, are synthetic."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest

from loanreach.operators.batches import validate_batches
from loanreach.operators.conformance import parse_lines
from loanreach.operators.loads import append_checked
from loanreach.plans import loading
from loanreach.plans.loading_sql import DATABASE_RESTORE_SQL, TABLE_APPEND_SQL
from loanreach.plans.shared_sql import cast_to_declared, query
from loanreach.sources.declared import CASCADE_FILTERS, CHANNELS, DECLARED_TABLES
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    append_input_file,
    connect_duckdb,
    collect_sorted_rows,
    stopping_before_commit,
)


def make_export_lines(
    *lines: tuple[int, str | None, str | None], first_id: int = 1
) -> list[tuple]:
    return [(line_id, *line) for line_id, line in enumerate(lines, start=first_id)]


def test_restore_writes_valid_rows_and_quarantines_invalid_lines(
    spark, tables, output_dir
):
    input_dir = tables(
        export_lines=make_export_lines(
            (1, "members_deceased", "7|k|2024-02-29"),
            (1, "members_deceased", "7|k|2024-02-29"),
            (1, "members_deceased", "|k|2023-02-29"),
            (1, "members_deceased", "|k|2024-02-29"),
            (2, "cascade_filters", "junk|First|A||5"),
            (2, "cascade_filters", "1|Short"),
            (2, "cascade_filters", "1|Second|A||5"),
            (3, "employers_leaving", "7k|||OUT"),
            (3, "employers_leaving", "7K  |||IN"),
            (4, None, "7"),
        )
    )
    loading.database_restore(spark, input_dir, output_dir)

    outputs = Outputs(spark, output_dir)
    assert (
        collect_sorted_rows(outputs.table("members_deceased").read())
        == [("7".ljust(15), "k", date(2024, 2, 29))] * 2
    )
    assert [
        row[:2] for row in collect_sorted_rows(outputs.table("cascade_filters").read())
    ] == [(1, "First"), (2, "Second")]
    assert collect_sorted_rows(outputs.table("employers_leaving").read()) == [
        ("7k".ljust(15), None, None, "OUT")
    ]
    rejected = {
        3: "bad_value",
        4: "missing_required",
        6: "malformed",
        9: "duplicate_key",
        10: "unknown_table",
    }
    assert_same_rows(
        outputs.table("quarantine").read().select("line_id", "outcome"),
        rejected.items(),
    )
    with pytest.raises(FileExistsError, match="members"):
        loading.database_restore(spark, input_dir, output_dir)


def test_restore_report_counts_non_null_line_ids_including_duplicates(spark, tables):
    duplicated_lines = [
        (1, 1, "members", "202401|7||"),
        (2, 1, "members", None),
        (3, 1, None, ""),
        (4, 1, "Members", "7"),
    ]
    null_id_lines = [(None, 1, "members", "202401|8||"), (None, 1, "other", None)]
    report = loading.database_restore(
        spark, tables(export_lines=duplicated_lines * 2 + null_id_lines)
    )
    counts = dict.fromkeys(DECLARED_TABLES, (0, 0, 0))
    counts |= {
        "members": (4, 0, 2),
        None: (2, 2, 0),
        "Members": (2, 2, 0),
        "other": (0, 1, 0),
    }
    expected = [(name, *table_counts) for name, table_counts in counts.items()]
    assert_same_rows(
        report.select("table_name", "n_lines", "unknown_table", "malformed"), expected
    )


@pytest.mark.parametrize("stopped_table", ["campaigns", "quarantine"])
def test_interrupted_restore_resumes_and_cleans_up_checkpoints(
    spark, awkward_dir, empty_dir, output_dir, stopped_table
):
    def list_checkpoint_paths() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/*"))

    paths_before = list_checkpoint_paths()
    with stopping_before_commit(stopped_table):
        loading.database_restore(spark, awkward_dir, output_dir)
    with pytest.raises(FileExistsError):
        loading.database_restore(spark, empty_dir, output_dir)
    report = loading.database_restore(spark, awkward_dir, output_dir)
    assert_matches_sql(report, awkward_dir, DATABASE_RESTORE_SQL)
    n_stored = sum(
        Outputs(spark, output_dir).table(name).read().count()
        for name in (*DECLARED_TABLES, "quarantine")
    )
    assert (
        n_stored == Inputs(spark, awkward_dir).read("export_lines").count()
        and list_checkpoint_paths() == paths_before
    )


def test_restored_tables_match_declared_schemas_and_reported_counts(
    spark, awkward_dir, output_dir
):
    report = loading.database_restore(spark, awkward_dir, output_dir)
    loaded_counts = dict(collect_sorted_rows(report.select("table_name", "loaded")))
    for name, table in DECLARED_TABLES.items():
        stored_df = Outputs(spark, output_dir).table(name).read()
        assert stored_df.schema.simpleString() == table.schema.simpleString()
        assert stored_df.count() == loaded_counts[name] > 0
        if not table.key and not table.identity:
            assert_matches_sql(
                stored_df,
                awkward_dir,
                query(f"SELECT * EXCLUDE (line_id, batch_id) FROM valid_{name}"),
            )


@pytest.mark.parametrize("chain_length", [7, 600])
def test_batch_validation_matches_sequential_processing(spark, tables, chain_length):
    rng = Random(5)
    batches = {
        batch_id: [1000 + batch_id, 1001 + batch_id]
        for batch_id in range(7 - chain_length, 7)
    }
    batches |= {
        batch_id: rng.choices([*range(25), "x"], k=3) for batch_id in range(7, 40)
    }
    existing_keys, expected = {0, 1}, {}
    for batch_id, keys in batches.items():
        has_duplicates = len(set(keys)) < len(keys) or not existing_keys.isdisjoint(
            keys
        )
        expected[batch_id] = (
            "invalid" if "x" in keys else "duplicate" if has_duplicates else "accepted"
        )
        existing_keys |= set(keys if expected[batch_id] == "accepted" else ())

    lines = [
        (batch_id, "channels", f"{key}|SMS")
        for batch_id, keys in batches.items()
        for key in keys
    ]
    parsed_df = parse_lines(
        Inputs(spark, tables(export_lines=make_export_lines(*lines))).read(
            "export_lines"
        ),
        CHANNELS,
    )
    status_df = validate_batches(
        parsed_df, CHANNELS, literal_table(spark, [(0,), (1,)], "can_id int")
    )
    assert_same_rows(status_df.select("batch_id", "status"), expected.items())


@pytest.mark.parametrize("stopped_table", ["contacts_batches", "contacts"])
def test_append_is_idempotent_after_interruption(
    spark, awkward_dir, output_dir, stopped_table
):
    target_table = Outputs(spark, output_dir).table("contacts")
    target_table.replace(Inputs(spark, awkward_dir).read("contacts"))
    with stopping_before_commit(stopped_table):
        loading.table_append(spark, awkward_dir, output_dir)
    for _ in range(2):
        report = loading.table_append(spark, awkward_dir, output_dir)
        assert_matches_sql(report, awkward_dir, TABLE_APPEND_SQL)
        assert target_table.read().count() == collect_sorted_rows(report)[-1][-1]


def test_new_batches_are_validated_against_earlier_batches(spark, tables, output_dir):
    input_dir = tables(
        export_lines=make_export_lines(
            (1, "channels", "1|SMS"), (2, "channels", "2|MAIL"), (2, "channels", "x|")
        )
    )
    loading.table_append(spark, input_dir, output_dir, table_name="channels")
    new_lines = make_export_lines(
        (3, "channels", "01|FAX"),
        (3, "channels", "3|FAX"),
        (4, "channels", "2|MAIL"),
        first_id=4,
    )
    append_input_file(
        input_dir, "export_lines", make_arrow_table("export_lines", new_lines)
    )
    report = loading.table_append(spark, input_dir, output_dir, table_name="channels")
    assert [row[3:] for row in collect_sorted_rows(report)] == [
        ("accepted", 1),
        ("invalid", 1),
        ("duplicate", 1),
        ("accepted", 2),
    ]
    assert collect_sorted_rows(Outputs(spark, output_dir).table("channels").read()) == [
        (1, "SMS"),
        (2, "MAIL"),
    ]


def test_late_arriving_lines_are_reported_and_quarantined(spark, tables, output_dir):
    input_dir = tables(export_lines=make_export_lines((1, "channels", "1|SMS")))
    loading.table_append(spark, input_dir, output_dir, table_name="channels")
    late_lines = make_export_lines(
        (1, "channels", "2|MAIL"), (1, "channels", "x|"), first_id=2
    )
    append_input_file(
        input_dir, "export_lines", make_arrow_table("export_lines", late_lines)
    )
    for _ in range(2):
        report = loading.table_append(
            spark, input_dir, output_dir, table_name="channels"
        )
        assert collect_sorted_rows(report) == [(1, 3, 0, "accepted_with_late_lines", 1)]
    assert (
        collect_sorted_rows(
            Outputs(spark, output_dir).table("channels_late_lines").read()
        )
        == late_lines
    )
    assert collect_sorted_rows(Outputs(spark, output_dir).table("channels").read()) == [
        (1, "SMS")
    ]


def test_append_checked_is_atomic(spark, output_dir):
    target_table = Outputs(spark, output_dir).table("channels")

    def append(*rows: tuple) -> None:
        append_checked(
            literal_table(spark, rows, "CAN_ID bigint, can_nombre string"),
            CHANNELS,
            target_table,
        )

    append((1, "SMS"))
    for bad_id, error_pattern in {
        None: "1 of them",
        2**31: "1 of them",
        1: "key",
        2: "key",
    }.items():
        with pytest.raises(ValueError, match=error_pattern):
            append((2, "MAIL"), (bad_id, "CALL"))
    append((2, "MAIL"))
    assert collect_sorted_rows(target_table.read()) == [(1, "SMS"), (2, "MAIL")]


def test_append_checked_assigns_identity_values(spark, output_dir):
    target_table = Outputs(spark, output_dir).table("cascade_filters")
    schema = "nombre_filtro string, segmento string, fuente_filtro string, orden int"
    for _ in range(2):
        filters_df = literal_table(
            spark, [("b", "A", None, 1), ("a", "A", None, 2)], schema
        )
        append_checked(filters_df, CASCADE_FILTERS, target_table)
    assert [row[:2] for row in collect_sorted_rows(target_table.read())] == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "b"),
    ]


def test_identity_values_continue_from_max_id_and_are_assigned_once(
    spark, tables, output_dir
):
    def make_campaign_line(name: str) -> tuple:
        return 1, "campaigns", f"3|{name}|SALUD|20240101|||||||50"

    lines = make_export_lines(
        make_campaign_line("A"), (1, "campaigns", "broken"), make_campaign_line("A")
    )
    input_dir = tables(campaigns=[(2, "Old"), (7, "Older")], export_lines=lines)
    loading.identity_assign(spark, input_dir, output_dir)
    append_input_file(
        input_dir,
        "export_lines",
        make_arrow_table(
            "export_lines", make_export_lines(make_campaign_line("B"), first_id=9)
        ),
    )
    assert collect_sorted_rows(
        loading.identity_assign(spark, input_dir, output_dir)
    ) == [(9, 10, "B", 20240101)]
    assert (
        collect_sorted_rows(loading.identity_assign(spark, input_dir, output_dir)) == []
    )
    stored_df = (
        Outputs(spark, output_dir)
        .table("campaigns")
        .read()
        .select("cmp_id", "cmp_nombre", "cmp_cant_nomina")
    )
    assert collect_sorted_rows(stored_df) == [
        (2, "Old", None),
        (7, "Older", None),
        (8, "A", 50),
        (9, "A", 50),
        (10, "B", 50),
    ]


def test_period_replace_is_idempotent_and_preserves_other_partitions(
    spark, tables, output_dir
):
    members = [(202310, 1), (202401, 2), (202403, 3)]
    input_dir = tables(
        members=members,
        export_lines=make_export_lines(
            (1, "members", "202403|9||"), (1, "members", "202401|8||")
        ),
    )
    for _ in range(2):
        reloaded_df = loading.period_replace(spark, input_dir, output_dir)
        assert [row[:2] for row in collect_sorted_rows(reloaded_df)] == [
            (202401, 2),
            (202403, 9),
        ]
    assert (
        "commit=1/periodo=202401"
        in Outputs(spark, output_dir).table("member_snapshots").folders()
    )


@pytest.mark.parametrize("name", ["contacts", "activity", "members"])
def test_exported_and_rejected_rows_reconcile_with_source(
    spark, awkward_dir, output_dir, name
):
    counts = dict(
        collect_sorted_rows(
            loading.table_export(spark, awkward_dir, output_dir, table_name=name)
        )
    )
    scanned_df = loading.scan_export_files(
        spark, f"{output_dir}/exports/{name}/version=1", table_name=name
    )
    assert (
        scanned_df.select("line_id").distinct().count()
        == counts["exported"]
        < sum(counts.values())
    )

    # Exported values are read back as their declared types, which truncates spaces beyond the column length.
    table = DECLARED_TABLES[name]
    connection = connect_duckdb(awkward_dir)
    rejected_df = (
        Outputs(spark, output_dir).table(f"{name}_not_exported").read().drop("problem")
    )
    connection.register("set_aside", rejected_df.toArrow())
    cast_columns = ", ".join(
        cast_to_declared(field.type, field.name) for field in table.fields
    )
    expected = connection.sql(
        f"SELECT {cast_columns} FROM (FROM {name} EXCEPT ALL FROM set_aside)"
    )
    assert_same_rows(scanned_df.drop("line_id"), expected.fetchall())


def test_export_rounds_timestamps_to_ticks_and_numbers_lines_in_text_order(
    spark, tables, output_dir
):
    timestamps = [
        datetime(2023, 9, 2, 23, 59, 59, micros)
        for micros in (1_666, 1_667, 5_000, 998_334)
    ]
    input_dir = tables(
        contacts=[
            (4 - i, "7", "SMS", timestamp, True)
            for i, timestamp in enumerate(timestamps)
        ]
    )
    loading.table_export(spark, input_dir, output_dir)
    assert [
        line
        for (line,) in collect_sorted_rows(
            spark.read.text(f"{output_dir}/exports/contacts/version=1")
        )
    ] == [
        "1|1|7|SMS|2023-09-03 00:00:00.000|1||||",
        "2|2|7|SMS|2023-09-02 23:59:59.007|1||||",
        "3|3|7|SMS|2023-09-02 23:59:59.003|1||||",
        "4|4|7|SMS|2023-09-02 23:59:59.000|1||||",
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_load_files_reads_supported_formats(spark, tmp_path, output_dir, file_format):
    schema = "id_filtro int, nombre_filtro string, segmento string, fuente_filtro string, orden int"
    source_df = literal_table(
        spark, [(9, 'a, "b"', "Ñ", None, -1), (9, "c", "A", "LEAVE", 2)], schema
    )
    source_df.write.save(str(tmp_path / "files"), file_format, header=True, escape='"')
    options = {"table_name": "cascade_filters", "file_format": file_format}
    loaded_df = loading.load_files(
        spark, str(tmp_path / "files"), output_dir, **options
    )
    assert collect_sorted_rows(loaded_df) == [
        (1, 'a, "b"', "Ñ", None, -1),
        (2, "c", "A", "LEAVE", 2),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("can_id,can_nombre\n1,SMS\n2.0,MAIL\n", "aren't valid"),
        ("can_id,can_nombre\n1,SMS,extra\n", "FAILED_READ_FILE"),
        ("can_nombre,can_id\n1,2\n", "FAILED_READ_FILE"),
    ],
)
def test_csv_load_fails_on_any_invalid_record(
    spark, tmp_path, output_dir, content, complaint
):
    (tmp_path / "channels.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        loading.load_files(
            spark, str(tmp_path / "channels.csv"), output_dir, table_name="channels"
        )
    assert Outputs(spark, output_dir).table("channels").read().isEmpty()


def test_scan_export_files_parses_valid_lines_and_quarantines_the_rest(
    spark, tmp_path, output_dir
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.txt").write_text(
        '1|7|"Año", \\N \n2|8|\n3|x|SMS\nno id|9|SMS\n\n', encoding="utf-8"
    )
    (export_dir / "b.txt").write_bytes(b"4|7|MAIL\r\n5|7|too|many\r\n")
    scanned_df = loading.scan_export_files(
        spark, str(export_dir), output_dir, table_name="channels"
    )
    assert collect_sorted_rows(scanned_df) == [
        (1, 7, '"Año", \\N '),
        (2, 8, None),
        (4, 7, "MAIL"),
    ]
    assert collect_sorted_rows(
        Outputs(spark, output_dir).table("set_aside").read()
    ) == [
        (None, "", "malformed"),
        (None, "no id|9|SMS", "malformed"),
        (3, "3|x|SMS", "bad_value"),
        (5, "5|7|too|many", "malformed"),
    ]
