from datetime import datetime

import pytest

from loanreach.operators.rules import run_rules
from loanreach.plans import validation
from loanreach.sources.inputs import INPUT_SCHEMAS
from loanreach.sources.scratch import literal_table
from loanreach.sources.store import Outputs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    connect_duckdb,
    evaluate_rules,
    collect_sorted_rows,
    stopping_before_commit,
)

MEMBERS = [(202401, 7, "A"), (202401, None, "A"), (202402, 7, "A")]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_violation_counts_match_duckdb(spark, request, folder):
    folder = request.getfixturevalue(folder)
    status_by_count = {None: "error", 0: "pass"}
    expected = [
        (*rule, status_by_count.get(n_violations, "fail"), n_violations)
        for *rule, n_violations in evaluate_rules(connect_duckdb(folder), 202401)
    ]
    assert_same_rows(validation.validation_run(spark, folder), expected)


def test_backfill_covers_every_period(spark, sample_dir):
    expected = [
        (period, datetime(2024, 5, 1), code, n_violations)
        for period in (202310, 202311, 202312, 202401, 202402, 202403)
        for code, _, n_violations in evaluate_rules(connect_duckdb(sample_dir), period)
        if n_violations != 0
    ]
    assert_same_rows(
        validation.validation_log(spark, sample_dir).drop("descripcion"), expected
    )


def test_rules_are_restricted_to_single_read_only_queries(spark, tables, tmp_path):
    target_path = tmp_path / "written_by_a_rule"
    # All of these rules, including the malicious ones, are synthetic test data.
    expected = {
        "DROP VIEW labelled": None,
        f"INSERT OVERWRITE DIRECTORY '{target_path}' USING parquet SELECT 1": None,
        f"WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target_path}' USING parquet SELECT * FROM one": None,
        "CREATE GLOBAL TEMP VIEW planted AS SELECT 1": None,
        "EXECUTE IMMEDIATE 'CREATE GLOBAL TEMP VIEW planted AS SELECT 1'": None,
        "BEGIN CREATE GLOBAL TEMP VIEW planted AS SELECT 1; END": None,
        "SHOW TABLES": None,
        "SELECT 1; SELECT 2": None,
        "SELECT 1), other AS (SELECT 2": None,
        "SELECT * FROM members WHERE 1 / (periodo - periodo) > 0": None,
        "SELECT * FROM members WHERE periodo = :month": None,
        "-- nothing yet": None,
        "SELECT CAST(segmento AS INT) FROM members": None,
        "SELECT 1 / (periodo - periodo) FROM members": None,
        "SELECT raise_error('x') FROM members": None,
        "SELECT format_string('%d', segmento) FROM members": None,
        "SELECT (SELECT periodo FROM members)": None,
        "SELECT 1 FROM members WHERE reflect('java.lang.System', 'setProperty', 'planted', 'yes') = 'x'": None,
        "SELECT IDENTIFIER('JAVA_' || 'method')('java.lang.System', 'setProperty', 'planted', 'yes')": None,
        "SELECT try_reflect('java.lang.System', 'setProperty', 'planted', 'yes')": None,
        f"SELECT 1 WHERE EXISTS (SELECT TRANSFORM(periodo) USING 'touch {target_path}' FROM members)": None,
        f"SELECT * FROM parquet.`{tables(members=MEMBERS)}/members.parquet`": None,
        "SELECT * FROM members WHERE EXISTS (SELECT 1 FROM global_temp.of_the_caller)": None,
        "SELECT * FROM labelled": 2,
        "SELECT * FROM members; -- it's all of them": 3,
        "SELECT * FROM members -- all; really": 3,
        "SELECT ':period {braces}; -- text' FROM members WHERE periodo > :period": 1,
        "SELECT rut, rut FROM labelled WHERE eligible": 0,
    }
    input_dir = tables(
        members=MEMBERS, validation_rules=[("R", rule, rule) for rule in expected]
    )
    spark.range(1).createOrReplaceGlobalTempView("of_the_caller")
    result_df = validation.validation_run(spark, input_dir)
    assert (
        dict(collect_sorted_rows(result_df.select("descripcion", "violations")))
        == expected
    )
    assert (
        not target_path.exists()
        and spark._jvm.java.lang.System.getProperty("planted") is None
    )
    assert not spark.catalog.tableExists(
        "global_temp.planted"
    ) and not spark.catalog.tableExists("labelled")


def test_rule_failures_and_errors_are_logged_once_per_run_timestamp(
    spark, tables, output_dir
):
    failing_rule = ("V1", "Sin RUT", "SELECT * FROM labelled WHERE rut IS NULL")
    rules = [
        failing_rule,
        failing_rule,
        (None, None, None),
        ("V2", "", "SELECT * FROM blacklist"),
    ]
    input_dir = tables(members=MEMBERS, validation_rules=rules)
    for _ in range(2):
        validation.validation_run(spark, input_dir, output_dir)
    expected_messages = ["V1 | Sin RUT | 1 violations"] * 2 + ["could not be evaluated"]
    errors_table = Outputs(spark, output_dir).table("validation_errors")
    assert collect_sorted_rows(errors_table.read()) == [
        (202401, datetime(2024, 2, 1), message) for message in expected_messages
    ]
    validation.validation_run(spark, input_dir, output_dir, run_at=datetime(2024, 2, 2))
    assert errors_table.read().count() == 6


@pytest.mark.parametrize("stopped_table", ["validation_findings", "validation_errors"])
def test_backfill_is_idempotent_after_interruption(
    spark, tables, output_dir, stopped_table
):
    input_dir = tables(
        members=MEMBERS, validation_rules=[("V1", None, "SELECT * FROM labelled")]
    )
    with stopping_before_commit(stopped_table):
        validation.validation_log(spark, input_dir, output_dir)
    for _ in range(2):
        findings_df = validation.validation_log(spark, input_dir, output_dir)
        assert collect_sorted_rows(findings_df.select("periodo", "violations")) == [
            (202401, 2),
            (202402, 1),
        ]
        assert Outputs(spark, output_dir).table("validation_errors").read().count() == 2


def test_newly_failing_rule_is_logged_once(spark, tables, output_dir):
    input_dir = tables(members=MEMBERS, validation_rules=[("V1", None, "SELECT 1")])
    validation.validation_run(spark, input_dir, output_dir)
    append_input_file(
        input_dir,
        "validation_rules",
        make_arrow_table("validation_rules", [("V2", None, "SELECT * FROM labelled")]),
    )
    for _ in range(2):
        validation.validation_run(spark, input_dir, output_dir)
    errors_df = (
        Outputs(spark, output_dir)
        .table("validation_errors")
        .read()
        .select("descripcion")
    )
    assert collect_sorted_rows(errors_df) == [
        ("V1 | 1 violations",),
        ("V2 | 2 violations",),
    ]


def test_corrupt_file_raises_instead_of_logging_rule_error(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("deliberately not Parquet")
    rules_df = literal_table(
        spark, [("V1", "", "SELECT * FROM members")], INPUT_SCHEMAS["validation_rules"]
    )
    members_df = spark.read.schema("periodo int").parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_rules(rules_df, members_df, {"members": members_df}, [202401])
