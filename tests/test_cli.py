from datetime import date, datetime

import pytest

from loanreach import cli
from loanreach.jobs import JOBS
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "roster_build in --day 2024-02-03 --output-dir out",
            {"day": date(2024, 2, 3), "output_dir": "out"},
        ),
        (
            "validation_run in --run-at 2024-02-03T04:05",
            {"run_at": datetime(2024, 2, 3, 4, 5), "period": 202401},
        ),
        ("attribution_window_sweep in --windows 3 5", {"windows": [3, 5]}),
        ("stream_unsubscribes in --follow", {"follow": True}),
    ],
)
def test_options_match_job_signature(command, expected):
    assert (
        vars(cli.build_parser().parse_args(command.split())).items() >= expected.items()
    )


def test_runs_job_and_writes_result(spark, tables, output_dir):
    input_dir = tables(
        members=[(202402, 1, "a ", 0), (202402, 2, "B", 1), (202401, 3, "A", 1)]
    )
    options = [
        "--period",
        "202402",
        "--segments",
        "A",
        "--no-preapproved",
        "--result",
        output_dir,
    ]
    cli.main(["member_select", input_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(202402, 1, "a ", 0)]
