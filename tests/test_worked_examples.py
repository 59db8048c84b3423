"""Boundary, tie and null tests on small synthetic datasets with hand-calculated expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from loanreach.operators.skew import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_KEY
from loanreach.plans import engagement, measurement, quality, targeting
from tests.support import assert_same_rows, settings

START = datetime(2024, 1, 10)
INSTANT = timedelta(microseconds=1)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def make_received_row(
    cmp_id: int, rut: str, channel: str, contacted_at: datetime | None
) -> tuple:
    return cmp_id, rut, channel, contacted_at, True, 1


def make_loan_row(
    loan_id: int,
    rut: int | None,
    placed_at: datetime | None,
    net_amount: int | None = None,
    **extra_fields
) -> dict:
    return {
        "loan_id": loan_id,
        "rut": rut,
        "placed_at": placed_at,
        "net_amount": net_amount and Decimal(net_amount),
        **extra_fields,
    }


def make_export_rows(*lines: tuple[str, str]) -> list[tuple]:
    return [
        (line_id, line_id % 2, *line) for line_id, line in enumerate(lines, start=1)
    ]


def placement_line(key: str) -> tuple[str, str]:
    return "placements", key + "|" * 9


def test_death_on_last_day_of_month_excludes_member_from_that_month(spark, tables):
    expected_rows = [
        (202401, 1),
        (202402, 2),
        (202402, 2),
        (202413, 1),
        (202402, None),
        (202402, 0),
    ]
    deceased_rows = [
        ("0.1-9   ", "9", date(2024, 2, 29)),
        ("1", "0", date(2025, 1, 1)),
        ("2", "7", date(2024, 3, 1)),
        ("0", "0", date(1900, 1, 1)),
    ]
    data_dir = tables(
        members=[*expected_rows, (202402, 1), (202403, 2)],
        members_deceased=deceased_rows,
    )
    assert_same_rows(
        targeting.exclude_deceased(spark, data_dir).select("periodo", "afiliado_rut"),
        expected_rows,
    )


def test_excluded_employer_removes_all_member_rows_for_that_month(spark, tables):
    member_employers = [
        (1, 70),
        (1, 73),
        (2, 71),
        (3, 72),
        (3, 72),
        (4, 73),
        (None, 70),
        (5, 0),
        (6, None),
    ]
    statuses = {
        "0.70-1": "desafiliada ",
        "70": "RETENIDA",
        "71": "En Tramite",
        "72": "EN TRÁMITE",
    }
    statuses |= {"73": " DESAFILIADA", "0": "DESAFILIADA"}
    data_dir = tables(
        members=[
            (202312, 6, "A", 1, 1, 70),
            *[(202401, rut, "A", 1, 1, employer) for rut, employer in member_employers],
        ],
        employers_leaving=[
            (rut, None, None, status) for rut, status in statuses.items()
        ],
    )
    assert_same_rows(
        targeting.exclude_employer(spark, data_dir).select("afiliado_rut"),
        zip([3, 3, 4, None, 5, 6]),
    )


def test_blacklist_applies_only_entries_with_most_frequent_or_null_campaign(
    spark, tables
):
    member_emails = [
        (1, None),
        (2, " A@example.com"),
        (2, None),
        (3, None),
        (4, "b@example.com"),
        (5, " "),
    ]
    member_emails += [(None, "a@example.com")] * 2
    data_dir = tables(
        members=[(202401, rut, "A", 1, 1, None, email) for rut, email in member_emails],
        blacklist=[
            ("01-9", 5),
            ("junk", 5, None, ""),
            ("3", 6),
            (None, 6, None, "b@example.com"),
            (None, None, None, "a@EXAMPLE.com "),
        ],
    )
    assert_same_rows(
        targeting.exclude_blacklist(spark, data_dir).select("afiliado_rut"),
        zip([3, 4, 5, None, None]),
    )


def test_primary_key_check_ignores_case_but_distinguishes_rut_formats(spark, tables):
    data_dir = tables(
        contacts=[(2, "8", "mail ")],
        export_lines=make_export_rows(
            ("contacts", "1|7k|sms||||||"),
            ("contacts", "+01|7K |SMS||||||"),
            ("contacts", "1|07k|SMS||||||"),
            ("contacts", "1|07k|SMS|no date|||||"),
            ("contacts", "2|8|MAIL||||||"),
            placement_line("2|8|MAIL"),
            ("channels", "3|SMS"),
            ("channels", " 3 |CALL"),
        ),
    )
    assert_same_rows(
        quality.primary_key_check(spark, data_dir),
        [
            ("contacts", 1, "1|7K|SMS", 2, False),
            ("contacts", 5, "2|8|MAIL", 1, True),
            ("channels", 7, "3", 2, False),
        ],
    )


def test_orphan_check_ignores_nulls_and_invalid_ruts(spark, tables):
    data_dir = tables(
        campaigns=[{"cmp_id": 1, "nomina_call": 10}],
        members=[(0, 7), (0, 7)],
        contacts=[
            (1, "7-8", "sms"),
            (2, "08", "SMS"),
            (2, "8", "SMS"),
            (1, "junk", "SMS"),
        ],
        blacklist=[("7", None), ("7", 1), ("7", 3)],
        activity=[(10,), (11,), (11,)],
        loans=[(1, 7), (2, 9), (3, None), (4, 0)],
        export_lines=make_export_rows(
            placement_line("1|7-8 |SMS"),
            placement_line("1|7|sms"),
            placement_line("x|7|SMS"),
        ),
    )
    assert_same_rows(
        quality.orphan_check(spark, data_dir),
        [
            ("contact_campaign", "2", 2),
            ("blacklist_campaign", "3", 1),
            ("activity_roster", "11", 2),
            ("contact_member", "8", 2),
            ("loan_member", "9", 1),
            ("placement_contact", "1|7|SMS", 1),
        ],
    )


def test_key_lookup_returns_each_contact_once_and_prefers_full_key_over_prefix(
    spark, tables
):
    data_dir = tables(
        campaigns=[(1, "", "", 20240115), (2, "", "", 20240116)],
        contacts=[(1, "7", "SMS"), (1, "8", "SMS"), (2, "7", "sms "), (2, "07", "SMS")],
        export_lines=make_export_rows(
            *map(placement_line, ["1|7|SMS", "1|7|SMS", "2|7|SMS", "3|7|SMS"])
        ),
    )
    result_df = engagement.key_lookup(spark, data_dir).drop("gst_fecha", "gst_recibido")
    assert_same_rows(
        result_df,
        [(1, "7", "SMS", "key"), (1, "8", "SMS", "prefix"), (2, "7", "sms ", "key")],
    )


def test_keeps_first_loan_per_contact_without_reattributing_others(spark, tables):
    data_dir = tables(
        contacts=[
            make_received_row(1, "7", "SMS", day(0)),
            make_received_row(2, "07", "mail", day(1)),
            make_received_row(3, "8", "SMS", None),
        ],
        loans=[
            make_loan_row(5, 7, day(2), 50),
            make_loan_row(4, 7, day(2)),
            make_loan_row(1, 7, day(3)),
            make_loan_row(6, 8, day(2)),
            make_loan_row(2, 7, None),
        ],
    )
    assert_same_rows(
        measurement.placement_first(spark, data_dir),
        [(2, "07", "mail", day(2), *[None] * 8)],
    )


def test_executive_ranking_breaks_ties_by_rut_and_counts_invalid_ruts_only_in_total(
    spark, tables
):
    sales = [
        ("Centro", "3", 20),
        ("centro ", "0.3-5", 10),
        ("Centro", "2", 30),
        ("Centro", "5", None),
    ]
    sales += [
        ("Centro", "4", 0),
        ("Centro", "junk", 40),
        (None, "2", 5),
        (None, "3", -5),
    ]
    data_dir = tables(
        contacts=[make_received_row(1, str(rut), "SMS", day(0)) for rut in range(1, 9)],
        loans=[
            make_loan_row(
                i, i, day(1), net_amount, office=office, executive_rut=executive_rut
            )
            for i, (office, executive_rut, net_amount) in enumerate(sales, 1)
        ],
    )
    expected_centro = [
        ("CENTRO", 1, 2, 1, 30, 0.3),
        ("CENTRO", 2, 3, 2, 30, 0.3),
        ("CENTRO", 3, 4, 1, 0, 0.0),
    ]
    expected_null_office = [(None, 1, 2, 1, 5, None), (None, 2, 3, 1, -5, None)]
    assert_same_rows(
        measurement.executive_ranking(spark, data_dir),
        expected_centro + expected_null_office,
    )


def test_attribution_and_channel_paths_use_30_day_lookback_window(spark, tables):
    data_dir = tables(
        contacts=[
            make_received_row(3, "7", "CALL", day(0)),
            make_received_row(2, "7", "mail", day(5)),
            make_received_row(1, "7", "SMS", day(5)),
            (4, "7", "SMS", day(6), True, 0),
            make_received_row(5, "7", "SMS", day(31)),
        ],
        loans=[
            make_loan_row(1, 7, day(5), 90),
            make_loan_row(2, 7, day(30)),
            make_loan_row(3, None, day(5), 7),
        ],
    )
    expected_attribution = [
        (3, "CALL", 1, 0, 1 / 3, 30.0),
        (1, "SMS", 1, 2, 5 / 6, 30.0),
        (2, "MAIL", 0, 0, 5 / 6, 30.0),
    ]
    assert_same_rows(
        measurement.multi_touch_attribution(spark, data_dir), expected_attribution
    )
    expected_paths = [
        ("CALL>SMS>MAIL", 1, 90, 3.0),
        ("SMS>MAIL", 1, 0, 2.0),
        (None, 1, 7, 0.0),
    ]
    assert_same_rows(measurement.channel_paths(spark, data_dir), expected_paths)


@pytest.mark.parametrize("group_rows", [DEFAULT_MAX_GROUP_ROWS, 3])
def test_duplicate_contacts_and_format_variants_each_count_as_a_touch(
    spark, tables, group_rows
):
    contact_variants = [
        make_received_row(1, "7", "SMS", day(0)),
        make_received_row(1, "7", "SMS", day(0)),
        make_received_row(1, "07-8", "sms ", day(0)),
    ]
    unmatched_contacts = [
        make_received_row(3, "7", "SMS", None),
        make_received_row(3, None, "SMS", day(0)),
        make_received_row(3, "9", "SMS", day(0)),
    ]
    data_dir = tables(
        contacts=[
            *contact_variants,
            make_received_row(2, "007", "CALL", day(0)),
            make_received_row(None, "8", None, day(0)),
            *unmatched_contacts,
        ],
        loans=[
            *[make_loan_row(1, 7, day(0), 40)] * 2,
            make_loan_row(2, 7, None, 5),
            make_loan_row(3, 8, day(30) - INSTANT),
            make_loan_row(4, 9, day(30)),
        ],
    )
    expected_attribution = [
        (1, "SMS", 2, 2, 1.5, 60.0),
        (2, "CALL", 0, 0, 0.5, 20.0),
        (None, None, 1, 1, 1.0, 0.0),
    ]
    with settings(spark, {MAX_GROUP_ROWS_KEY: group_rows}):
        assert_same_rows(
            measurement.multi_touch_attribution(spark, data_dir), expected_attribution
        )


def test_blocked_contacts_do_not_reset_frequency_cap_cooldown(spark, tables):
    def make_sent_row(
        cmp_id: int, rut: str, sent_at: datetime | None, is_sent: bool | None = True
    ) -> tuple:
        return cmp_id, rut, "sms", sent_at, is_sent, None, None, True

    contacts = [
        make_sent_row(2, "7", day(0)),
        make_sent_row(1, "07", day(0)),
        make_sent_row(3, "7", day(7) - INSTANT),
        make_sent_row(4, "7", day(7)),
    ]
    contacts += [
        make_sent_row(4, "8", day(1)),
        make_sent_row(5, "7", day(20), None),
        make_sent_row(5, "junk", day(20)),
        make_sent_row(5, "9", None),
    ]
    assert_same_rows(
        engagement.frequency_cap(spark, tables(contacts=contacts)),
        [
            (1, "SMS", 1, 0, 0),
            (2, "SMS", 0, 1, 1),
            (3, "SMS", 0, 1, 1),
            (4, "SMS", 2, 0, 0),
        ],
    )


def test_lift_counts_each_eligible_member_once_within_30_days_of_campaign_start(
    spark, tables
):
    loan_times_by_rut = {
        1: [day(0), day(1)],
        2: [day(30)],
        3: [day(30) - INSTANT],
        4: [day(0) - INSTANT],
        9: [day(1)],
    }
    data_dir = tables(
        members=[
            *[(202401, rut, "A") for rut in range(1, 7)],
            (202401, 9, "NO FILTERS"),
        ],
        cascade_filters=[(1, "none", "A", None, 1)],
        campaigns=[
            (1, "", "", 20240110),
            (2, "", "", 20240110),
            (3, "", "", 20240210),
            (4, "", "", 20240132),
        ],
        contacts=[(1, "1", "SMS"), (1, "01", "MAIL"), (1, "2", "SMS"), (1, "9", "SMS")],
        loans=[
            make_loan_row(10 * rut + i, rut, placed_at)
            for rut, loan_times in loan_times_by_rut.items()
            for i, placed_at in enumerate(loan_times)
        ],
    )
    assert_same_rows(
        measurement.campaign_lift(spark, data_dir),
        [(1, 2, 1, 4, 1, 2.0), (2, 0, 0, 6, 2, None)],
    )
