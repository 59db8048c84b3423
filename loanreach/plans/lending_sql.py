"""DuckDB SQL reference queries for the lending reports."""

from loanreach.plans.shared_sql import (
    KEY_ORDER,
    normalized_code,
    sum_money,
    query,
    ratio,
    text_rut_body,
)

MEMBER_PROFILE_SQL = query(f"""
SELECT rut, segment, preaprobado,
    (SELECT count(DISTINCT month_start) FROM member_row m WHERE m.rut = w.rut) AS n_periods,
    (SELECT count(*) FROM contact_row c WHERE c.rut = w.rut) AS n_contacts,
    (SELECT count(*) FROM contact_row c WHERE c.rut = w.rut AND opened) AS n_opened,
    (SELECT count(*) FROM contact_row c WHERE c.rut = w.rut AND clicked) AS n_clicked,
    (SELECT max(gst_fecha) FROM contact_row c WHERE c.rut = w.rut) AS last_contact_at,
    (SELECT channel FROM contact_row c WHERE c.rut = w.rut AND gst_fecha IS NOT NULL
        ORDER BY gst_fecha DESC, {KEY_ORDER} LIMIT 1) AS last_channel,
    (SELECT count(*) FROM loan_row l WHERE l.rut = w.rut) AS n_loans,
    (SELECT {sum_money("net_amount")} FROM loan_row l WHERE l.rut = w.rut) AS net_amount,
    (SELECT max(placed_at) FROM loan_row l WHERE l.rut = w.rut) AS last_loan_at,
    EXISTS (FROM source_member s WHERE s.rut = w.rut AND s.periodo = 202403 AND source = 'BLACKLIST')
        AS blacklisted
FROM winning_row w WHERE periodo = 202403
""")

EMPLOYER_EXPOSURE_SQL = query(f"""
WITH job AS (
    SELECT *, count(*) OVER (PARTITION BY rut) = 1 AS is_sole FROM (
        SELECT DISTINCT rut, employer_rut FROM member_row
        WHERE periodo = 202403 AND rut IS NOT NULL AND employer_rut IS NOT NULL))
SELECT employer_rut, has_left, count(DISTINCT rut) AS n_people, count(DISTINCT rut) FILTER (is_sole) AS n_sole,
    count(loan_id) AS n_loans, {sum_money("net_amount")} AS net_amount
FROM (SELECT employer_rut, bool_or(status = 'DESAFILIADA') AS has_left FROM employer_entry GROUP BY ALL)
LEFT JOIN job USING (employer_rut) LEFT JOIN loan_row USING (rut)
WHERE employer_rut IS NOT NULL GROUP BY employer_rut, has_left
""")

PREAPPROVAL_DECILES_SQL = query(f"""
WITH ranked AS (
    SELECT preaprobado,
        (10 * (row_number() OVER (ORDER BY preaprobado DESC, rut) - 1) // count(*) OVER () + 1)::INTEGER
            AS decile,
        EXISTS (FROM loan_row l WHERE l.rut = w.rut AND strftime(placed_at, '%Y%m') = '202402') AS borrowed
    FROM winning_row w WHERE periodo = 202401 AND preapproved)
SELECT *, {ratio("sum(borrowers) OVER (ORDER BY decile)", "sum(borrowers) OVER ()")} AS cumulative_share
FROM (
    SELECT decile, count(*) AS n_people, min(preaprobado) AS min_preaprobado,
        max(preaprobado) AS max_preaprobado, count(*) FILTER (borrowed) AS borrowers,
        borrowers / n_people AS take_up
    FROM ranked GROUP BY decile)
""")

DISBURSEMENT_BACKLOG_SQL = query(f"""
SELECT d.office, report_date, count(loan_id) AS n_waiting, {sum_money("net_amount")} AS net_waiting
FROM (
    SELECT office,
        unnest(generate_series(DATE '2023-10-01', DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT {normalized_code("office")} AS office FROM loans)) d
LEFT JOIN loans l ON {normalized_code("l.office")} IS NOT DISTINCT FROM d.office AND placed_at::DATE <= report_date
    AND coalesce(disbursed_at::DATE, DATE 'infinity') > report_date
GROUP BY d.office, report_date
""")

EXECUTIVE_DIRECTORY_SQL = query(f"""
WITH signed AS (
    SELECT loan_id, placed_at, {normalized_code("office")} AS office, {text_rut_body("executive_rut")} AS executive_rut,
        nullif(upper(regexp_replace(trim(executive_name, ' '), ' +', ' ', 'g')), '') AS name
    FROM loans),
executive AS (
    SELECT executive_rut, first(name ORDER BY uses DESC, name) AS full_name, count(DISTINCT name) AS n_names,
        first(office ORDER BY placed_at DESC, loan_id DESC)
            FILTER (office IS NOT NULL AND placed_at IS NOT NULL) AS office,
        count(*) AS n_loans
    FROM (SELECT *, count(name) OVER (PARTITION BY executive_rut, name) AS uses FROM signed)
    WHERE executive_rut IS NOT NULL GROUP BY executive_rut)
SELECT *, EXISTS (FROM executive o WHERE o.full_name = e.full_name AND o.executive_rut <> e.executive_rut)
    AS has_namesake
FROM executive e
""")
