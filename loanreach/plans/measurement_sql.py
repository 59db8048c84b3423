"""DuckDB SQL reference queries for the measurement jobs."""

from loanreach.plans.shared_sql import (
    KEY_ORDER,
    normalized_code,
    sum_money,
    numeric_rut_body,
    period_of,
    period_start,
    query,
    ratio,
    text_rut_body,
)

_AMOUNTS = f"{sum_money('net_amount')} AS net_amount, {sum_money('gross_amount')} AS gross_amount"
_CONVERSION = "count(*) AS n_contacts, count(loan_id) AS converted, converted / n_contacts AS conversion_rate"
_CONTACT_WITH_PLACEMENT = """
    SELECT c.*, loan_id, net_amount, gross_amount
    FROM contact_row c LEFT JOIN placed_loan USING (gst_cmp_id, gst_nom_rut, gst_canal)"""

MEASUREMENT_RUN_SQL = query(f"""
WITH credited AS (
    FROM loan_row JOIN merged_contact ON gst_nom_rut = rut::VARCHAR
    WHERE gst_recibido <> 0 AND gst_fecha <= placed_at AND placed_at < gst_fecha + INTERVAL 30 DAY
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY gst_fecha DESC, gst_cmp_id, gst_canal) = 1),
placed AS (
    FROM credited QUALIFY row_number() OVER (
        PARTITION BY gst_cmp_id, gst_nom_rut, gst_canal ORDER BY placed_at, loan_id) = 1)
SELECT gst_cmp_id AS cmp_id, gst_canal AS channel, {_CONVERSION}, {_AMOUNTS}
FROM merged_contact LEFT JOIN placed USING (gst_cmp_id, gst_nom_rut, gst_canal) GROUP BY 1, 2
""")

PLACEMENT_ATTRIBUTE_SQL = query("""
SELECT loan_id, placed_at, net_amount, gst_cmp_id, gst_nom_rut, gst_canal, gst_fecha FROM credited_loan
""")

PLACEMENT_FIRST_SQL = query("""
SELECT gst_cmp_id AS eco_cmp_id, gst_nom_rut AS eco_nom_rut, gst_canal AS eco_canal,
    placed_at AS eco_fecha_colocacion, disbursed_at AS eco_fecha_desembolso,
    net_amount AS eco_monto_credito_neto, gross_amount AS eco_monto_credito_bruto, term_months AS eco_plazo,
    rate AS eco_tasa, executive_name AS eco_nombre_ejecutivo, executive_rut AS eco_rut_ejecutivo,
    office AS eco_oficina_colocacion
FROM placed_loan
""")

PLACEMENT_RESTATE_SQL = query("""
SELECT gst_cmp_id AS eco_cmp_id, gst_nom_rut AS eco_nom_rut, gst_canal AS eco_canal, loan_id, net_amount,
    old_loan_id, CASE WHEN old_loan_id IS NULL THEN 'inserted' WHEN old_loan_id = loan_id THEN 'unchanged'
        ELSE 'replaced' END AS outcome
FROM placed_loan LEFT JOIN (
    SELECT gst_cmp_id, gst_nom_rut, gst_canal, first(loan_id ORDER BY placed_at, loan_id) AS old_loan_id
    FROM credited_loan WHERE loaded_at < TIMESTAMP '2024-02-01' GROUP BY ALL
) USING (gst_cmp_id, gst_nom_rut, gst_canal)
""")

CAMPAIGN_EFFECTIVENESS_SQL = query(f"""
SELECT gst_cmp_id AS cmp_id, channel, {_CONVERSION}, {_AMOUNTS} FROM ({_CONTACT_WITH_PLACEMENT}) GROUP BY 1, 2
""")

SEGMENT_EFFECTIVENESS_SQL = query(f"""
SELECT segment, preapproved, channel, {_CONVERSION}, {sum_money("net_amount")} AS net_amount
FROM ({_CONTACT_WITH_PLACEMENT}) c
LEFT JOIN winning_row w ON w.rut = c.rut AND w.month_start = date_trunc('month', gst_fecha)
GROUP BY segment, preapproved, channel
""")

CONCEPT_ROLLUP_SQL = query(f"""
SELECT (grouping(concept) + grouping(sub_concept))::INTEGER AS level, concept, sub_concept,
    count(*) AS n_placements, {_AMOUNTS}
FROM placed_loan LEFT JOIN campaign_row ON cmp_id = gst_cmp_id GROUP BY ROLLUP (concept, sub_concept)
""")

PLACEMENT_SUMMARY_SQL = query(f"""
SELECT dimension, group_value, count(*) AS n_placements, {_AMOUNTS},
    {sum_money("gross_amount - net_amount")} AS charges, avg(term_months) AS mean_term,
    {ratio("sum(rate::DECIMAL(23, 2) * net_amount)", "sum(net_amount) FILTER (rate IS NOT NULL)")}
        AS weighted_rate,
    count(*) - count(disbursed_at) AS undisbursed,
    avg(disbursed_at::DATE - placed_at::DATE) AS mean_payout_days
FROM (
    SELECT *, 'office' AS dimension, {normalized_code("office")} AS group_value FROM placed_loan
    UNION ALL SELECT *, 'month', strftime(placed_at, '%Y%m') FROM placed_loan
    UNION ALL SELECT *, 'campaign', gst_cmp_id::VARCHAR FROM placed_loan)
GROUP BY dimension, group_value
""")

EXECUTIVE_RANKING_SQL = query(f"""
WITH executive AS (
    SELECT {normalized_code("office")} AS office, {text_rut_body("executive_rut")} AS executive_rut,
        count(*) AS n_placements, {sum_money("net_amount")} AS net_amount
    FROM placed_loan GROUP BY 1, 2)
SELECT office,
    (row_number() OVER (PARTITION BY office ORDER BY net_amount DESC, executive_rut))::INTEGER AS office_rank,
    executive_rut, n_placements, net_amount, {ratio("net_amount", "office_net")} AS office_share
FROM (SELECT *, sum(net_amount) OVER (PARTITION BY office) AS office_net FROM executive)
WHERE executive_rut IS NOT NULL QUALIFY office_rank <= 3
""")

CAMPAIGN_LIFT_SQL = query(f"""
WITH population AS (
    SELECT cmp_id, EXISTS (FROM contact_row c WHERE c.rut = m.rut AND gst_cmp_id = cmp_id) AS contacted,
        EXISTS (FROM loan_row l WHERE l.rut = m.rut
            AND start_date <= placed_at AND placed_at < start_date + INTERVAL 30 DAY) AS converted
    FROM campaign_row JOIN labelled_member m ON periodo = {period_of("start_date")} WHERE eligible)
SELECT cmp_id, count(*) FILTER (contacted) AS n_contacted,
    count(*) FILTER (contacted AND converted) AS contacted_converted,
    count(*) FILTER (NOT contacted) AS n_others,
    count(*) FILTER (NOT contacted AND converted) AS others_converted,
    {ratio(ratio("contacted_converted", "n_contacted"), ratio("others_converted", "n_others"))} AS lift
FROM population GROUP BY cmp_id
""")

ATTRIBUTION_WINDOW_SWEEP_SQL = query(f"""
WITH credited AS (
    FROM (SELECT *, unnest([1, 7, 14, 30, 60, 90]) AS window_days FROM loan_row) l
    LEFT JOIN received_row c
        ON c.rut = l.rut AND gst_fecha <= placed_at AND placed_at < gst_fecha + to_days(window_days)
    QUALIFY row_number() OVER (PARTITION BY window_days, loan_id ORDER BY gst_fecha DESC, {KEY_ORDER}) = 1)
SELECT window_days, channel, count(*) AS n_loans,
    count(DISTINCT (gst_cmp_id, gst_nom_rut, gst_canal)) FILTER (channel IS NOT NULL) AS n_contacts,
    {sum_money("net_amount")} AS net_amount
FROM credited GROUP BY window_days, channel
""")

MULTI_TOUCH_ATTRIBUTION_SQL = query(f"""
SELECT gst_cmp_id AS cmp_id, channel, count(*) FILTER (from_first = 1) AS first_loans,
    count(*) FILTER (from_last = 1) AS last_loans, fsum(1 / n) AS shared_loans,
    fsum(coalesce(net_amount, 0)::DOUBLE / n) AS shared_amount
FROM (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS n,
        row_number() OVER (PARTITION BY loan_id ORDER BY gst_fecha, {KEY_ORDER}) AS from_first,
        row_number() OVER (PARTITION BY loan_id ORDER BY gst_fecha DESC, {KEY_ORDER}) AS from_last
    FROM loan_touch)
GROUP BY ALL
""")

CHANNEL_PATHS_SQL = query(f"""
WITH ordered AS (
    SELECT loan_id, channel, row_number() OVER journey AS turn,
        lag(channel) OVER journey IS DISTINCT FROM channel AS changes
    FROM loan_touch WINDOW journey AS (PARTITION BY loan_id ORDER BY gst_fecha, {KEY_ORDER}))
SELECT path, count(*) AS n_loans, {sum_money("net_amount")} AS net_amount, avg(coalesce(n, 0)) AS mean_touches
FROM loans LEFT JOIN (
    SELECT loan_id, string_agg(channel, '>' ORDER BY turn) FILTER (changes) AS path, count(*) AS n
    FROM ordered GROUP BY loan_id) USING (loan_id)
GROUP BY path
""")


def _wilson_limit_sql(arm: str, sign: str) -> str:
    p, n = f"{arm}_rate", f"nullif(n_{arm}, 0)"
    return f"(2 * {n} * {p} + 3.8416 {sign} 1.96 * sqrt(3.8416 + 4 * {n} * {p} * (1 - {p}))) / (2 * ({n} + 3.8416))"


HOLDOUT_READOUT_SQL = query(f"""
WITH drawn AS (
    SELECT periodo, {period_start("periodo")} AS month_start, {numeric_rut_body("rut")} AS person,
        min({normalized_code("segment")}) AS lowest_segment, list(DISTINCT {normalized_code("arm")}) AS arms
    FROM holdouts WHERE {normalized_code("arm")} IN ('CONTROL', 'TREATED') GROUP BY ALL),
followed AS (
    SELECT periodo, lowest_segment AS segment, arms[1] = 'TREATED' AS treated, EXISTS (
        FROM loan_row WHERE rut = person AND placed_at >= month_start AND placed_at < month_start + INTERVAL 2 MONTH
    ) AS borrowed
    FROM drawn WHERE len(arms) = 1 AND person IS NOT NULL AND month_start IS NOT NULL),
counted AS (
    SELECT periodo, segment,
        count(*) FILTER (NOT treated) AS n_control, count(*) FILTER (NOT treated AND borrowed) AS control_converted,
        count(*) FILTER (treated) AS n_treated, count(*) FILTER (treated AND borrowed) AS treated_converted
    FROM followed GROUP BY ALL)
SELECT *, {ratio("control_converted", "n_control")} AS control_rate,
    {ratio("treated_converted", "n_treated")} AS treated_rate, treated_rate - control_rate AS difference,
    difference - sqrt((treated_rate - {_wilson_limit_sql("treated", "-")}) ** 2
        + ({_wilson_limit_sql("control", "+")} - control_rate) ** 2) AS ci_low,
    difference + sqrt(({_wilson_limit_sql("treated", "+")} - treated_rate) ** 2
        + (control_rate - {_wilson_limit_sql("control", "-")}) ** 2) AS ci_high
FROM counted
""")
