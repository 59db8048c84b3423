"""DuckDB reference queries for the targeting jobs."""

from loanreach.plans.shared_sql import normalized_code, query

_AS_STORED = "SELECT periodo, afiliado_rut, segmento, preaprobado FROM member_row m"

EXCLUDE_ON_LEAVE_SQL = query(
    f"{_AS_STORED} ANTI JOIN leave_entry USING (rut) WHERE periodo = 202401"
)

EXCLUDE_DECEASED_SQL = query(f"""
{_AS_STORED}
WHERE NOT EXISTS (FROM death_notice d WHERE d.rut = m.rut AND fecha_defuncion <= last_day(month_start))
""")

EXCLUDE_EMPLOYER_SQL = query(f"""
{_AS_STORED} WHERE periodo = 202401 AND NOT EXISTS (
    FROM member_row job JOIN employer_entry USING (employer_rut)
    WHERE job.rut = m.rut AND job.periodo = 202401 AND status IN ('DESAFILIADA', 'EN TRAMITE'))
""")

EXCLUDE_BLACKLIST_SQL = query(f"""
WITH applying AS (
    FROM blacklist_entry WHERE camp_id IS NULL OR camp_id = (
        SELECT camp_id FROM blacklist WHERE camp_id IS NOT NULL
        GROUP BY camp_id ORDER BY count(*) DESC, camp_id LIMIT 1)),
blocked AS (
    SELECT rut FROM applying
    UNION SELECT rut FROM member_row SEMI JOIN applying USING (address) WHERE periodo = 202401)
{_AS_STORED} ANTI JOIN blocked USING (rut) WHERE periodo = 202401
""")

CASCADE_APPLY_SQL = query(
    "SELECT periodo, rut, segment, step, filter_name, eligible FROM labelled_member"
)

ELIGIBILITY_SUMMARY_SQL = query("""
SELECT periodo, segment, count(*) AS n_members, count(*) FILTER (eligible) AS n_eligible
FROM labelled_member GROUP BY ALL
""")


def _waterfall_sql(periods_sql: str) -> str:
    return query(f"""
    WITH month(periodo) AS ({periods_sql}),
    shown_segment AS (
        SELECT periodo, segment FROM labelled_member SEMI JOIN month USING (periodo)
        UNION SELECT unnest((SELECT list(periodo) FROM month)), segment FROM filter_step),
    shown AS (
        SELECT periodo, segment, 0 AS step, 'invalid_rut' AS filter_name FROM shown_segment
        UNION ALL SELECT periodo, segment, coalesce(step, 1), coalesce(filter_name, 'no_cascade')
        FROM shown_segment LEFT JOIN filter_step USING (segment))
    SELECT s.*, count(*) FILTER (m.eligible OR m.step >= s.step) AS entering,
        count(*) FILTER (m.step = s.step) AS removed, entering - removed AS remaining
    FROM shown s
    LEFT JOIN labelled_member m ON m.periodo = s.periodo AND m.segment IS NOT DISTINCT FROM s.segment
    GROUP BY s.periodo, s.segment, s.step, s.filter_name
    """)


TARGETING_RUN_SQL = _waterfall_sql("SELECT 202401")

CASCADE_WATERFALL_SQL = _waterfall_sql("SELECT DISTINCT periodo FROM labelled_member")

FILTER_IMPACT_SQL = query("""
WITH hit AS (
    SELECT id_filtro, step = min(step) OVER person AS is_first, count(*) OVER person = 1 AS is_only
    FROM filter_hit WHERE periodo = 202401 WINDOW person AS (PARTITION BY rut))
SELECT id_filtro, segment, step, count(is_first) AS held, count(*) FILTER (is_first) AS removed,
    count(*) FILTER (is_only) AS regained
FROM filter_step LEFT JOIN hit USING (id_filtro) GROUP BY ALL
""")

ELIGIBILITY_CHANGES_SQL = query("""
WITH comparison AS (
    SELECT periodo, 'gained' AS direction, periodo AS eligible_in, previous AS other FROM month_pair
    UNION ALL SELECT periodo, 'lost', previous, periodo FROM month_pair)
SELECT c.periodo, e.rut, direction, coalesce(o.filter_name, 'not_member') AS reason
FROM comparison c JOIN labelled_member e ON e.periodo = c.eligible_in AND e.eligible
LEFT JOIN labelled_member o ON o.periodo = c.other AND o.rut = e.rut
WHERE o.eligible IS NOT TRUE
""")

CAMPAIGN_ACTIVE_SQL = query("""
SELECT cmp_id, cmp_nombre, start_date, end_date FROM campaign_row
WHERE (cmp_fecha_inicio IS NULL OR start_date <= DATE '2024-01-15')
    AND (cmp_fecha_termino IS NULL OR end_date >= DATE '2024-01-15')
""")

CAMPAIGN_CHANNELS_SQL = query(f"""
SELECT cmp_id, channel,
    (SELECT min(can_id) FROM valid_channels WHERE {normalized_code("can_nombre")} = channel) AS can_id, roster_id
FROM campaign_slot WHERE enabled
""")

ROSTER_BUILD_SQL = query("""
SELECT cmp_id AS gst_cmp_id, rut::VARCHAR AS gst_nom_rut, channel AS gst_canal, segment
FROM campaign_slot JOIN labelled_member ON periodo = year(start_date) * 100 + month(start_date)
WHERE start_date = DATE '2024-01-15' AND enabled AND eligible
""")

CALL_LIST_BUILD_SQL = query("""
SELECT rut, oficina, preaprobado,
    row_number() OVER (PARTITION BY oficina ORDER BY preaprobado DESC NULLS LAST, rut) AS call_order,
    (call_order + 49) // 50 AS list_number
FROM labelled_member m
WHERE periodo = 202402 AND eligible AND NOT EXISTS (
    FROM contact_row c WHERE c.rut = m.rut AND channel = 'CALL' AND strftime(gst_fecha, '%Y%m') = '202401')
""")
