"""DuckDB reference queries for each streaming job's expected output after all input has been processed."""

from loanreach.plans.shared_sql import sum_money, query, ratio
from loanreach.sources.declared import DECLARED_TABLES

_VALID_LINES = " UNION ALL ".join(
    f"SELECT line_id, true AS staged FROM valid_{name}" for name in DECLARED_TABLES
)

STREAM_EXPORT_INGEST_SQL = query(f"""
SELECT batch_id, table_name, count(staged) AS n_staged, count(*) - count(staged) AS n_quarantined
FROM export_lines LEFT JOIN ({_VALID_LINES}) USING (line_id) GROUP BY batch_id, table_name
""")

STREAM_ACTIVITY_DEDUPE_SQL = query("""
SELECT DISTINCT * FROM feed_row WHERE rut IS NOT NULL AND action_date IS NOT NULL
""")

STREAM_CONTACT_STATE_SQL = query("""
SELECT cmp_id, rut, channel,
    CASE WHEN bool_or(unsubscribed) THEN 'unsubscribed' WHEN bool_or(bounced) THEN 'bounced'
        WHEN bool_or(clicked) THEN 'clicked' WHEN bool_or(opened) THEN 'opened'
        WHEN bool_or(sent) THEN 'sent' ELSE 'none' END AS stage,
    min(send_date) AS first_sent, max(action_date) AS last_action, count(*) AS n_rows
FROM feed_row JOIN campaign_slot ON roster_id = ges_nomina WHERE rut IS NOT NULL GROUP BY cmp_id, rut, channel
""")

STREAM_ROSTER_HEALTH_SQL = query(f"""
SELECT *, {ratio("bounced", "sent")} AS bounce_rate, sent >= 20 AND 5 * bounced > sent AS alarm FROM (
    SELECT ges_nomina, window_start, count(*) FILTER (sent) AS sent, count(*) FILTER (bounced) AS bounced,
        count(*) FILTER (unsubscribed) AS unsubscribed
    FROM (SELECT *, action_date - unnest(range(7))::INTEGER AS window_start FROM feed_row)
    WHERE action_date IS NOT NULL GROUP BY ges_nomina, window_start)
""")

STREAM_UNSUBSCRIBES_SQL = query("""
SELECT rut, min(action_date) AS unsubscribed_on, count(DISTINCT ges_nomina) AS n_rosters
FROM feed_row ANTI JOIN blacklist_entry USING (rut) WHERE unsubscribed AND rut IS NOT NULL GROUP BY rut
""")

STREAM_ENGAGEMENT_SESSIONS_SQL = query("""
WITH action AS (
    SELECT *, coalesce(action_date - lag(action_date) OVER (PARTITION BY rut ORDER BY action_date) > 3, true)
        AS starts
    FROM feed_row WHERE (opened OR clicked) AND rut IS NOT NULL AND action_date IS NOT NULL)
SELECT rut, min(action_date) AS first_day, max(action_date) AS last_day, count(*) AS n_rows,
    count(*) FILTER (clicked) AS n_clicks
FROM (SELECT *, count_if(starts) OVER (PARTITION BY rut ORDER BY action_date) AS burst FROM action)
GROUP BY rut, burst
""")

STREAM_LOAN_ATTRIBUTION_SQL = query(f"""
SELECT placed_at::DATE AS placed_on, gst_cmp_id AS cmp_id, channel, count(*) AS n_loans,
    {sum_money("net_amount")} AS net_amount, count(*) FILTER (loaded_at > placed_at + INTERVAL 7 DAY) AS n_late
FROM loans LEFT JOIN (SELECT loan_id, gst_cmp_id, channel FROM credited_loan) USING (loan_id)
WHERE placed_at IS NOT NULL GROUP BY 1, 2, 3
""")

STREAM_CLICK_TO_LOAN_SQL = query("""
SELECT DISTINCT loan_id, ges_nomina, action_date AS click_date, rut,
    (placed_at::DATE - action_date)::INTEGER AS days_to_loan
FROM loan_row JOIN feed_row USING (rut) WHERE clicked AND days_to_loan BETWEEN 0 AND 7
""")
