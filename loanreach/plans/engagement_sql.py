"""DuckDB SQL reference queries for the engagement jobs."""

from loanreach.plans.loading_sql import key_text
from loanreach.plans.shared_sql import KEY_ORDER, query, ratio
from loanreach.sources.declared import CONTACTS, PLACEMENTS

ACTIVITY_CONSOLIDATE_SQL = query("FROM feed_contact")

CONTACT_UPSERT_SQL = query("FROM merged_contact")

BLACKLIST_REFRESH_SQL = query("""
SELECT *, false AS added FROM blacklist
UNION ALL
SELECT rut::VARCHAR, cmp_id, roster_id, NULL, true FROM (
    SELECT rut, cmp_id, roster_id FROM feed_row JOIN campaign_slot ON roster_id = ges_nomina
    WHERE unsubscribed AND rut IS NOT NULL
    EXCEPT SELECT rut, camp_id, nomina_id FROM blacklist_entry)
""")

KEY_LOOKUP_SQL = query(f"""
FROM (
    SELECT gst_cmp_id, gst_nom_rut, gst_canal, gst_fecha, gst_recibido,
        CASE WHEN {key_text(CONTACTS)} IN (SELECT {key_text(PLACEMENTS)} FROM valid_placements) THEN 'key'
            WHEN gst_cmp_id IN (SELECT cmp_id FROM campaigns WHERE cmp_fecha_inicio = 20240115) THEN 'prefix'
        END AS matched_by
    FROM contacts)
WHERE matched_by IS NOT NULL
""")

ACTIVITY_SUMMARY_SQL = query("""
SELECT ges_nomina, action_date, count(*) AS n_rows, count(*) FILTER (sent) AS sent,
    count(*) FILTER (bounced) AS bounced, count(*) FILTER (opened) AS opened,
    count(*) FILTER (clicked) AS clicked, count(*) FILTER (unsubscribed) AS unsubscribed,
    avg(action_date - send_date) AS mean_days
FROM feed_row GROUP BY ges_nomina, action_date
""")

RESPONSE_CURVE_SQL = query("""
WITH recipient AS (
    SELECT ges_nomina, rut, min(send_date) AS sent_on FROM feed_row
    WHERE rut IS NOT NULL AND send_date IS NOT NULL GROUP BY ALL),
first_open AS (
    SELECT ges_nomina, min(action_date - sent_on)::INTEGER AS days_after
    FROM recipient JOIN feed_row USING (ges_nomina, rut)
    WHERE opened AND action_date >= sent_on GROUP BY ges_nomina, rut)
SELECT ges_nomina, days_after, count(*) AS openers,
    (sum(count(*)) OVER (PARTITION BY ges_nomina ORDER BY days_after))::BIGINT AS cumulative_openers,
    cumulative_openers / recipients AS cumulative_share
FROM first_open
JOIN (SELECT ges_nomina, count(*) AS recipients FROM recipient GROUP BY ALL) USING (ges_nomina)
GROUP BY ges_nomina, days_after, recipients
""")

CONTACT_FUNNEL_SQL = query(f"""
SELECT *, {ratio("received", "sent")} AS receive_rate, {ratio("opened", "received")} AS open_rate,
    {ratio("clicked", "opened")} AS click_rate, {ratio("unsubscribed", "received")} AS unsubscribe_rate
FROM (
    SELECT gst_cmp_id AS cmp_id, channel, count(*) AS n_contacts, count(*) FILTER (sent) AS sent,
        count(*) FILTER (received) AS received, count(*) FILTER (opened) AS opened,
        count(*) FILTER (clicked) AS clicked, count(*) FILTER (unsubscribed) AS unsubscribed
    FROM contact_row GROUP BY gst_cmp_id, channel)
""")

ROSTER_RECONCILE_SQL = query("""
SELECT cmp_id, cmp_cant_nomina AS planned, count(DISTINCT rut) AS actual, actual - planned AS difference,
    CASE sign(difference) WHEN 0 THEN 'match' WHEN 1 THEN 'over' WHEN -1 THEN 'under'
        ELSE 'unplanned' END AS status
FROM campaigns LEFT JOIN contact_row ON gst_cmp_id = cmp_id GROUP BY cmp_id, cmp_cant_nomina
""")

AUDIENCE_OVERLAP_SQL = query("""
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY gst_cmp_id) AS size
    FROM (SELECT DISTINCT gst_cmp_id, rut FROM contact_row WHERE rut IS NOT NULL))
SELECT a.gst_cmp_id AS cmp_a, b.gst_cmp_id AS cmp_b, a.size AS size_a, b.size AS size_b,
    count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.rut = b.rut AND a.gst_cmp_id < b.gst_cmp_id GROUP BY 1, 2, 3, 4
""")

CONTACT_COMPLIANCE_AUDIT_SQL = query("""
FROM (
    SELECT gst_cmp_id, gst_nom_rut, gst_canal,
        EXISTS (FROM death_notice d WHERE d.rut = c.rut AND fecha_defuncion < day) AS after_death,
        EXISTS (FROM feed_row f WHERE f.rut = c.rut AND f.unsubscribed AND action_date < day)
            AS after_unsubscribe,
        EXISTS (FROM campaign_row WHERE cmp_id = gst_cmp_id AND (start_date > day OR end_date < day))
            AS outside_dates,
        EXISTS (FROM campaigns WHERE cmp_id = gst_cmp_id) AND NOT EXISTS (
            FROM campaign_slot s WHERE cmp_id = gst_cmp_id AND s.channel = c.channel AND enabled)
            AS channel_disabled
    FROM (SELECT *, gst_fecha::DATE AS day FROM contact_row WHERE sent AND gst_fecha IS NOT NULL) c)
WHERE after_death OR after_unsubscribe OR outside_dates OR channel_disabled
""")

BOUNCE_SUPPRESSION_SQL = query(f"""
WITH delivery AS (
    SELECT *, NOT bool_or(received) OVER (PARTITION BY rut, channel ORDER BY gst_fecha, {KEY_ORDER}
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS in_final_run
    FROM contact_row WHERE rut IS NOT NULL AND gst_fecha IS NOT NULL AND gst_recibido IS NOT NULL)
SELECT rut, channel, count(*) FILTER (in_final_run) AS n_bounces,
    min(gst_fecha) FILTER (in_final_run) AS first_bounce_at,
    max(gst_fecha) FILTER (in_final_run) AS last_bounce_at,
    max(gst_fecha) FILTER (NOT in_final_run) AS last_received_at
FROM delivery GROUP BY rut, channel HAVING n_bounces >= 3
""")

CONTACT_FATIGUE_SQL = query("""
SELECT channel, prior_contacts, count(*) AS n_contacts, count(*) FILTER (opened) AS opened,
    count(*) FILTER (unsubscribed) AS unsubscribed, avg(opened::INTEGER) AS open_rate,
    avg(unsubscribed::INTEGER) AS unsubscribe_rate
FROM (
    SELECT *, (
        SELECT count(*) FROM received_row e
        WHERE e.rut = c.rut AND e.gst_fecha < c.gst_fecha AND e.gst_fecha >= c.gst_fecha - INTERVAL 30 DAY
    ) AS prior_contacts
    FROM received_row c)
GROUP BY channel, prior_contacts
""")

FREQUENCY_CAP_SQL = query(f"""
WITH RECURSIVE message AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY rut ORDER BY gst_fecha, {KEY_ORDER}) AS turn
    FROM contact_row WHERE sent AND rut IS NOT NULL AND gst_fecha IS NOT NULL),
walk(rut, turn, allowed, last_allowed) AS (
    SELECT rut, turn, true, gst_fecha FROM message WHERE turn = 1
    UNION ALL
    SELECT m.rut, m.turn, gst_fecha >= last_allowed + INTERVAL 7 DAY AS rested,
        CASE WHEN rested THEN gst_fecha ELSE last_allowed END
    FROM walk w JOIN message m ON m.rut = w.rut AND m.turn = w.turn + 1)
SELECT gst_cmp_id AS cmp_id, channel, count(*) FILTER (allowed) AS n_allowed,
    count(*) FILTER (NOT allowed) AS n_blocked, count(*) FILTER (clicked AND NOT allowed) AS clicks_lost
FROM message JOIN walk USING (rut, turn) GROUP BY ALL
""")
