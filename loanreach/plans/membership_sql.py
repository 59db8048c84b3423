"""DuckDB SQL reference queries for the membership jobs."""

from loanreach.plans.shared_sql import query, ratio

MEMBER_UNIFY_SQL = query("""
SELECT periodo, rut, segment, preaprobado, oficina, n_rows FROM winning_row
UNION ALL SELECT periodo, rut, segment, preaprobado, oficina, 1 FROM member_row WHERE rut IS NULL
""")

MEMBER_SELECT_SQL = query("""
SELECT periodo, afiliado_rut, segmento, preaprobado FROM member_row
WHERE periodo = 202401 AND segment IN ('PRIVADOS', 'PENSIONADOS', 'CESANTÍA') AND preapproved
""")

SEGMENT_SUMMARY_SQL = query(f"""
SELECT periodo, segment, count(*) AS n_rows, count(DISTINCT rut) AS n_people,
    count(DISTINCT rut) FILTER (preapproved) AS n_preapproved,
    {ratio("n_preapproved", "n_people")} AS preapproved_share
FROM member_row GROUP BY periodo, segment
""")

SEGMENT_MIGRATION_SQL = query("""
SELECT periodo,
    CASE WHEN earlier.rut IS NULL THEN 'joined' WHEN later.rut IS NULL THEN 'left'
        WHEN earlier.segment IS NOT DISTINCT FROM later.segment THEN 'stayed' ELSE 'moved' END AS movement,
    earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS n_people
FROM (SELECT p.periodo, rut, segment FROM winning_row w JOIN month_pair p ON w.periodo = p.previous) earlier
FULL JOIN (SELECT periodo, rut, segment FROM winning_row JOIN month_pair USING (periodo)) later
    USING (periodo, rut)
GROUP BY ALL
""")

MEMBER_HISTORY_SQL = query("""
WITH marked AS (
    SELECT *, (lag(month_start) OVER person + INTERVAL 1 MONTH)::DATE IS DISTINCT FROM month_start
        OR lag(segment) OVER person IS DISTINCT FROM segment
        OR lag(preapproved) OVER person IS DISTINCT FROM preapproved AS starts
    FROM winning_row WHERE month_start IS NOT NULL WINDOW person AS (PARTITION BY rut ORDER BY periodo))
SELECT rut, min(periodo) AS valid_from, max(periodo) AS valid_to, segment, preapproved,
    count(*)::INTEGER AS n_periods,
    valid_to = (SELECT max(periodo) FROM member_row WHERE month_start IS NOT NULL) AS is_current
FROM (SELECT *, count_if(starts) OVER (PARTITION BY rut ORDER BY periodo) AS run FROM marked)
GROUP BY rut, run, segment, preapproved
""")

_LINKS = """
uses AS (SELECT DISTINCT rut, address FROM member_row WHERE rut IS NOT NULL),
link AS MATERIALIZED (SELECT DISTINCT a.rut, b.rut AS other FROM uses a JOIN uses b USING (address))"""

SHARED_EMAIL_CLUSTERS_SQL = query(f"""
WITH RECURSIVE {_LINKS},
reach(rut, origin) AS (
    SELECT rut, rut FROM uses u WHERE NOT EXISTS (FROM link l WHERE l.rut = u.rut AND other < u.rut)
    UNION SELECT other, origin FROM reach JOIN link USING (rut)),
placed AS (SELECT rut, min(origin) AS cluster_id FROM reach GROUP BY rut)
SELECT rut, cluster_id, cluster_size, n_addresses FROM placed JOIN (
    SELECT cluster_id, count(DISTINCT rut) AS cluster_size, count(DISTINCT address) AS n_addresses
    FROM placed JOIN uses USING (rut) GROUP BY cluster_id) USING (cluster_id)
""")

BLACKLIST_SPREAD_SQL = query(f"""
WITH RECURSIVE {_LINKS},
reach(rut, hops, nearest_listed) USING KEY (rut) AS (
    SELECT DISTINCT rut, 0, rut FROM uses
    WHERE rut IN (SELECT rut FROM blacklist_entry) OR address IN (SELECT address FROM blacklist_entry)
    UNION ALL
    SELECT other, hops + 1, min(nearest_listed) FROM reach JOIN link USING (rut)
    WHERE other NOT IN (SELECT rut FROM recurring.reach) GROUP BY ALL)
FROM reach
""")
