"""DuckDB SQL reference queries for the loading jobs."""

from loanreach.functions.conversion import Text
from loanreach.plans.shared_sql import normalized_code, query
from loanreach.sources.declared import CONTACTS, DECLARED_TABLES, DeclaredTable


def key_text(table: DeclaredTable) -> str:
    parts = [
        normalized_code(field.name) if isinstance(field.type, Text) else field.name
        for field in table.key_fields
    ]
    return f"concat_ws('|', {', '.join(parts)})"


def _line_outcomes_sql(table: DeclaredTable) -> str:
    key = key_text(table) if table.key else "line_id"
    return f"""
        SELECT line_id, coalesce(problem,
            CASE WHEN row_number() OVER (PARTITION BY problem, {key} ORDER BY line_id) > 1
                THEN 'duplicate_key' ELSE 'loaded' END) AS outcome
        FROM parsed_{table.name}"""


DATABASE_RESTORE_SQL = query(f"""
SELECT table_name, count(outcome) AS n_lines,
    count(*) FILTER (outcome = 'unknown_table') AS unknown_table,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'missing_required') AS missing_required,
    count(*) FILTER (outcome = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM (
    SELECT table_name, coalesce(outcome, 'unknown_table') AS outcome
    FROM export_lines
    LEFT JOIN ({" UNION ALL ".join(map(_line_outcomes_sql, DECLARED_TABLES.values()))}) USING (line_id)
    UNION ALL SELECT unnest({list(DECLARED_TABLES)}), NULL)
GROUP BY table_name
""")

TABLE_APPEND_SQL = query(f"""
WITH RECURSIVE batch AS MATERIALIZED (
    SELECT batch_id, count(*) AS n_lines, count(problem) AS invalid_lines, list(key) AS keys,
        count(DISTINCT key) < count(*) OR bool_or(key IN (SELECT {key_text(CONTACTS)} FROM contacts)) AS clashes,
        row_number() OVER (ORDER BY batch_id) AS turn
    FROM (SELECT *, {key_text(CONTACTS)} AS key FROM parsed_contacts) GROUP BY batch_id),
handled(turn, status, taken) AS (
    SELECT 0::BIGINT, '', []::VARCHAR[]
    UNION ALL
    SELECT b.turn,
        CASE WHEN invalid_lines > 0 THEN 'invalid'
            WHEN clashes OR list_has_any(taken, keys) THEN 'duplicate' ELSE 'accepted' END AS verdict,
        CASE WHEN verdict = 'accepted' THEN taken || keys ELSE taken END
    FROM handled h JOIN batch b ON b.turn = h.turn + 1)
SELECT batch_id, n_lines, invalid_lines, status, (SELECT count(*) FROM contacts) + len(taken) AS rows_after
FROM batch JOIN handled USING (turn)
""")

IDENTITY_ASSIGN_SQL = query("""
SELECT line_id,
    (SELECT coalesce(max(cmp_id), 0) FROM campaigns) + row_number() OVER (ORDER BY line_id) AS cmp_id,
    cmp_nombre, cmp_fecha_inicio
FROM valid_campaigns
""")

PERIOD_REPLACE_SQL = query("""
SELECT periodo, afiliado_rut, segmento, preaprobado FROM members WHERE periodo NOT IN (202310, 202403)
UNION ALL
SELECT periodo, afiliado_rut, segmento, preaprobado FROM valid_members WHERE periodo = 202403
""")
