"""DuckDB SQL reference queries for the data-quality reports."""

from collections.abc import Callable

from loanreach.functions.conversion import BIT, Date, DateTime, Number, Text
from loanreach.plans.loading_sql import key_text
from loanreach.plans.shared_sql import (
    cast_to_declared,
    stripped_rut,
    parse_as_declared,
    int_date,
    period_start,
    query,
    readable,
    text_rut_body,
)
from loanreach.sources.declared import (
    CHANNELS,
    CONTACTS,
    DECLARED_TABLES,
    EMPLOYERS_LEAVING,
    PLACEMENTS,
    DeclaredTable,
    Field,
)
from loanreach.sources.inputs import INPUT_SCHEMAS


def _per_field_sql(
    predicate: Callable[[Field], bool],
    build_select: Callable[[DeclaredTable, Field], str],
) -> str:
    """Build a UNION ALL of one query per exported field matching ``predicate``.

    Each query reads a ``cell`` CTE whose ``text`` column holds the field's raw value in every well-formed line.
    """
    return " UNION ALL ".join(
        f"""(WITH cell AS (
                SELECT line_id, '{field.name}' AS column_name, nullif(fields[{position + 1}], '') AS text
                FROM split_line WHERE table_name = '{table.name}' AND len(fields) = {len(table.fields)})
            {build_select(table, field)})"""
        for table in DECLARED_TABLES.values()
        for position, field in table.delivered.items()
        if predicate(field)
    )


def _conformance_sql(
    field_types: tuple[type, ...], value_type: str, range_violation: str
) -> str:
    return _per_field_sql(
        lambda field: isinstance(field.type, field_types),
        lambda _, field: f"""
            SELECT line_id, column_name, ({parse_as_declared(field.type, "text")})::{value_type} AS value,
                CASE WHEN NOT {readable(field.type, "text")} THEN 'malformed'
                    WHEN value IS NULL THEN '{range_violation}' END AS violation
            FROM cell WHERE text IS NOT NULL""",
    )


NUMERIC_CONFORM_SQL = query(_conformance_sql((Number,), "DECIMAL(21, 2)", "overflow"))

TEMPORAL_CONFORM_SQL = query(
    _conformance_sql((Date, DateTime), "TIMESTAMP", "out_of_range")
)

STRING_CONFORM_SQL = query(
    _per_field_sql(
        lambda field: isinstance(field.type, Text),
        lambda _, field: f"""
            SELECT line_id, column_name, {parse_as_declared(field.type, "text")} AS value, value IS NULL AS too_long
            FROM cell WHERE text IS NOT NULL""",
    )
)

FLAG_CONFORM_SQL = query(f"""
SELECT line_id, {parse_as_declared(BIT, "fields[5]")} AS gst_enviado, {parse_as_declared(BIT, "fields[7]")} AS gst_abierto,
    {parse_as_declared(BIT, "fields[8]")} AS gst_click, {parse_as_declared(BIT, "fields[9]")} AS gst_desuscrito,
    [name FOR name IN [
        CASE WHEN fields[5] <> '' AND gst_enviado IS NULL THEN 'gst_enviado' END,
        CASE WHEN fields[7] <> '' AND gst_abierto IS NULL THEN 'gst_abierto' END,
        CASE WHEN fields[8] <> '' AND gst_click IS NULL THEN 'gst_click' END,
        CASE WHEN fields[9] <> '' AND gst_desuscrito IS NULL THEN 'gst_desuscrito' END]
    IF name IS NOT NULL] AS violations
FROM split_line WHERE table_name = 'contacts' AND len(fields) = 9
""")

NOT_NULL_CHECK_SQL = query(
    _per_field_sql(
        lambda field: field.required,
        lambda table, field: f"""
            SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS n_lines,
                count(*) - count(text) AS n_null, min(line_id) FILTER (text IS NULL) AS first_line_id
            FROM cell""",
    )
)

DECLARATION_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, {field.required} AS required,
        count(*) AS n_rows, count(*) - count({field.name}) AS n_null,
        count({field.name}) FILTER (({cast_to_declared(field.type, field.name)}) IS NULL) AS n_unfit
    FROM {name}"""
    for name, table in DECLARED_TABLES.items()
    if name in INPUT_SCHEMAS
    for field in table.fields
)

_STORED_KEYS = " UNION ".join(
    f"SELECT '{table.name}' AS table_name, {key_text(table)} AS key_text, true AS found FROM {table.name}"
    for table in (CONTACTS, EMPLOYERS_LEAVING)
)
_EXPORTED_KEYS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {key_text(table)} AS key_text, line_id FROM valid_{table.name}"
    for table in (CONTACTS, PLACEMENTS, EMPLOYERS_LEAVING, CHANNELS)
)

PRIMARY_KEY_CHECK_SQL = query(f"""
SELECT table_name, min(line_id) AS first_line_id, key_text, count(*) AS n_lines,
    count(found) > 0 AS already_stored
FROM ({_EXPORTED_KEYS}) LEFT JOIN ({_STORED_KEYS}) USING (table_name, key_text)
GROUP BY table_name, key_text HAVING n_lines > 1 OR already_stored
""")

ORPHAN_CHECK_SQL = query(f"""
SELECT link, orphan_key, count(*) AS n_rows FROM (
    SELECT 'contact_campaign' AS link, gst_cmp_id::VARCHAR AS orphan_key
    FROM contacts ANTI JOIN campaigns ON cmp_id = gst_cmp_id
    UNION ALL SELECT 'blacklist_campaign', camp_id::VARCHAR FROM blacklist ANTI JOIN campaigns ON cmp_id = camp_id
    UNION ALL SELECT 'activity_roster', ges_nomina::VARCHAR
    FROM activity ANTI JOIN campaign_slot ON roster_id = ges_nomina
    UNION ALL SELECT 'contact_member', rut::VARCHAR FROM contact_row ANTI JOIN member_row USING (rut)
    UNION ALL SELECT 'loan_member', rut::VARCHAR FROM loan_row ANTI JOIN member_row USING (rut)
    UNION ALL SELECT 'placement_contact', {key_text(PLACEMENTS)} AS key FROM valid_placements
    WHERE key NOT IN (SELECT {key_text(CONTACTS)} FROM contacts))
WHERE orphan_key IS NOT NULL GROUP BY ALL
""")

_WRITTEN_DIGIT = f"CASE WHEN regexp_matches(raw_rut, '[-kK]') THEN upper({stripped_rut('raw_rut')}[-1]) END"

RUT_NORMALIZE_SQL = query(f"""
SELECT table_name, raw_rut, {text_rut_body("raw_rut")} AS rut,
    CASE WHEN rut IS NOT NULL THEN {_WRITTEN_DIGIT} END AS dv, count(*) AS n_rows
FROM (
    SELECT 'members' AS table_name, afiliado_rut::VARCHAR AS raw_rut FROM members
    UNION ALL SELECT 'members_on_leave', afiliado_rut::VARCHAR FROM members_on_leave
    UNION ALL SELECT 'members_deceased', afiliado_rut FROM members_deceased
    UNION ALL SELECT 'blacklist', afiliado_rut FROM blacklist
    UNION ALL SELECT 'contacts', gst_nom_rut FROM contacts
    UNION ALL SELECT 'activity', ges_afiliado_rut FROM activity)
WHERE raw_rut IS NOT NULL GROUP BY table_name, raw_rut
""")

RUT_VERIFY_SQL = query(f"""
WITH stated AS (
    SELECT table_name, {text_rut_body("raw_rut")} AS rut,
        coalesce(nullif(upper(trim(digit, ' ')), ''), {_WRITTEN_DIGIT}) AS dv
    FROM (
        SELECT 'members_deceased' AS table_name, afiliado_rut AS raw_rut, afiliado_dv AS digit
        FROM members_deceased
        UNION ALL SELECT 'employers_leaving', empresa_rut, empresa_dv FROM employers_leaving
        UNION ALL SELECT 'blacklist', afiliado_rut, NULL FROM blacklist
        UNION ALL SELECT 'activity', ges_afiliado_rut, NULL FROM activity)),
computed AS (
    SELECT *, 11 - list_sum([reverse(rut::VARCHAR)[place + 1]::INTEGER * (2 + place % 6)
        FOR place IN range(length(rut::VARCHAR))]) % 11 AS rest
    FROM stated WHERE rut IS NOT NULL)
SELECT table_name, rut, dv,
    CASE rest WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE rest::VARCHAR END AS expected_dv,
    dv = expected_dv AS dv_valid, count(*) AS n_rows
FROM computed GROUP BY table_name, rut, dv, rest
""")

INT_DATE_DECODE_SQL = query(f"""
SELECT column_name, raw_value,
    CASE WHEN column_name = 'periodo' THEN {period_start("raw_value")}
        ELSE {int_date("raw_value")} END AS first_day,
    CASE WHEN column_name = 'periodo' THEN last_day(first_day) ELSE first_day END AS last_day,
    count(*) AS n_rows
FROM (
    SELECT 'ges_fecha_accion' AS column_name, ges_fecha_accion::BIGINT AS raw_value FROM activity
    UNION ALL SELECT 'cmp_fecha_inicio', cmp_fecha_inicio FROM campaigns
    UNION ALL SELECT 'cmp_fecha_termino', cmp_fecha_termino FROM campaigns
    UNION ALL SELECT 'periodo', periodo FROM members)
WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
""")
