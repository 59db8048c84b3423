"""Shared DuckDB SQL expressions and CTEs used by the ``*_sql`` modules.

This SQL is a reference implementation that the tests compare job output against. It favors readability
over scalability and shares no logic with the Spark code.
"""

import re

from pyspark.sql.types import DecimalType

from loanreach.functions.conversion import Bit, Date, DateTime, FieldType, Number
from loanreach.sources.declared import DECLARED_TABLES, DeclaredTable

KEY_ORDER = "gst_cmp_id, channel, gst_nom_rut, gst_canal"


def normalized_code(text: str) -> str:
    return f"upper(rtrim({text}, ' '))"


def normalized_email(email: str) -> str:
    return f"nullif(lower(trim({email}, ' ')), '')"


def is_set(flag: str) -> str:
    return f"coalesce({flag}::INTEGER <> 0, false)"


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(25, 2)"


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def numeric_rut_body(number: str) -> str:
    return f"CASE WHEN {number} BETWEEN 1 AND 999999999 THEN ({number})::BIGINT END"


def stripped_rut(text: str) -> str:
    return f"trim(replace({text}, '.', ''), ' ')"


def text_rut_body(text: str) -> str:
    digits = f"regexp_extract({stripped_rut(text)}, '^([0-9]+)(-[0-9kK]|[kK])?$', 1)"
    return numeric_rut_body(f"try_cast({digits} AS BIGINT)")


def int_date(number: str) -> str:
    parsed = f"try_strptime(({number})::VARCHAR, '%Y%m%d')::DATE"
    return f"CASE WHEN {number} BETWEEN 10000101 AND 99991231 THEN {parsed} END"


def period_start(period: str) -> str:
    return int_date(f"{period}::BIGINT * 100 + 1")


def period_of(day: str) -> str:
    return f"(year({day}) * 100 + month({day}))::INTEGER"


def readable(field_type: FieldType, text: str) -> str:
    """Return a SQL predicate that checks for a well-formed number or a valid date or timestamp."""
    trimmed = f"trim({text}, ' ')"
    if isinstance(field_type, Number):
        pattern = (
            r"([0-9]+\.?[0-9]*|\.[0-9]+)"
            if isinstance(field_type.spark_type, DecimalType)
            else "[0-9]+"
        )
        return f"regexp_full_match({trimmed}, '[+-]?{pattern}')"
    time_pattern = (
        r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?"
        if isinstance(field_type, DateTime)
        else ""
    )
    return rf"""coalesce(regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d{time_pattern}')
        AND try_cast({trimmed}[:10] AS DATE) >= DATE '0001-01-01', false)"""


def parse_as_declared(dtype: FieldType, text: str) -> str:
    """Return SQL that parses a string as its declared type, yielding null if the conversion fails."""
    trimmed = f"trim({text}, ' ')"
    if isinstance(dtype, Number | Date):
        return f"CASE WHEN {readable(dtype, text)} THEN try_cast({trimmed} AS {dtype.spark_type.simpleString()}) END"
    if isinstance(dtype, Bit):
        return f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN regexp_matches({trimmed}, '[1-9]')
            WHEN lower({trimmed}) IN ('true', 'false') THEN lower({trimmed}) = 'true' END"""
    if isinstance(dtype, DateTime):
        timestamp = f"try_cast({trimmed} AS TIMESTAMP)"
        digit = f"millisecond({timestamp}) % 10"
        rounded_digit = f"CASE WHEN {digit} <= 1 THEN 0 WHEN {digit} <= 4 THEN 3 WHEN {digit} <= 8 THEN 7 ELSE 10 END"
        rounded = f"{timestamp} + to_milliseconds({rounded_digit} - {digit})"
        return f"CASE WHEN {readable(dtype, text)} AND year({rounded}) BETWEEN 1753 AND 9999 THEN {rounded} END"
    if dtype.length is None:
        return text
    resized = f"({text} || repeat(' ', {dtype.length if dtype.padded else 0}))[:{dtype.length}]"
    return f"CASE WHEN trim({text}[{dtype.length + 1}:], ' ') = '' THEN {resized} END"


def cast_to_declared(field_type: FieldType, column: str) -> str:
    """Return SQL that casts a typed column to its declared type, yielding null if the value doesn't fit."""
    if not isinstance(field_type, DateTime):
        return parse_as_declared(field_type, f"({column}::VARCHAR)")
    ticks = f"round(microsecond({column}) * 300 / 1000000)"
    rounded = (
        f"date_trunc('minute', {column}) + to_milliseconds(round({ticks} * 1000 / 300))"
    )
    return f"CASE WHEN year({rounded}) BETWEEN 1753 AND 9999 THEN {rounded} END"


def _export_relations(table: DeclaredTable) -> dict[str, str]:
    raw_exprs = {
        field: f"nullif(fields[{position + 1}], '')"
        for position, field in table.delivered.items()
    }
    values = ", ".join(
        f"{parse_as_declared(field.type, text)} AS {field.name}"
        for field, text in raw_exprs.items()
    )
    invalid = " OR ".join(
        f"({text} IS NOT NULL AND {field.name} IS NULL)"
        for field, text in raw_exprs.items()
    )
    missing = (
        " OR ".join(
            f"{text} IS NULL" for field, text in raw_exprs.items() if field.required
        )
        or "false"
    )
    return {
        f"parsed_{table.name}": f"""
            SELECT * EXCLUDE (fields),
                CASE WHEN len(fields) IS DISTINCT FROM {len(table.fields)} THEN 'malformed'
                    WHEN {invalid} THEN 'bad_value' WHEN {missing} THEN 'missing_required' END AS problem
            FROM (SELECT line_id, batch_id, fields, {values} FROM split_line WHERE table_name = '{table.name}')""",
        f"valid_{table.name}": f"SELECT * EXCLUDE (problem) FROM parsed_{table.name} WHERE problem IS NULL",
    }


# Shared CTEs that queries can reference by name. Each may depend on those defined before it.
_RELATIONS = {
    "split_line": "SELECT *, string_split(line_text, '|') AS fields FROM export_lines",
    **{
        name: sql
        for table in DECLARED_TABLES.values()
        for name, sql in _export_relations(table).items()
    },
    "member_row": f"""
        SELECT *, {numeric_rut_body("afiliado_rut")} AS rut, {numeric_rut_body("empresa_rut")} AS employer_rut,
            {normalized_code("segmento")} AS segment, {normalized_email("email")} AS address,
            coalesce(preaprobado > 0, false) AS preapproved, {period_start("periodo")} AS month_start
        FROM members""",
    "winning_row": """
        SELECT *, count(*) OVER (PARTITION BY periodo, rut) AS n_rows FROM member_row WHERE rut IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY periodo, rut
            ORDER BY oficina NULLS LAST, preaprobado DESC NULLS LAST, segment NULLS LAST) = 1""",
    "month_pair": """
        SELECT later.periodo, earlier.periodo AS previous
        FROM (SELECT DISTINCT periodo, month_start FROM member_row) later
        JOIN (SELECT DISTINCT periodo, month_start FROM member_row) earlier
            ON earlier.month_start + INTERVAL 1 MONTH = later.month_start""",
    "leave_entry": f"SELECT {numeric_rut_body('afiliado_rut')} AS rut FROM members_on_leave",
    "death_notice": f"SELECT {text_rut_body('afiliado_rut')} AS rut, fecha_defuncion FROM members_deceased",
    "employer_entry": f"""
        SELECT {text_rut_body("empresa_rut")} AS employer_rut, {normalized_code("estado")} AS status FROM employers_leaving""",
    "blacklist_entry": f"""
        SELECT *, {text_rut_body("afiliado_rut")} AS rut, {normalized_email("email")} AS address FROM blacklist""",
    "filter_step": f"""
        SELECT id_filtro, nombre_filtro AS filter_name, {normalized_code("segmento")} AS segment,
            {normalized_code("fuente_filtro")} AS source,
            (row_number() OVER (PARTITION BY {normalized_code("segmento")} ORDER BY orden, id_filtro))::INTEGER AS step
        FROM cascade_filters""",
    "source_member": """
        SELECT periodo, rut, 'DECEASED' AS source FROM member_row JOIN death_notice USING (rut)
        WHERE fecha_defuncion <= last_day(month_start)
        UNION SELECT periodo, rut, 'LEAVE' FROM member_row JOIN leave_entry USING (rut)
        UNION SELECT periodo, rut, 'EMPLOYER' FROM member_row JOIN employer_entry USING (employer_rut)
        WHERE status = 'DESAFILIADA'
        UNION SELECT periodo, rut, 'BLACKLIST' FROM member_row SEMI JOIN blacklist_entry USING (rut)
        UNION SELECT periodo, rut, 'BLACKLIST' FROM member_row SEMI JOIN blacklist_entry USING (address)
        UNION SELECT periodo, rut, 'NOT_PREAPPROVED' FROM winning_row WHERE NOT preapproved""",
    "filter_hit": """
        SELECT w.periodo, w.rut, f.id_filtro, f.step, f.filter_name
        FROM winning_row w JOIN filter_step f USING (segment)
        WHERE f.source NOT IN ('DECEASED', 'LEAVE', 'EMPLOYER', 'BLACKLIST', 'NOT_PREAPPROVED') OR EXISTS (
            FROM source_member s WHERE s.periodo = w.periodo AND s.rut = w.rut AND s.source = f.source)""",
    "labelled_member": """
        SELECT *, step IS NULL AS eligible FROM (
            SELECT periodo, rut, segment, preaprobado, oficina, month_start,
                min(step) AS step, arg_min(filter_name, step) AS filter_name
            FROM winning_row SEMI JOIN filter_step USING (segment) LEFT JOIN filter_hit USING (periodo, rut)
            GROUP BY ALL
            UNION ALL
            SELECT periodo, rut, segment, preaprobado, oficina, month_start, 1, 'no_cascade'
            FROM winning_row ANTI JOIN filter_step USING (segment)
            UNION ALL
            SELECT periodo, rut, segment, preaprobado, oficina, month_start, 0, 'invalid_rut'
            FROM member_row WHERE rut IS NULL)
        WHERE month_start IS NOT NULL""",
    "campaign_row": f"""
        SELECT *, {int_date("cmp_fecha_inicio")} AS start_date, {int_date("cmp_fecha_termino")} AS end_date,
            {normalized_code("cmp_concepto")} AS concept, {normalized_code("cmp_sub_concepto")} AS sub_concept
        FROM campaigns""",
    "campaign_slot": " UNION ALL ".join(
        f"""SELECT cmp_id, start_date, '{name.upper()}' AS channel, {is_set(f"cmp_canal_{name}")} AS enabled,
            nomina_{name} AS roster_id FROM campaign_row"""
        for name in ("sms", "mail", "call")
    ),
    "feed_row": f"""
        SELECT ges_nomina, {text_rut_body("ges_afiliado_rut")} AS rut,
            {int_date("ges_fecha_accion")} AS action_date, ges_fecha_envio AS send_date,
            {is_set("ges_envio")} AS sent, {is_set("ges_rebotado")} AS bounced,
            {is_set("ges_abierto")} AS opened, {is_set("ges_click")} AS clicked,
            {is_set("ges_desuscrito")} AS unsubscribed
        FROM activity""",
    "contact_row": f"""
        SELECT *, {text_rut_body("gst_nom_rut")} AS rut, {normalized_code("gst_canal")} AS channel,
            {is_set("gst_enviado")} AS sent, {is_set("gst_recibido")} AS received,
            {is_set("gst_abierto")} AS opened, {is_set("gst_click")} AS clicked,
            {is_set("gst_desuscrito")} AS unsubscribed
        FROM contacts""",
    "received_row": "FROM contact_row WHERE received AND rut IS NOT NULL AND gst_fecha IS NOT NULL",
    "feed_contact": """
        SELECT cmp_id AS gst_cmp_id, rut::VARCHAR AS gst_nom_rut, channel AS gst_canal,
            min(send_date)::TIMESTAMP AS gst_fecha, bool_or(sent) AS gst_enviado,
            (CASE WHEN bool_or(bounced) THEN 0 WHEN bool_or(sent) THEN 1 END)::SMALLINT AS gst_recibido,
            bool_or(opened) AS gst_abierto, bool_or(clicked) AS gst_click,
            bool_or(unsubscribed) AS gst_desuscrito
        FROM feed_row JOIN campaign_slot ON roster_id = ges_nomina WHERE rut IS NOT NULL GROUP BY ALL""",
    "merged_contact": """
        SELECT gst_cmp_id, gst_nom_rut, gst_canal, min(gst_fecha) AS gst_fecha,
            max(gst_enviado) AS gst_enviado, min(gst_recibido) AS gst_recibido,
            max(gst_abierto) AS gst_abierto, max(gst_click) AS gst_click,
            max(gst_desuscrito) AS gst_desuscrito,
            CASE WHEN min(side) = max(side) THEN min(side) ELSE 'both' END AS origin
        FROM (
            SELECT *, 'feed' AS side FROM feed_contact
            UNION ALL BY NAME
            SELECT * REPLACE (rut::VARCHAR AS gst_nom_rut, channel AS gst_canal), 'stored' AS side
            FROM contact_row WHERE rut IS NOT NULL)
        GROUP BY ALL""",
    "loan_row": f"SELECT * REPLACE ({numeric_rut_body('rut')} AS rut) FROM loans",
    "loan_touch": """
        SELECT * FROM loan_row JOIN received_row USING (rut)
        WHERE gst_fecha <= placed_at AND placed_at < gst_fecha + INTERVAL 30 DAY""",
    "credited_loan": f"""
        FROM loan_touch
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY gst_fecha DESC, {KEY_ORDER}) = 1""",
    "placed_loan": """
        FROM credited_loan QUALIFY row_number() OVER (
            PARTITION BY gst_cmp_id, gst_nom_rut, gst_canal ORDER BY placed_at, loan_id) = 1""",
}


def query(sql: str) -> str:
    """Build a complete statement by prepending the shared CTEs that ``sql`` depends on."""
    ctes = []
    for name, definition in reversed(_RELATIONS.items()):
        if any(re.search(rf"\b{name}\b", text) for text in (sql, *ctes)):
            ctes.insert(0, f"{name} AS ({definition})")
    return ("WITH " + ",\n".join(ctes) if ctes else "") + f"\nSELECT * FROM ({sql})"
