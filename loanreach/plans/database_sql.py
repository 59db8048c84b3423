"""DuckDB SQL reference queries for the database jobs."""

from loanreach.functions.conversion import Bit, DateTime
from loanreach.plans.loading_sql import key_text
from loanreach.plans.shared_sql import numeric_rut_body, query, text_rut_body
from loanreach.sources.declared import DECLARED_TABLES, DeclaredTable, Field
from loanreach.sources.inputs import INPUT_SCHEMAS

DATABASE_START_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in INPUT_SCHEMAS
    if name != "export_lines"
)

DATABASE_LOAD_SQL = query(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, problem, count(*) AS n_lines FROM parsed_{name}
        WHERE problem IS NOT NULL GROUP BY problem"""
        for name in (
            "members",
            "members_on_leave",
            "members_deceased",
            "blacklist",
            "activity",
        )
    )
)


def _stored_lines_sql(table: DeclaredTable) -> str:
    def format_field(field: Field) -> str:
        if field.name == table.identity:
            return "row_number() OVER (ORDER BY line_id)"
        if isinstance(field.type, DateTime):
            return f"strftime({field.name}, '%Y-%m-%d %H:%M:%S.%g')"
        return f"{field.name}::INTEGER" if isinstance(field.type, Bit) else field.name

    fields = ", ".join(
        f"coalesce(({format_field(field)})::VARCHAR, '')" for field in table.fields
    )
    dedup_clause = (
        f"QUALIFY line_id = min(line_id) OVER (PARTITION BY {key_text(table)})"
        if table.key
        else ""
    )
    return f"""
        SELECT '{table.name}' AS table_name, concat_ws('|', {fields}) AS line_text FROM valid_{table.name} {dedup_clause}"""


DATABASE_BACKUP_SQL = query(
    " UNION ALL ".join(map(_stored_lines_sql, DECLARED_TABLES.values()))
)

_PERSONS = {
    "members": numeric_rut_body("afiliado_rut"),
    "members_on_leave": numeric_rut_body("afiliado_rut"),
    "members_deceased": text_rut_body("afiliado_rut"),
    "activity": text_rut_body("ges_afiliado_rut"),
    "contacts": text_rut_body("gst_nom_rut"),
    "holdouts": numeric_rut_body("rut"),
    "loans": numeric_rut_body("rut"),
}

PERSON_ERASE_SQL = query(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(rut) AS rows_erased,
            count(DISTINCT rut) AS people_erased, count(*) - {0 if name == "loans" else "count(rut)"} AS rows_after,
            count(DISTINCT person) - count(DISTINCT rut) AS people_after
        FROM (SELECT {rut_expr} AS person FROM {name})
        LEFT JOIN (SELECT DISTINCT rut FROM blacklist_entry WHERE camp_id IS NULL) ON rut = person"""
        for name, rut_expr in _PERSONS.items()
    )
)
