"""Schemas for the 13 campaign database tables: column order, types, nullability, keys and identity columns.

Parquet doesn't preserve length, NOT NULL or key constraints, so loads enforce them from these declarations.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType

from loanreach.functions.conversion import (
    BIGINT,
    BIT,
    DATE,
    DATETIME,
    INT,
    SMALLINT,
    FieldType,
    Text,
    decimal,
)


@dataclass(frozen=True)
class Field:
    name: str
    type: FieldType
    required: bool = False


@dataclass(frozen=True)
class DeclaredTable:
    """A table's schema and constraints. ``identity`` is a surrogate key generated on load, not read from the export."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    identity: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, f.type.spark_type, not f.required)
                for f in self.fields
            ]
        )

    @property
    def delivered(self) -> dict[int, Field]:
        """The non-identity fields read from an export, keyed by their position in a line."""
        return {
            position: field
            for position, field in enumerate(self.fields)
            if field.name != self.identity
        }

    @property
    def delivered_columns(self) -> list[str]:
        return [field.name for field in self.delivered.values()]

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.key]


MEMBERS = DeclaredTable(
    "members",
    (
        Field("periodo", INT, required=True),
        Field("afiliado_rut", INT),
        Field("segmento", Text(50)),
        Field("preaprobado", INT),
    ),
)

MEMBERS_ON_LEAVE = DeclaredTable(
    "members_on_leave", (Field("afiliado_rut", decimal(9, 0), required=True),)
)

MEMBERS_DECEASED = DeclaredTable(
    "members_deceased",
    (
        Field("afiliado_rut", Text(15, padded=True), required=True),
        Field("afiliado_dv", Text(1, padded=True), required=True),
        Field("fecha_defuncion", DATE, required=True),
    ),
)

EMPLOYERS_LEAVING = DeclaredTable(
    "employers_leaving",
    (
        Field("empresa_rut", Text(15, padded=True), required=True),
        Field("empresa_dv", Text(1, padded=True)),
        Field("empresa_nombre", Text(500)),
        Field("estado", Text(100), required=True),
    ),
    key=("empresa_rut",),
)

BLACKLIST = DeclaredTable(
    "blacklist",
    (
        Field("afiliado_rut", Text(20)),
        Field("camp_id", INT),
        Field("nomina_id", INT),
        Field("email", Text(100)),
    ),
)

CASCADE_FILTERS = DeclaredTable(
    "cascade_filters",
    (
        Field("id_filtro", BIGINT, required=True),
        Field("nombre_filtro", Text(255), required=True),
        Field("segmento", Text(50), required=True),
        Field("fuente_filtro", Text(500)),
        Field("orden", BIGINT, required=True),
    ),
    identity="id_filtro",
)

VALIDATION_RULES = DeclaredTable(
    "validation_rules",
    (
        Field("codigo", Text(10)),
        Field("descripcion", Text()),
        Field("consulta", Text()),
    ),
)

VALIDATION_ERRORS = DeclaredTable(
    "validation_errors",
    (
        Field("periodo", INT),
        Field("fechaejecucion", DATETIME),
        Field("descripcion", Text()),
    ),
)

CAMPAIGNS = DeclaredTable(
    "campaigns",
    (
        Field("cmp_id", BIGINT, required=True),
        Field("cmp_nombre", Text(500)),
        Field("cmp_concepto", Text(500)),
        Field("cmp_fecha_inicio", BIGINT),
        Field("cmp_fecha_termino", BIGINT),
        Field("cmp_canal_sms", INT),
        Field("cmp_canal_mail", INT),
        Field("cmp_canal_call", INT),
        Field("cmp_observacion", Text(500)),
        Field("cmp_sub_concepto", Text(500)),
        Field("cmp_cant_nomina", BIGINT),
    ),
    identity="cmp_id",
)

CHANNELS = DeclaredTable(
    "channels",
    (
        Field("can_id", INT, required=True),
        Field("can_nombre", Text(255)),
    ),
    key=("can_id",),
)

ACTIVITY = DeclaredTable(
    "activity",
    (
        Field("ges_nomina", INT, required=True),
        Field("ges_afiliado_rut", Text(20)),
        Field("ges_fecha_accion", INT),
        Field("ges_abierto", INT),
        Field("ges_desuscrito", INT),
        Field("ges_rebotado", INT),
        Field("ges_click", INT),
        Field("ges_envio", INT),
        Field("ges_fecha_envio", DATE),
    ),
)

CONTACTS = DeclaredTable(
    "contacts",
    (
        Field("gst_cmp_id", BIGINT, required=True),
        Field("gst_nom_rut", Text(10), required=True),
        Field("gst_canal", Text(5), required=True),
        Field("gst_fecha", DATETIME),
        Field("gst_enviado", BIT),
        Field("gst_recibido", SMALLINT),
        Field("gst_abierto", BIT),
        Field("gst_click", BIT),
        Field("gst_desuscrito", BIT),
    ),
    key=("gst_cmp_id", "gst_nom_rut", "gst_canal"),
)

PLACEMENTS = DeclaredTable(
    "placements",
    (
        Field("eco_cmp_id", BIGINT, required=True),
        Field("eco_nom_rut", Text(10), required=True),
        Field("eco_canal", Text(5), required=True),
        Field("eco_fecha_colocacion", DATETIME),
        Field("eco_fecha_desembolso", DATETIME),
        Field("eco_monto_credito_neto", decimal(15, 2)),
        Field("eco_monto_credito_bruto", decimal(15, 2)),
        Field("eco_plazo", INT),
        Field("eco_tasa", decimal(15, 2)),
        Field("eco_nombre_ejecutivo", Text(500)),
        Field("eco_rut_ejecutivo", Text(10)),
        Field("eco_oficina_colocacion", Text(500)),
    ),
    key=("eco_cmp_id", "eco_nom_rut", "eco_canal"),
)

DECLARED_TABLES = {
    table.name: table
    for table in (
        MEMBERS,
        MEMBERS_ON_LEAVE,
        MEMBERS_DECEASED,
        EMPLOYERS_LEAVING,
        BLACKLIST,
        CASCADE_FILTERS,
        VALIDATION_RULES,
        VALIDATION_ERRORS,
        CAMPAIGNS,
        CHANNELS,
        ACTIVITY,
        CONTACTS,
        PLACEMENTS,
    )
}
