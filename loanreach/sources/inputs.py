"""Read input tables from a folder of raw files or from a database written by other jobs.

A raw table is a ``<name>.parquet`` file or directory. A stored table with the same name takes precedence.
"""

from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loanreach.session import run_concurrently
from loanreach.sources.declared import DECLARED_TABLES
from loanreach.sources.files import Folder
from loanreach.sources.store import StoredTable

INPUT_SCHEMAS = {
    "members": """
        periodo int, afiliado_rut bigint, segmento string, preaprobado int,
        oficina bigint, empresa_rut bigint, email string""",
    "members_on_leave": "afiliado_rut decimal(9,0)",
    "members_deceased": "afiliado_rut string, afiliado_dv string, fecha_defuncion date",
    "employers_leaving": "empresa_rut string, empresa_dv string, empresa_nombre string, estado string",
    "blacklist": "afiliado_rut string, camp_id bigint, nomina_id bigint, email string",
    "cascade_filters": """
        id_filtro bigint, nombre_filtro string, segmento string, fuente_filtro string, orden bigint""",
    "validation_rules": "codigo string, descripcion string, consulta string",
    "campaigns": """
        cmp_id bigint, cmp_nombre string, cmp_concepto string, cmp_fecha_inicio bigint,
        cmp_fecha_termino bigint, cmp_canal_sms int, cmp_canal_mail int, cmp_canal_call int,
        cmp_observacion string, cmp_sub_concepto string, cmp_cant_nomina bigint,
        nomina_sms bigint, nomina_mail bigint, nomina_call bigint""",
    "activity": """
        ges_nomina bigint, ges_afiliado_rut string, ges_fecha_accion int, ges_abierto int,
        ges_desuscrito int, ges_rebotado int, ges_click int, ges_envio int, ges_fecha_envio date""",
    "contacts": """
        gst_cmp_id bigint, gst_nom_rut string, gst_canal string, gst_fecha timestamp_ntz,
        gst_enviado boolean, gst_recibido smallint, gst_abierto boolean, gst_click boolean,
        gst_desuscrito boolean""",
    "loans": """
        loan_id bigint, rut bigint, placed_at timestamp_ntz, disbursed_at timestamp_ntz,
        net_amount decimal(15,2), gross_amount decimal(15,2), term_months int, rate decimal(15,2),
        executive_name string, executive_rut string, office string, loaded_at timestamp_ntz""",
    "export_lines": "line_id bigint, batch_id bigint, table_name string, line_text string",
    "holdouts": "periodo int, rut bigint, segment string, arm string",
}

# For each expected type, the narrower types that the Parquet reader can upcast to it.
_NARROWER_TYPES = {"bigint": ("int", "smallint"), "int": ("smallint",)}


class InputSchemaError(ValueError):
    """Raised when an input table or column is missing, or a column has an unexpected type."""


@cache
def input_schema(name: str) -> StructType:
    """Return a table's expected schema: its raw schema if defined, otherwise its declared schema."""
    return (
        StructType.fromDDL(INPUT_SCHEMAS[name])
        if name in INPUT_SCHEMAS
        else DECLARED_TABLES[name].schema
    )


class Inputs:
    """Validates and reads the tables in a folder using their expected schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Undeclared raw columns missing from a stored table are filled with nulls."""
        self.check(name)
        schema = input_schema(name)
        stored_table = self._stored(name)
        if not stored_table.exists():
            return self.spark.read.schema(schema).parquet(self.path(name))
        df = stored_table.read()
        column_exprs = {
            column: col(column) if column in df.columns else lit(None)
            for column in schema.names
        }
        return df.select(
            [
                column_exprs[field.name].cast(field.dataType).alias(field.name)
                for field in schema
            ]
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        self.check(*names)
        return [self.read(name) for name in names]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a raw table as a file stream, treating each new file as one delivery."""
        if any(
            not file.startswith(("_", "."))
            for file in Folder(self.spark, self.path(name)).names()
        ):
            self.check(name)
        # The default maxFileAge skips files over a week older than the newest, which could drop late-arriving files.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The file source requires a plain path to be a directory; a glob pattern also matches a single file.
        return reader.schema(INPUT_SCHEMAS[name]).parquet(self.path("{" + name + "}"))

    def has(self, name: str) -> bool:
        return self._stored(name).exists() or Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def check(self, *names: str) -> None:
        """Raise ``InputSchemaError`` unless each table has the expected columns and types.

        Spark reads a missing column as nulls under an explicit schema, which would silently empty an exclusion list.
        """
        unchecked = [name for name in names if name not in self._checked]
        errors_per_table = run_concurrently(
            self.spark, [partial(self._faults, name) for name in unchecked]
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise InputSchemaError(
                f"Unexpected inputs in {self.folder}: " + "; ".join(errors)
            )
        self._checked.update(unchecked)

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def _faults(self, name: str) -> list[str]:
        stored_table = self._stored(name)
        schema = input_schema(name)
        is_stored = stored_table.exists()
        try:
            df = (
                stored_table.read()
                if is_stored
                else self.spark.read.parquet(self.path(name))
            )
        except AnalysisException as error:
            return [f"{name} can't be read ({error.getCondition()})"]
        actual = {column.lower(): dtype for column, dtype in df.dtypes}
        required = (
            DECLARED_TABLES[name].columns
            if is_stored and name in DECLARED_TABLES
            else schema.names
        )
        expected = {
            f.name: f.dataType.simpleString()
            for f in schema
            if f.name in required or f.name in actual
        }
        return [
            f"{name}.{column} should be {dtype} but is {actual.get(column, 'missing')}"
            for column, dtype in expected.items()
            if actual.get(column) not in (dtype, *_NARROWER_TYPES.get(dtype, ()))
        ]
