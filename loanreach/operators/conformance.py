"""Parse export lines and cast them to the declared schema. Failed casts are flagged, never silently nulled.

Export lines have a ``line_id``, a ``table_name`` and a ``line_text``, whose fields are in schema order and
are split on every ``|``. Empty fields are read as null.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loanreach.functions.conversion import Bit, Date, DateTime, FieldType, Number, Text
from loanreach.functions.values import prevent_inlining
from loanreach.operators.numbering import add_row_number
from loanreach.sources.declared import DECLARED_TABLES, DeclaredTable, Field
from loanreach.sources.scratch import literal_table, materialize

UNKNOWN_TABLE = "unknown_table"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
UNWRITABLE = "unwritable"

_FIELD_TYPES = list(
    dict.fromkeys(
        field.type for table in DECLARED_TABLES.values() for field in table.fields
    )
)


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", prevent_inlining(F.split("line_text", r"\|")))


def _field_text(position: int | Column) -> Column:
    text = get("_fields", position)
    return when(text != "", text)


def conform(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Cast a table's declared columns from any input type, passing all other columns through.

    Adds ``violations``, the names of the fields that fail to cast, and ``problem``: ``bad_value`` if there
    are any, else ``missing_required``, or null for a valid row. The identity column may be absent.
    """
    fields = table.delivered.values()
    raw_cols = {field.name: f"_original_{field.name}" for field in fields}
    renamed = df.withColumnsRenamed(raw_cols)
    cast_exprs = {
        field.name: field.type.adopt(col(raw_col), renamed.schema[raw_col].dataType)
        for field, raw_col in zip(fields, raw_cols.values())
    }
    cast_failed = {
        name: isnotnull(raw_col) & isnull(name) for name, raw_col in raw_cols.items()
    }
    null_checks = [isnull(field.name) for field in fields if field.required]
    problem = when(_any(cast_failed.values()), BAD_VALUE).when(
        _any(null_checks), MISSING_REQUIRED
    )
    return (
        renamed.withColumns(cast_exprs)
        .withColumn("problem", prevent_inlining(problem))
        .withColumn(
            "violations",
            array_compact(
                array([when(cond, name) for name, cond in cast_failed.items()])
            ),
        )
        .drop(*raw_cols.values())
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def parse_lines(lines: DataFrame, table: DeclaredTable) -> DataFrame:
    """Parse one table's lines, adding a typed column for each field.

    Sets ``problem`` to ``malformed`` when a line's field count doesn't match the schema.
    """
    split = _split_fields(lines.where(col("table_name") == table.name))
    conformed = conform(
        split.withColumns(
            {f.name: _field_text(pos) for pos, f in table.delivered.items()}
        ),
        table,
    )
    problem = when(
        array_size("_fields") == len(table.fields), col("problem")
    ).otherwise(MALFORMED)
    return conformed.withColumn("problem", problem).drop("_fields")


def parse_valid_lines(lines: DataFrame, table: DeclaredTable) -> DataFrame:
    """Parse one table's lines into typed columns and return only the valid rows."""
    return (
        parse_lines(lines, table)
        .where(col("problem").isNull())
        .drop("violations", "problem")
    )


def route_lines(lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Partition lines by table in one pass, so that each table's load reads only its own partition.

    Returns each declared table's lines keyed by table name, and all other lines with their ``problem``.
    """
    is_declared = col("table_name").isin(list(DECLARED_TABLES))
    route = when(is_declared, col("table_name")).otherwise(UNKNOWN_TABLE)
    routed = materialize(lines.withColumn("route", route), partition_by=["route"])
    by_table = {
        name: routed.where(col("route") == name).drop("route")
        for name in DECLARED_TABLES
    }
    return by_table, routed.where(col("route") == UNKNOWN_TABLE).withColumnRenamed(
        "route", "problem"
    )


def parse_lines_for_reuse(lines: DataFrame, table: DeclaredTable) -> DataFrame:
    """Parse and materialize lines for a load that reads them more than once, dropping ``violations``."""
    return materialize(parse_lines(lines, table).drop("violations"))


def line_text(table: DeclaredTable) -> Column:
    """Serialize a conformed row's fields as a pipe-delimited string."""
    return concat_ws(
        "|", *[coalesce(f.type.as_text(col(f.name)), lit("")) for f in table.fields]
    )


def format_lines(df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Serialize each row to ``line_text``, numbering ``line_id`` from 1 by identity (if any), then by text.

    Rows with a ``problem`` sort last and keep their original values in the ``rejected`` struct. The format has
    no escaping, so rows with a string that is empty or contains ``|`` or a line break are ``unwritable``.
    """
    conformed = conform(df.withColumn("_row", struct(df.columns)), table)
    text_cols = [field.name for field in table.fields if isinstance(field.type, Text)]
    is_unwritable = _any(col(name).rlike(r"^\z|[|\r\n]") for name in text_cols)
    lines = conformed.withColumn(
        "problem", coalesce("problem", when(is_unwritable, UNWRITABLE))
    ).select(
        (col(table.identity) if table.identity else lit(0)).alias("identity"),
        line_text(table).alias("line_text"),
        "problem",
        when(col("problem").isNotNull(), col("_row")).alias("rejected"),
    )
    return add_row_number(lines, ["problem", "identity", "line_text"], "line_id").drop(
        "identity"
    )


def explode_fields(lines: DataFrame, predicate: Callable[[Field], bool]) -> DataFrame:
    """Explode well-formed lines of declared tables to one row per matching field, with its nullable ``text``."""
    layout = field_layout(lines.sparkSession, predicate)
    tables = [
        table.name
        for table in DECLARED_TABLES.values()
        if any(map(predicate, table.delivered.values()))
    ]
    split = _split_fields(lines.where(col("table_name").isin(tables))).withColumn(
        "width", array_size("_fields")
    )
    return split.join(layout, ["table_name", "width"]).select(
        "line_id",
        "table_name",
        "column_name",
        "type_id",
        _field_text(col("position")).alias("text"),
    )


def field_layout(spark: SparkSession, predicate: Callable[[Field], bool]) -> DataFrame:
    """Build a lookup table with the position and type of each declared field that matches ``predicate``."""
    rows = [
        (
            table.name,
            len(table.fields),
            position,
            field.name,
            _FIELD_TYPES.index(field.type),
        )
        for table in DECLARED_TABLES.values()
        for position, field in table.delivered.items()
        if predicate(field)
    ]
    schema = (
        "table_name string, width int, position int, column_name string, type_id int"
    )
    return literal_table(spark, rows, schema)


def _convert_fields(
    lines: DataFrame, type_classes: tuple[type[FieldType], ...], value_type: str
) -> DataFrame:
    """Cast non-null fields of the given types to ``value``, flagging parseable text as ``readable``."""
    text = col("text")

    def dispatch_by_type(build_expr: Callable[[FieldType], Column]) -> Column:
        types = [
            (type_id, dtype)
            for type_id, dtype in enumerate(_FIELD_TYPES)
            if isinstance(dtype, type_classes)
        ]
        return coalesce(
            *[
                when(col("type_id") == type_id, build_expr(dtype))
                for type_id, dtype in types
            ]
        )

    exploded = explode_fields(
        lines, lambda field: isinstance(field.type, type_classes)
    ).where(text.isNotNull())
    converted = exploded.withColumn(
        "value", dispatch_by_type(lambda dtype: dtype.convert(text).cast(value_type))
    )
    return converted.withColumn(
        "readable", dispatch_by_type(lambda dtype: dtype.readable(text))
    )


def _with_violation(converted: DataFrame, range_violation: str) -> DataFrame:
    violation = when(
        isnull("value"), when(col("readable"), range_violation).otherwise(MALFORMED)
    )
    return converted.select(
        "line_id", "column_name", "value", violation.alias("violation")
    )


def conform_numbers(lines: DataFrame) -> DataFrame:
    """Cast integer and decimal fields, flagging failures as ``malformed`` or ``overflow``."""
    return _with_violation(
        _convert_fields(lines, (Number,), "decimal(21,2)"), "overflow"
    )


def conform_times(lines: DataFrame) -> DataFrame:
    """Cast date and datetime fields, flagging failures as ``malformed`` or ``out_of_range``."""
    return _with_violation(
        _convert_fields(lines, (Date, DateTime), "timestamp_ntz"), "out_of_range"
    )


def conform_texts(lines: DataFrame) -> DataFrame:
    """Trim or pad text fields to their declared length, or flag them as too long."""
    converted = _convert_fields(lines, (Text,), "string")
    return converted.select(
        "line_id", "column_name", "value", isnull("value").alias("too_long")
    )


def conform_flags(lines: DataFrame, table: DeclaredTable) -> DataFrame:
    """Cast the bit fields of a table's well-formed lines, listing failed fields in ``violations``."""
    flag_cols = [field.name for field in table.fields if isinstance(field.type, Bit)]
    well_formed = parse_lines(lines, table).where(~col("problem").eqNullSafe(MALFORMED))
    violations = array_intersect("violations", lit(flag_cols))
    return well_formed.select("line_id", *flag_cols, violations.alias("violations"))
