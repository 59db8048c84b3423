"""Data-quality reports on the exports and the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loanreach.functions.dates import int_date, period_end, period_start
from loanreach.operators import conformance, constraints, ruts, sketches
from loanreach.operators.campaigns import campaign_rosters
from loanreach.operators.frames import union_by_name
from loanreach.sources.declared import CONTACTS, DECLARED_TABLES, PLACEMENTS
from loanreach.sources.inputs import INPUT_SCHEMAS, Inputs

# The person identifier (RUT) column in each table.
PERSON_COLUMNS = {
    "members": "afiliado_rut",
    "members_on_leave": "afiliado_rut",
    "members_deceased": "afiliado_rut",
    "blacklist": "afiliado_rut",
    "contacts": "gst_nom_rut",
    "activity": "ges_afiliado_rut",
}

# Tables that include check digits, mapped to (RUT column, separate check digit column or None).
CHECK_DIGIT_COLUMNS = {
    "members_deceased": ("afiliado_rut", "afiliado_dv"),
    "employers_leaving": ("empresa_rut", "empresa_dv"),
    "blacklist": ("afiliado_rut", None),
    "activity": ("ges_afiliado_rut", None),
}

# Integer-encoded date columns, mapped to (table, start date decoder, end date decoder).
INTEGER_DATE_COLUMNS = {
    "ges_fecha_accion": ("activity", int_date, int_date),
    "cmp_fecha_inicio": ("campaigns", int_date, int_date),
    "cmp_fecha_termino": ("campaigns", int_date, int_date),
    "periodo": ("members", period_start, period_end),
}


def _union_with_label(label_column: str, reports: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        report.select(lit(name).alias(label_column), "*")
        for name, report in reports.items()
    )


def numeric_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exported numbers to their declared types, flagging malformed values and overflows."""
    return conformance.conform_numbers(Inputs(spark, data_dir).read("export_lines"))


def flag_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each exported contact's flags to nullable booleans, listing the columns that fail to convert."""
    return conformance.conform_flags(
        Inputs(spark, data_dir).read("export_lines"), CONTACTS
    )


def string_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform exported strings to their declared lengths, flagging values that are too long."""
    return conformance.conform_texts(Inputs(spark, data_dir).read("export_lines"))


def temporal_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exported dates and timestamps to their declared types, flagging malformed and out-of-range values."""
    return conformance.conform_times(Inputs(spark, data_dir).read("export_lines"))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column of the exports."""
    return constraints.count_missing(Inputs(spark, data_dir).read("export_lines"))


def declaration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values that violate the declared type in each column of the raw tables."""
    inputs = Inputs(spark, data_dir)
    audits = {
        name: constraints.audit_columns(inputs.read(name), table)
        for name, table in DECLARED_TABLES.items()
        if name in INPUT_SCHEMAS
    }
    return _union_with_label("table_name", audits)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported primary keys that are duplicated or already exist in the stored tables."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.read("export_lines")
    conflicts = {
        name: constraints.key_conflicts(
            conformance.parse_valid_lines(lines, table),
            table,
            inputs.read(name) if name in INPUT_SCHEMAS else None,
        )
        for name, table in DECLARED_TABLES.items()
        if table.key
    }
    return _union_with_label("table_name", conflicts)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned keys in the unenforced foreign key relationships between tables."""
    inputs = Inputs(spark, data_dir)
    contacts = inputs.read("contacts")
    campaigns = inputs.read("campaigns")
    members = ruts.filter_valid_ruts(inputs.read("members"), "afiliado_rut").select(
        "rut"
    )
    relationships = {
        "contact_campaign": (contacts.select("gst_cmp_id"), campaigns.select("cmp_id")),
        "blacklist_campaign": (
            inputs.read("blacklist").select("camp_id"),
            campaigns.select("cmp_id"),
        ),
        "activity_roster": (
            inputs.read("activity").select("ges_nomina"),
            campaign_rosters(campaigns).select("ges_nomina"),
        ),
        "contact_member": (
            ruts.filter_valid_ruts(contacts, "gst_nom_rut").select("rut"),
            members,
        ),
        "loan_member": (
            ruts.filter_valid_ruts(inputs.read("loans"), "rut").select("rut"),
            members,
        ),
    }
    orphan_key = col("orphan_key")
    orphans = {
        name: constraints.find_orphans(child_keys, parent_keys).withColumn(
            "orphan_key", orphan_key.cast("string")
        )
        for name, (child_keys, parent_keys) in relationships.items()
    }
    placements = conformance.parse_valid_lines(inputs.read("export_lines"), PLACEMENTS)
    orphans["placement_contact"] = constraints.find_orphans(
        placements.select(constraints.normalised_key(CONTACTS, PLACEMENTS.key)),
        contacts.select(constraints.normalised_key(CONTACTS)),
    ).withColumn("orphan_key", constraints.format_key(CONTACTS, orphan_key))
    return _union_with_label("link", orphans)


def rut_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw RUT in every table's person column into its number and check digit."""
    inputs = Inputs(spark, data_dir)
    columns = PERSON_COLUMNS.items()
    return _union_with_label(
        "table_name",
        {t: ruts.normalize_rut_values(inputs.read(t), c) for t, c in columns},
    )


def rut_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the RUT check digits in the exclusion lists and the activity feed."""
    inputs = Inputs(spark, data_dir)
    columns = CHECK_DIGIT_COLUMNS.items()
    return _union_with_label(
        "table_name",
        {t: ruts.verify_check_digits(inputs.read(t), *c) for t, c in columns},
    )


def int_date_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct integer date or period into its first and last day; invalid values yield nulls."""
    inputs = Inputs(spark, data_dir)
    decoded = {}
    for column, (table, decode_start, decode_end) in INTEGER_DATE_COLUMNS.items():
        raw_values = (
            inputs.read(table)
            .select(col(column).cast("bigint").alias("raw_value"))
            .dropna()
        )
        decoded[column] = raw_values.groupBy("raw_value").agg(
            decode_start("raw_value").alias("first_day"),
            decode_end("raw_value").alias("last_day"),
            count("*").alias("n_rows"),
        )
    return _union_with_label("column_name", decoded)


def approx_frequent_ruts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholder and test IDs: RUTs that account for more than 1% of a roster's activity rows."""
    return sketches.find_frequent_ruts(Inputs(spark, data_dir).read("activity"))
