"""Apply erasure requests to the tables that identify people, matching on normalized RUT."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from loanreach.operators.ruts import with_rut
from loanreach.operators.skew import join_lookup

# The column that identifies the person in each table. Employers and executives are never erased.
PERSON_COLUMNS = {
    "members": "afiliado_rut",
    "members_on_leave": "afiliado_rut",
    "members_deceased": "afiliado_rut",
    "activity": "ges_afiliado_rut",
    "contacts": "gst_nom_rut",
    "holdouts": "rut",
    "loans": "rut",
}

# Financial totals must still reconcile, so these tables keep their rows and only the RUT is nulled.
ANONYMIZED_TABLES = ("loans",)


def _flag_erasure_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        requests.select(col("rut").alias("_person"), lit(True).alias("_requested")),
        "_person",
    )


def erase_people(df: DataFrame, table_name: str, requests: DataFrame) -> DataFrame:
    """Erase the distinct RUTs in ``requests``. Other rows are unchanged, including duplicates and invalid RUTs."""
    rut_col = PERSON_COLUMNS[table_name]
    flagged = _flag_erasure_requests(with_rut(df, rut_col, "_person"), requests)
    is_retained = isnull("_requested")
    if table_name in ANONYMIZED_TABLES:
        return flagged.withColumn(rut_col, when(is_retained, col(rut_col))).select(
            df.columns
        )
    return flagged.where(is_retained).select(df.columns)


def count_erasure_scope(df: DataFrame, table_name: str, requests: DataFrame) -> Row:
    """Return a table's ``n_rows`` and ``n_people``, and the ``requested_rows`` and ``requested_people`` to erase."""
    person_counts = (
        with_rut(df, PERSON_COLUMNS[table_name], "_person").groupBy("_person").count()
    )
    totals = _flag_erasure_requests(person_counts, requests).agg(
        zeroifnull(F.sum("count")).alias("n_rows"),
        count("_person").alias("n_people"),
        zeroifnull(F.sum(when(col("_requested"), col("count")))).alias(
            "requested_rows"
        ),
        count("_requested").alias("requested_people"),
    )
    return totals.first()
