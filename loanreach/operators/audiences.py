"""Split an eligible audience into treated and control groups, and into call centre lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc_nulls_last, lit, when, xxhash64

from loanreach.functions.dates import within_period
from loanreach.functions.values import code
from loanreach.operators.numbering import add_group_row_number
from loanreach.operators.ruts import filter_valid_ruts


def assign_control_group(
    eligible: DataFrame, seed: int, control_one_in: int = 10
) -> DataFrame:
    """Add an ``arm`` column that is ``control`` for exactly 1/``control_one_in`` of each segment, rounded up.

    People are ranked by a hash of seed, period and RUT, so the sample is independent of partitioning and
    row order, and differs from month to month.
    """
    sample_hash = xxhash64(lit(seed).cast("bigint"), "periodo", "rut")
    ranked = add_group_row_number(eligible, "segment", [sample_hash, "rut"], "draw")
    is_control = (col("draw") - 1) * control_one_in < col("group_size")
    return ranked.select(
        *eligible.columns, when(is_control, "control").otherwise("treated").alias("arm")
    )


def people_called_in(contacts: DataFrame, period: int) -> DataFrame:
    """Return the distinct people called in ``period``, regardless of the call outcome."""
    calls = contacts.where(
        (code("gst_canal") == "CALL") & within_period("gst_fecha", period)
    )
    return filter_valid_ruts(calls, "gst_nom_rut").select("rut").distinct()


def build_call_lists(people: DataFrame, list_size: int) -> DataFrame:
    """Rank people within each office by descending credit limit and split them into lists of ``list_size``."""
    order_by = [desc_nulls_last("preaprobado"), "rut"]
    ranked = add_group_row_number(
        people.select("rut", "oficina", "preaprobado"),
        "oficina",
        order_by,
        "call_order",
    )
    return ranked.drop("group_size").withColumn(
        "list_number", ceil(col("call_order") / list_size)
    )
