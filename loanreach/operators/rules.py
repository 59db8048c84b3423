"""Run validation rules: Spark SQL queries, stored in a table, that return one row per violation.

Rules run in an isolated session and can only query the tables provided to them. Commands, file reads, catalog
tables, script transforms and JVM calls are rejected.
"""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import errors
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit, when

from loanreach.functions.dates import timestamp_ntz_literal
from loanreach.operators.skew import collect_bounded
from loanreach.session import fork_session, run_concurrently
from loanreach.sources.declared import VALIDATION_RULES
from loanreach.sources.scratch import literal_table

log = logging.getLogger(__name__)

PASS = "pass"
FAIL = "fail"
ERROR = "error"

# Matches a trailing semicolon and any whitespace or comments after it.
_TERMINATOR = re.compile(r";(?:[;\s]|--[^\n]*+|/\*(?>.*?\*/))*+\Z", re.DOTALL)

_JVM_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Matches plan nodes that run a script or read a catalog table or view.
_EXTERNAL_PLAN_NODE_PATTERN = re.compile(
    r"^[ :+-]*(ScriptTransformation .*|SubqueryAlias \w+\..*)$", re.MULTILINE
)

# Errors caused by the query itself, as opposed to a missing file, a lost executor or a cancelled job.
_RULE_ERROR_TYPES = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
    errors.UnsupportedOperationException,
)
# SQLSTATE classes for cardinality violations, data exceptions and invalid statements.
_RULE_SQLSTATE_PATTERN = re.compile(r"SQLSTATE: (21|22|42)")


def run_rules(
    rules: DataFrame,
    labelled: DataFrame,
    tables: Mapping[str, DataFrame],
    periods: Sequence[int],
) -> DataFrame:
    """Run the rules and return one row per period and rule with its ``status`` and ``violations`` count.

    A rule can reference ``tables`` by name, ``labelled`` filtered to one period, and that period as ``:period``.
    A rule that is blank, isn't a query or can't be evaluated gets the error status and doesn't stop the others.
    Infrastructure failures are raised instead, so they are never logged as rule errors.
    """
    rule_rows = collect_bounded(
        rules.select(VALIDATION_RULES.columns).fillna("", ["consulta"]),
        "validation rules",
    )
    session = _create_restricted_session(rules.sparkSession)
    allowed_nodes = set().union(
        *(_register_view(table, session, name) for name, table in tables.items())
    )
    counts = _count_violations(
        session, {rule.consulta for rule in rule_rows}, labelled, periods, allowed_nodes
    )

    results = literal_table(
        rules.sparkSession,
        [
            (period, code, description, counts[period, text])
            for period in periods
            for code, description, text in rule_rows
        ],
        "periodo int, codigo string, descripcion string, violations bigint",
    )
    status = (
        when(col("violations") == 0, PASS)
        .when(col("violations") > 0, FAIL)
        .otherwise(ERROR)
    )
    return results.select(
        "periodo", "codigo", "descripcion", status.alias("status"), "violations"
    )


def build_error_log_entries(results: DataFrame, run_at: datetime) -> DataFrame:
    """Build a log entry per non-passing rule. The description includes the code and count, which the log lacks."""
    outcome = coalesce(
        concat("violations", lit(" violations")), lit("could not be evaluated")
    )
    return results.where(col("status") != PASS).select(
        "periodo",
        timestamp_ntz_literal(run_at).alias("fechaejecucion"),
        "codigo",
        "violations",
        concat_ws(" | ", "codigo", "descripcion", outcome).alias("descripcion"),
    )


def _count_violations(
    session: SparkSession,
    texts: Collection[str],
    labelled: DataFrame,
    periods: Sequence[int],
    given: set[str],
) -> dict[tuple[int, str], int | None]:
    """Count violations per period and rule text. Queries that don't depend on the period run only once."""
    queries = {}
    for period in periods:
        allowed_nodes = given | _register_view(
            labelled.where(col("periodo") == period), session, "labelled"
        )
        prepared = run_concurrently(
            session,
            [partial(_prepare, session, text, period, allowed_nodes) for text in texts],
        )
        for text, query in zip(texts, prepared):
            first_query = queries.get((periods[0], text))
            is_equivalent = (
                query is not None
                and first_query is not None
                and query.sameSemantics(first_query)
            )
            queries[period, text] = first_query if is_equivalent else query

    unique_queries = [
        query for query in dict.fromkeys(queries.values()) if query is not None
    ]
    counts = dict(
        zip(
            unique_queries,
            run_concurrently(
                session, [partial(_count, query) for query in unique_queries]
            ),
        )
    )
    return {key: counts.get(query) for key, query in queries.items()}


def _register_view(df: DataFrame, session: SparkSession, name: str) -> set[str]:
    """Register another session's DataFrame as a temp view in ``session`` and return its external plan nodes."""
    global_view_name = f"{name}_{uuid4().hex}"
    df.createGlobalTempView(global_view_name)
    database = session.conf.get("spark.sql.globalTempDatabase")
    session.table(f"{database}.{global_view_name}").createOrReplaceTempView(name)
    session.catalog.dropGlobalTempView(global_view_name)
    return _find_external_plan_nodes(session.table(name))


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    session = fork_session(spark)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _JVM_FUNCTIONS:
        registry.dropFunction(
            session._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session


def _find_external_plan_nodes(query: DataFrame) -> set[str]:
    return set(
        _EXTERNAL_PLAN_NODE_PATTERN.findall(
            query._jdf.queryExecution().analyzed().treeString()
        )
    )


def _prepare(
    session: SparkSession, text: str, period: int, given: set[str]
) -> DataFrame | None:
    """Build a rule's query, or return None if it is invalid or has external plan nodes not listed in ``given``."""
    try:
        # Spark executes commands eagerly, so validate the SQL inside a CTE first, where only queries parse.
        session.sql(
            f"WITH stored_rule AS (\n{text}\n) SELECT 1 FROM stored_rule",
            {"period": period},
        )
        query = session.sql(text, {"period": period})
    except (errors.PySparkException, Py4JJavaError) as error:
        if terminator := _TERMINATOR.search(text):
            return _prepare(session, text[: terminator.start()], period, given)
        log.warning(
            "The rule %r is not a valid query: %s", text, _summarize_error(error)
        )
        return None
    if disallowed_nodes := _find_external_plan_nodes(query) - given:
        log.warning(
            "The rule %r reaches beyond its tables: %s",
            text,
            ", ".join(sorted(disallowed_nodes)),
        )
        return None
    return query


def _count(query: DataFrame) -> int | None:
    """Count rows using a noop write, since ``count()`` would prune columns and hide their evaluation errors."""
    observation = Observation()
    try:
        query.observe(observation, count("*").alias("n")).write.format("noop").mode(
            "append"
        ).save()
    except (errors.PySparkException, Py4JJavaError) as error:
        if not _is_rule_error(error):
            raise
        log.warning("A rule failed while it ran: %s", _summarize_error(error))
        return None
    return observation.get["n"]


def _is_rule_error(error: Exception) -> bool:
    if not isinstance(error, Py4JJavaError):
        return isinstance(error, _RULE_ERROR_TYPES)
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    class_names = {
        java_class.getSimpleName()
        for java_class in (cause.getClass(), cause.getClass().getSuperclass())
    }
    matched_types = class_names & {
        "IllegalFormatException",
        *(error_type.__name__ for error_type in _RULE_ERROR_TYPES),
    }
    return bool(
        matched_types or _RULE_SQLSTATE_PATTERN.search(cause.getMessage() or "")
    )


def _summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]
