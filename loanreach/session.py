"""Helpers for creating Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "loanreach") -> SparkSession.Builder:
    """Return a builder with the project's default config. Master and resource sizing are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def fork_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config, whose temp views and config changes are isolated from the caller.

    Use one for every ``Observation``: a session that has used one can't be serialized, which fitted models require.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # A builder can leave application-level configs on a session; those can't be set at runtime.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. Each action inherits the caller's job group and scratch space.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
