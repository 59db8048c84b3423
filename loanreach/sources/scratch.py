"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanreach.session import is_local
from loanreach.sources.files import Folder

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_fallback_folder()


@cache
def _get_local_fallback_folder() -> str:
    """Return a temporary folder to use as shared storage in local mode, without modifying the session."""
    return f"file://{tempfile.mkdtemp(prefix='loanreach-')}"


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/loanreach/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID to simplify cleanup."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. DataFrames that depend on it are invalid afterwards."""
    with Folder(spark, _application_folder(spark)).temporary_subfolder() as folder:
        token = _SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_FOLDER.reset(token)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a ``scratch_space``. Its result must not depend on data that it materializes."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and avoid recomputation.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics, so
    size estimates don't compound across iterations of a job.
    """
    spark = df.sparkSession
    path = f"{_SCRATCH_FOLDER.get() or _application_folder(spark)}/work-{uuid4().hex}"
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as config or counts, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
