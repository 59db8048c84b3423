"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``commit=<n>`` folder and is committed by publishing a manifest that lists the
table's active folders. An interrupted job therefore leaves the previous snapshot intact, and a job can
overwrite a table that it is reading. Data is never deleted. Concurrent writers are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from loanreach.sources.files import Folder
from loanreach.sources.scratch import empty_table, new_scratch_path

log = logging.getLogger(__name__)

_COMMIT = "commit"

# Number of upserts that can accumulate before they are compacted into one folder.
UPSERTS_PER_COMPACTION = 16


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict
    key: list[str]
    folders: list[str]
    sequence: int | None


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _max_partition_number(names: Iterable[str]) -> int:
    """Return the highest ``n`` among names starting with ``<word>=<n>``, or 0 if none match."""
    return max(
        (int(match[1]) for name in names if (match := re.match(r"\w+=(\d+)", name))),
        default=0,
    )


class StoredTable:
    """A versioned table at ``path``, optionally partitioned or keyed. Only writers need to specify either.

    With a key, ``append`` is a merge-on-read upsert: only changed rows are written; reads return the latest per key.

    For idempotent writes across restarts, pass an increasing ``sequence`` number, which is committed
    atomically with the data, and check ``has_applied`` before each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.key = list(key)
        self._manifests = Folder(spark, f"{path}/_manifests")
        self._latest: _Manifest | None = None

    def exists(self) -> bool:
        return self._current() is not None

    @property
    def sequence(self) -> int | None:
        """The last committed sequence number, if any."""
        manifest = self._current()
        return manifest.sequence if manifest else None

    def has_applied(self, sequence: int) -> bool:
        """Return whether a write with this sequence number or a higher one has been committed."""
        last_sequence = self.sequence
        return last_sequence is not None and sequence <= last_sequence

    def folders(self) -> list[str]:
        """Return the current snapshot's data folders, relative to ``path``. Other data folders can be expired."""
        manifest = self._current()
        return manifest.folders if manifest else []

    def superseded_folders(self) -> list[str]:
        """Return the paths of commits, complete or not, that the current snapshot does not reference."""
        active_commits = {folder.partition("/")[0] for folder in self.folders()}
        all_commits = {
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(f"{_COMMIT}=")
        }
        return [f"{self.path}/{name}" for name in sorted(all_commits - active_commits)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in manifest.folders])
        if manifest.key and len(manifest.folders) > 1:
            values = struct([name for name in schema.names if name not in manifest.key])
            latest_df = df.groupBy(manifest.key).agg(
                max_by(values, col(_COMMIT).cast("long")).alias("newest")
            )
            df = latest_df.select(*manifest.key, "newest.*")
        return df.select(schema.names)

    def create(self, schema: StructType) -> None:
        """Create an empty table."""
        if self.exists():
            raise FileExistsError(f"There is a table at {self.path} already")
        self._publish(schema, [], None)

    def append(self, df: DataFrame, sequence: int | None = None) -> None:
        """Append rows, or upsert them if the table has a key. For upserts, ``df`` must be unique on the key."""
        schema = self._schema_admitting(df)
        if self.key and len(self.folders()) >= UPSERTS_PER_COMPACTION:
            self.replace(self.read())
        self._publish(schema, self.folders() + self._write(df), sequence)

    def replace(self, df: DataFrame, sequence: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df.schema, self._write(df), sequence)

    def prepare(self, df: DataFrame) -> Callable[[], None]:
        """Stage ``df`` without exposing it to readers and return a callback that commits it as a full overwrite."""
        return partial(self._publish, df.schema, self._write(df), None)

    def replace_partitions(self, df: DataFrame, values: Iterable[int]) -> None:
        """Overwrite the given partitions with ``df``. Any of them with no rows in ``df`` become empty."""
        schema = self._schema_admitting(df)
        partition_suffixes = tuple(f"/{self.partition_by}={value}" for value in values)
        new_folders = self._write(df)
        if unexpected_folders := [
            folder for folder in new_folders if not folder.endswith(partition_suffixes)
        ]:
            raise ValueError(
                f"Rows lie outside the partitions to replace: {unexpected_folders}"
            )
        retained_folders = [
            folder
            for folder in self.folders()
            if not folder.endswith(partition_suffixes)
        ]
        self._publish(schema, retained_folders + new_folders, None)

    def _current(self) -> _Manifest | None:
        """Return the latest manifest. Skip the full listing once one is cached, as streams can create many."""
        if self._latest is None:
            if name := max(
                (name for name in self._manifests.names() if name.endswith(".json")),
                default=None,
            ):
                self._latest = self._load(name)
        while self._latest and self._manifests.has(
            name := _manifest_name(self._latest.version + 1)
        ):
            self._latest = self._load(name)
        return self._latest

    def _load(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._manifests.read_text(name)))

    def _schema_admitting(self, df: DataFrame) -> StructType:
        manifest = self._current()
        schema = StructType.fromJson(manifest.schema) if manifest else df.schema
        if schema.simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return schema

    def _write(self, df: DataFrame) -> list[str]:
        commit = Folder(self.spark, self.path).unused_name(
            f"{_COMMIT}=", _max_partition_number(self.folders()) + 1
        )
        df.write.parquet(f"{self.path}/{commit}", partitionBy=self.partition_by)
        if self.partition_by is None:
            return [commit]
        names = Folder(self.spark, f"{self.path}/{commit}").names()
        return [
            f"{commit}/{name}"
            for name in sorted(names)
            if name.startswith(f"{self.partition_by}=")
        ]

    def _publish(
        self, schema: StructType, folders: list[str], sequence: int | None
    ) -> None:
        current_manifest = self._current()
        if current_manifest and sequence is None:
            sequence = current_manifest.sequence
        version = current_manifest.version + 1 if current_manifest else 1
        new_manifest = _Manifest(
            version, schema.jsonValue(), self.key, folders, sequence
        )
        self._manifests.publish_text(
            _manifest_name(version), json.dumps(asdict(new_manifest))
        )


class Outputs:
    """The output folder for a job's tables. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        if folder is None:
            folder = new_scratch_path(spark, "output")
            log.info("No output folder was given, so tables go to %s", folder)
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Outputs":
        return Outputs(self.spark, self.path(name))

    def new_version(self, name: str) -> str:
        """Return the next ``<name>/version=<n>`` path for a non-table artifact, such as a model or a list."""
        return f"{self.path(name)}/version={_max_partition_number(Folder(self.spark, self.path(name)).names()) + 1}"

    def table(
        self, name: str, partition_by: str | None = None, key: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), partition_by, key)
