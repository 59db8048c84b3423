"""Run streaming jobs with exactly-once writes to stored tables.

On restart, Spark replays the in-progress micro-batch with the same rows and epoch ID. Each table commits
the epoch ID atomically with the data, so a replayed micro-batch is not written twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanreach.session import fork_session, is_local
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import empty_table, scratch_space
from loanreach.sources.store import Outputs, StoredTable

FILES_PER_BATCH = 1_000
POLL_INTERVAL = "10 seconds"

_BEFORE_FIRST_BATCH = -1

# State store defaults. Values set in the caller's session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamFlow:
    """A streaming DataFrame and its sink table. The checkpoint is stored under the table's path.

    By default, each micro-batch is appended, or upserted if the table is keyed. A custom ``store`` callback receives
    the micro-batch and epoch ID instead; its last step must write to the table with that ID as the ``sequence``.
    """

    rows: DataFrame
    table: StoredTable
    store: Callable[[DataFrame, int], None] | None = None
    output_mode: str = "update"

    def take(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write a micro-batch unless it was already committed before a restart."""
        if self.table.has_applied(epoch_id):
            # The micro-batch must still be evaluated so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(self.table.spark):
            (self.store or self.table.append)(batch_df, epoch_id)


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state stores, so the default of 200 is too high for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    session = fork_session(spark)
    for key, value in defaults.items():
        session.conf.set(key, spark.conf.get(key, value))
    return session


class StreamRun:
    """The inputs, outputs and trigger settings for one run of a streaming job, using a dedicated session."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int,
        follow: bool,
    ):
        self.inputs = Inputs(_create_streaming_session(spark), data_dir)
        self.outputs = Outputs(spark, output_dir)
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
        )

    def stream(self, table_name: str) -> DataFrame:
        return self.inputs.stream(table_name, self._files_per_batch)

    def run(self, *flows: StreamFlow) -> None:
        """Run flows concurrently until they terminate. If one fails, stop the others.

        On success, every sink table exists, even if no input has arrived yet.
        """
        active_queries = []
        try:
            for flow in flows:
                writer = flow.rows.writeStream.option(
                    "checkpointLocation", f"{flow.table.path}/_checkpoint"
                )
                writer = writer.outputMode(flow.output_mode).trigger(**self._trigger)
                active_queries.append(writer.foreachBatch(flow.take).start())
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        for flow in flows:
            if not flow.table.exists():
                flow.take(
                    empty_table(self.inputs.spark, flow.rows.schema),
                    _BEFORE_FIRST_BATCH,
                )
