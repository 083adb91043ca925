"""Base class and shared helpers for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.session import changed_settings, shuffle_partitions
from wardlens.sources.streams import start_stream
from wardlens.sources.tables import Layer

# Defaults for stateful jobs. The session configuration takes precedence.
_STATE_DEFAULTS = {
    # Some jobs must deduplicate arbitrarily late replays, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_STATE_PARTITIONS = 1024


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    The state store compares bytes, so -0.0 and the various NaN bit patterns are normalized first. Spark shuffles
    all duplicates of a row to one task, so each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    double_columns = [name for name, dtype in stream.dtypes if dtype == "double"]
    normalized = stream.withColumns(
        {
            name: F.expr(f"nanvl({name} + 0.0D, double('NaN'))")
            for name in double_columns
        }
    )
    return normalized.mapInArrow(
        deduplicate_batches, normalized.schema.toNullable()
    ).distinct()


class StreamJob:
    """Base class for streaming jobs. The checkpoint and tables share a root so they are moved or deleted together.

    ``every`` is a trigger interval such as ``"15 minutes"``. If omitted, the job processes available input and stops.

    ``state_partitions`` is fixed permanently on the first run, so it is not derived from the available cores.
    It defaults to the session's shuffle partition count, capped at 1024 because every state partition is
    committed in every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = Layer(spark, root)
        self.every = every
        self.state_partitions = state_partitions or min(
            shuffle_partitions(spark), _MAX_STATE_PARTITIONS
        )

    def _keep_current(
        self, aggregates: DataFrame, table_name: str, key: Sequence[str]
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into a table."""
        target = self.tables.table(table_name)
        return self._for_each_batch(
            aggregates, lambda updates, _: target.upsert(updates, key), stateful=True
        )

    def _for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        *,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch of new or updated rows and its batch ID.

        The last micro-batch may be replayed after a restart.
        """

        def persist_and_process(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch: Spark commits its state only if all rows are read, and recomputes it per action.
            batch.persist().count()
            try:
                batch_fn(batch, batch_id)
            finally:
                batch.unpersist()

        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writer = stream.writeStream.outputMode("update").foreachBatch(
            persist_and_process if stateful else batch_fn
        )
        # A streaming query copies the session configuration when it starts.
        with changed_settings(self.spark, settings if stateful else {}):
            return start_stream(writer, f"{self.root}/checkpoint", self.every)
