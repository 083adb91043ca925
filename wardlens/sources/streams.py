"""Helpers for reading, starting and awaiting streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# By default, the file source ignores subdirectories and files over a week older than the latest file it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "100000d"}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first, in micro-batches limited by ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **FILE_SOURCE_OPTIONS)
        .parquet(path)
    )


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a query from its checkpoint. Without a trigger interval, process the available input and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
