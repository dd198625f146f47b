"""Streaming sources and sinks shared by the streaming jobs.

Results of stateful streams are written to a changelog table: every
micro-batch writes the rows it updated into its own `batch_id` partition
with dynamic partition overwrite. A batch that is replayed after a failure
rewrites exactly its own partition, so the sink is exactly-once; the current
result is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_lake.operators.cleaning import winner_per_key

BATCH = "batch_id"


def landing_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land under `path`, with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each micro-batch into its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current result of a changelog: for every key, the row of the latest batch."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c != BATCH]
    return winner_per_key(stored, keys, [F.col(BATCH)], "max").select(*cols)


def start_with_state_partitions(writer, state_partitions: int | None):
    """Start a streaming query, fixing how many partitions its state is split into.

    Spark takes the number of state partitions from the session's shuffle
    partition setting when a query first starts and keeps it in the
    checkpoint for the life of the query. The streaming query copies the
    session's settings when it starts, so the setting is changed only around
    `start()`.
    """
    if state_partitions is None:
        return writer.start()
    from commerce_lake.sources.catalog import session_setting

    spark = SparkSession.getActiveSession()
    with session_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        return writer.start()


def await_available(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_available(query_builder, checkpoint: str, writer: Callable[[DataFrame, int], None],
                  output_mode: str = "update", state_partitions: int | None = None) -> None:
    """Run a streaming query over everything available now, then stop.

    Progress is kept in `checkpoint`, so a later run continues with files that
    landed since, and a run that was stopped resumes without reprocessing.
    """
    stream_writer = (query_builder.writeStream.outputMode(output_mode).foreachBatch(writer)
                     .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    await_available(start_with_state_partitions(stream_writer, state_partitions))
