"""Starting file streams and running them until the input present is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.tables import table_path, table_schema

# New files taken per micro-batch: large enough that a batch keeps a cluster
# busy, small enough that a backlog is worked off in several published steps.
FILES_PER_BATCH = 64


def read_stream(spark: SparkSession, root: str, table: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of a table's rows; each micro-batch takes up to ``files_per_batch`` new files.

    A table stored as a folder is streamed as that folder. A table stored as
    a single file is streamed from its parent folder, filtered to its name,
    because a file stream watches folders.
    """
    path = table_path(root, table)
    name = path.rsplit("/", 1)[-1]
    reader = (spark.readStream.schema(table_schema(spark, root, table))
              .option("maxFilesPerTrigger", files_per_batch))
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return reader.option("pathGlobFilter", name).parquet(path.rsplit("/", 1)[0] or "/")
    return reader.parquet(path)


def run_until_caught_up(writer, timeout_s: float | None = None):
    """Start a stream writer with an available-now trigger and wait for it.

    The query processes everything present when it starts, in as many
    micro-batches as the source's limits ask for, then stops. Run it on a
    schedule, or switch the trigger to processing time, to follow new files.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
    return query
