"""Stream Parquet files from an input directory and process each micro-batch exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.scaling.scratch import create_scratch_folder, scratch_scope
from closebook.schemas import Schema, to_ddl
from closebook.sources.store import TableStore

BatchHandler = Callable[[DataFrame], None]

_LAST_BATCH = "last_batch"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream of the existing and newly arriving Parquet files in `input_dir`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(input_dir)


def replay_table(
    spark: SparkSession, path: str, schema: Schema, batches: int = 3
) -> DataFrame:
    """Replay a stored table in approximately `batches` micro-batches to backfill a streaming job.

    A table with too few files to stream in place is first copied to a scratch directory as smaller files.
    """
    df = spark.read.schema(to_ddl(schema)).parquet(path)
    if len(df.inputFiles()) < batches:
        rows_per_file = math.ceil(
            df.count() / (batches * max(df.rdd.getNumPartitions(), 1))
        )
        path = f"{create_scratch_folder(spark)}/inbox"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(to_ddl(schema)).parquet(path)
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / batches)
    )


def start(
    stream: DataFrame,
    handler: BatchHandler,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `handler` on each micro-batch in a single transaction.

    The query triggers at the interval `every` (e.g. `1 minute`), or stops once caught up if no interval is given.
    Spark may replay the last batch after a restart; it is skipped if already committed. The checkpoint is
    kept in the store, so each stream needs its own store.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(_LAST_BATCH, -1):
            with scratch_scope(store.spark), store.transaction():
                handler(batch_df)
                store.notes[_LAST_BATCH] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    return writer.start(checkpointLocation=str(store.root / "_stream"))


def process_available_batches(
    stream: DataFrame, handler: BatchHandler, store: TableStore
) -> None:
    """Process all available data and return. The job's tables are created even if there is no input."""
    start(stream, handler, store).awaitTermination()
    if _LAST_BATCH not in store.notes:
        with store.transaction():
            handler(store.spark.createDataFrame([], stream.schema))
