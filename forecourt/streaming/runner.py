"""Run streaming queries with their checkpoints and state stored in the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.sources.scratch import ScratchSpace
from forecourt.sources.warehouse import Warehouse

# These queries must never evict keys, so state is kept on disk rather than on the executor heap.
# Only each batch's changelog is uploaded, and row count tracking is disabled to avoid extra reads.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Start the warehouse's streaming query called `name`, or resume it from its checkpoint.

    By default it processes all available input and stops. If `every` is an interval such as
    "5 minutes", it keeps running with that processing-time trigger.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_default_conf(warehouse.spark, STATE_STORE_SETTINGS):
        return writer.start(
            queryName=f"{warehouse.name}_{name}",
            checkpointLocation=warehouse.path("checkpoints", name),
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def create_parquet_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet append writer. The file sink's metadata log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def create_foreach_batch_writer(
    updates_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's new or updated rows to `batch_handler`.

    Spark replays the last batch after a failure, so `batch_handler` must be idempotent. The rows
    are staged first so that they can be reread and Spark can plan joins using their actual size.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            batch_handler(scratch.stage(batch_df))
        warehouse.discard_superseded()

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{path}/micro_batch={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that `append_batch` wrote to a directory."""
    return spark.read.parquet(path).drop("micro_batch")


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies them on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
