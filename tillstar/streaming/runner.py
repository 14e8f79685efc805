"""Helpers for writing a stream to a warehouse and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.params import ParameterError, require_at_least
from tillstar.schema import Table
from tillstar.session import clone_session, get_shuffle_partitions
from tillstar.sources.files import HadoopFileSystem, without_wildcards
from tillstar.sources.scratch import ScratchDir, get_current_scratch_dir, scratch_scope
from tillstar.sources.tables import open_warehouse
from tillstar.sources.warehouse import Transaction, Warehouse

DEFAULT_REPLAY_BATCHES = 3

StreamConsumer = Callable[[DataFrame], DataStreamWriter]


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that commits the changes made by ``process_batch`` exactly once per micro-batch.

    The caller sets the trigger and starts the writer. The batch ID is committed along with the tables,
    so an already committed batch that Spark retries after a failure is skipped. The checkpoint is
    stored inside the warehouse to keep the two in sync.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Evaluating an aggregated batch updates Spark's state store, so materialize it once, even on a retry.
            df = (
                batch_df
                if output_mode == "append"
                else get_current_scratch_dir(warehouse.spark).keep(batch_df)
            )
            warehouse.commit(
                f"{name} batch {batch_id}",
                lambda txn: (
                    process_batch(txn, df) if txn.claim_batch(name, batch_id) else None
                ),
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def replay(
    df: DataFrame,
    arrival_order: Column,
    consumer: StreamConsumer,
    batches: int = DEFAULT_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> None:
    """Replay all rows of ``df``, unchanged, through a streaming job for backfilling or testing.

    The rows are split into ``batches`` of roughly equal size by the numeric ``arrival_order`` column, then moved
    one batch at a time into a directory that the consumer reads as a stream. The query stops after each
    batch and resumes from its checkpoint for the next, like a scheduled streaming job.

    Spark keeps one state store per shuffle partition; set ``state_partitions`` to use fewer when the state is small.
    """
    require_at_least(1, batches=batches)
    with_arrival = df.withColumn("_arrival", arrival_order.cast("double"))
    boundaries = with_arrival.approxQuantile(
        "_arrival", [i / batches for i in range(batches)], 0.01
    )[1:]
    batch_number = sum(
        ((F.col("_arrival") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    replay_batches(
        with_arrival.select(*df.columns, batch_number.alias("batch")),
        consumer,
        state_partitions,
    )


def replay_batches(
    df: DataFrame, consumer: StreamConsumer, state_partitions: int | None = None
) -> None:
    """Like :func:`replay`, but split ``df`` by its ``batch`` column, which is not passed to the consumer."""
    spark = df.sparkSession
    with ScratchDir(spark) as scratch:
        staging_dir = scratch.new_path("waiting")
        source_dir = scratch.new_path("feed")
        df.write.partitionBy("batch").parquet(staging_dir)
        fs = HadoopFileSystem(spark, source_dir)
        fs.make_folder(source_dir)
        num_partitions = state_partitions or get_shuffle_partitions(spark)
        reader = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ).readStream
        stream = reader.schema(df.drop("batch").schema).parquet(
            without_wildcards(source_dir), recursiveFileLookup=True
        )
        writer = consumer(stream).trigger(availableNow=True)
        for batch_number in sorted(
            int(partition_dir.rpartition("=")[2])
            for partition_dir in fs.children(staging_dir)
        ):
            fs.move(
                f"{staging_dir}/batch={batch_number}", f"{source_dir}/{batch_number}"
            )
            writer.start().awaitTermination()


def open_replay_warehouse(
    spark: SparkSession, warehouse_dir: str | None, table: Table
) -> Warehouse:
    """Open the target warehouse for a replay. Raise if ``table`` already exists, to avoid double-counting rows."""
    warehouse = open_warehouse(spark, warehouse_dir)
    if warehouse.snapshot().has(table):
        raise ParameterError(
            f"the warehouse at {warehouse.root} already has the table {table.name}"
        )
    return warehouse


def ingestion_time() -> Column:
    """Return the ``arrival_order`` column for replaying sales lines in ingestion order."""
    return F.unix_micros("ingested_at")
