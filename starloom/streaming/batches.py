"""Write a stream to versioned tables with exactly-once semantics."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame

from starloom.scratch import scratch_step
from starloom.sources.tables import VersionedTable
from starloom.sources.versions import Watermark


def drain(
    stream_df: DataFrame,
    stream_name: str,
    table: VersionedTable,
    load_batch: Callable[[DataFrame, Watermark], object],
) -> None:
    """Call ``load_batch`` on every available micro-batch, then stop.

    The checkpoint is stored with ``table`` under ``stream_name``. After an interruption, Spark
    replays the last batch with the same ID, so ``load_batch`` receives that ID as a watermark to
    pass to its writes. A lost checkpoint raises an error, because batch IDs would restart and new
    batches would be mistaken for replays.
    """
    last_batch_id = table.current().marks.get(stream_name, -1)
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The progress of {stream_name} is behind what {table.location} holds"
            )
        with scratch_step(batch_df.sparkSession):
            load_batch(
                batch_df,
                Watermark(stream_name, batch_id, origin=query_id_future.result()),
            )

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", table.progress_folder(stream_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query_id_future.set_result(query.id)
        query.awaitTermination()
    finally:
        query.stop()
