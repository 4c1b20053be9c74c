"""Run a streaming query with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from placekin.sinks.revisions import RevisedTables
from placekin.sources.files import listing_in_bulk

# Takes a micro-batch and an idempotency token that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], None]


def run_available_now(
    stream_df: DataFrame,
    store: RevisedTables,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed data in ``stream_df`` to ``batch_handler``, which writes to ``store``.

    If no data has ever arrived, the handler is called with an empty batch so that readers find empty tables.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(batch_df, f"batch-{batch_id}")
        )
    )
    with listing_in_bulk(store.spark):
        writer.start().awaitTermination()
    if not store.revisions():
        batch_handler(store.spark.createDataFrame([], stream_df.schema), "start")
