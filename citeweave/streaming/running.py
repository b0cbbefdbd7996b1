"""Helpers for starting streaming queries and processing micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citeweave.runtime import materialize, scratch_scope, session_setting

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Takes a micro-batch and its label. A replayed batch reuses its label, which makes stored table writes idempotent.
BatchHandler = Callable[[DataFrame, str], None]


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a checkpointed query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame, handler: BatchHandler, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` and then drops that batch's scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch-{batch_id}")

    return start(stream.writeStream.foreachBatch(process_batch), folder, every)


def start_deduplicated_stream(
    changes: DataFrame, handler: BatchHandler, folder: str, every: str | None
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but deduplicate the stream by ``change_id``.

    There is no watermark, since changes may arrive arbitrarily late, so the state retains every id.
    It is stored off-heap in RocksDB.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Evaluate the batch exactly once so its state is committed, even if the handler skips or rereads it.
        handler(materialize(batch_df), batch_label)

    with session_setting(changes.sparkSession, STATE_STORE, ROCKSDB):
        return start_foreach_batch(
            changes.dropDuplicates(["change_id"]), process_batch, folder, every
        )
