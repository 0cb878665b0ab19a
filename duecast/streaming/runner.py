"""Run streaming queries and write their output to upsert tables."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duecast.session import temporary_defaults
from duecast.streaming.upserts import UpsertTable

# Late records are never dropped, so state is never evicted. RocksDB keeps it on disk and checkpoints only its changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes ``updates`` to ``table`` through the ``foreachBatch`` function ``deliver``.

    The checkpoint is stored under the table's path, so a job restarted on the same table resumes where it stopped.
    """

    updates: DataFrame
    deliver: Callable[[DataFrame, int], None]
    table: UpsertTable
    output_mode: str = "update"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or with ``availableNow`` if none is given."""
        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.deliver)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session config when it starts, so these settings are only needed during startup.
        with _start_lock, temporary_defaults(
            self.updates.sparkSession, STATE_STORE_CONFIG
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table's current rows."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()
