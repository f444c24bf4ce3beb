"""A per-key update log as the sink of a streaming aggregation.

Each micro-batch writes the keys it changed, with their new values, under
``batch_id=N``. A replayed batch (after a restart from the checkpoint) overwrites its own
folder with the same rows, so every batch is stored exactly once. The current table is
the latest version of every key; null key parts compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class UpdateLog:
    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """The latest version of every key, in ``columns`` order."""
        log = spark.read.parquet(self.path)
        values = [c for c in columns if c not in self.key]
        latest = log.groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*[F.col(c) if c in self.key else F.col(f"_v.{c}").alias(c) for c in columns])


def start(aggregated: DataFrame, log: UpdateLog, checkpoint: str, name: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start the aggregation in update mode, writing each batch's changed keys to ``log``."""
    writer = (aggregated.writeStream.queryName(name).outputMode("update")
              .foreachBatch(log.write_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
