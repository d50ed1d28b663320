"""Folding appended observation shards into one log with exactly-once semantics.

Collectors append each batch of observations as a new immutable Parquet shard. Compaction is
a file-source stream into a Parquet sink: the source's checkpoint records which shards were
taken, and the sink's commit log records which output files belong to the log, so shards that
arrive after the start are picked up by the next trigger and a restarted run neither loses nor
repeats a shard. Every row is kept once per occurrence; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clockfix.sources.tables import SGML_LOG_SCHEMA


def append_observations(batch: DataFrame, shards: str) -> None:
    """Append one batch as a new immutable shard (new files; existing ones are never touched)."""
    batch.write.mode("append").parquet(shards)


def compact_observations(spark: SparkSession, shards: str, log: str, checkpoint: str,
                         schema: StructType = SGML_LOG_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every shard not yet compacted, then return the whole compacted log.

    ``shards`` is a folder (or glob) of Parquet shards; ``log`` and ``checkpoint`` are the
    sink and its checkpoint, both on shared storage.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(shards)
    query = (stream.writeStream.format("parquet").option("path", log)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(log)
