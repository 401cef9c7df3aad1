"""Damage deliveries merged as they arrive.

New delivery files in a folder are read as a stream; each micro-batch is merged into the
damage register (newest delivery of each damage wins, nulls included) and published as a
new version. The merge is idempotent, so a batch replayed after a failure publishes the
same register again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.inspections import merge_deliveries
from rivulet.sources.versioned import publish_version, read_newest
from rivulet.specs.register import schema_of


def merge_delivery_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_location: str,
                          available_now: bool = True, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start merging the Parquet delivery files under ``source_dir`` into the damage
    register at ``table_dir``. ``available_now`` processes what is there and stops;
    otherwise the query keeps running."""
    reader = spark.readStream.schema(schema_of("damage"))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    deliveries = reader.parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current, version = read_newest(batch.sparkSession, table_dir)
        publish_version(merge_deliveries(current, batch), table_dir, version)

    writer = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
