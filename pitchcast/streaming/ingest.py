"""Feed ingest as a stream: export files arriving in a folder become routed messages.

Routing is a per-line projection (no state), so the streamed result equals the
batch ingest whatever the micro-batch boundaries. The record clock is each
line's ``read_at``, never the processing time, so reruns give identical
values. The checkpoint records which files were read, so a restart reads no
file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast import catalog
from pitchcast.operators.ingest import routed_messages
from pitchcast.session import run_dir
from pitchcast.sources.topics import published_messages

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_stream(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Route every line that has arrived and publish the messages to ``output``:
    unkeyed records in one sub-folder per topic, as the batch ingest stores
    them. The file sink commits each micro-batch exactly once."""
    records = (routed_messages(lines)
               .withColumn("value", F.col("value").cast("binary"))
               .withColumn("key", F.lit(None).cast("binary")))
    query = (records.writeStream.outputMode("append").format("parquet")
             .option("path", output).option("checkpointLocation", checkpoint)
             .partitionBy("topic").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed table as a stream; the published messages once drained."""
    base = run_dir(spark, "ingest_stream")
    path, glob = catalog.stream_location(spark, folder, catalog.FEED_LINES)
    ingest_stream(line_stream(spark, path, glob), base + "/topics", base + "/checkpoint")
    return published_messages(spark, base + "/topics").select(
        "source_file", "line_no", "read_at", "topic", "value")
