"""Records sent more than once with identical bytes, found by one aggregation per topic.

Copies are combined before the shuffle, so a payload moves once per task that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_groups(records: DataFrame, aggs: list) -> DataFrame:
    """Aggregates per (topic, value) over values that occur more than once."""
    return (records.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"), *aggs)
            .where(F.col("copies") > 1))


def first_copies(records: DataFrame) -> DataFrame:
    """Per topic and identical value, only the record with the smallest (partition, offset)."""
    return (records.groupBy("topic", "value")
            .agg(F.min(F.struct("partition", "offset")).alias("first"))
            .select("topic", "value", "first.partition", "first.offset"))
