"""Tables that are replaced as a whole while others read them.

Each version is written to a folder of its own and then entered in a log beside it. Readers take
the last version in the log, so they never see a half-written table, a failed write leaves the
current version in place, and a job that began on an older version can finish on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.sources.files import if_written

_LOG_SCHEMA = "version long, path string"


def _last(spark: SparkSession, root: str) -> tuple[int, str | None]:
    log = if_written(lambda: spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/log"))
    if log is None:
        return 0, None
    row = log.orderBy(F.desc("version")).first()
    return (row["version"], row["path"]) if row else (0, None)


def current_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as last published below ``root``, or None before the first version."""
    _, path = _last(spark, root)
    return None if path is None else spark.read.parquet(path)


def publish_version(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` as the next version, switch readers to it and return it. One writer at a
    time; ``table`` may be made from the current version."""
    spark = table.sparkSession
    version, _ = _last(spark, root)
    path = f"{root}/data/{version + 1}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    (spark.createDataFrame([(version + 1, path)], _LOG_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root}/log"))
    return spark.read.parquet(path)
