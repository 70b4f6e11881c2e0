"""Names and readers of the tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAT_PAGES = "stat_pages"
FEED_LINES = "feed_lines"
TEAM_MESSAGES = "team_messages"
PLAYER_MESSAGES = "player_messages"
FEATURE_DUMP = "feature_dump"
PREDICTION_DOCS = "prediction_docs"
PREDICTION_WRITES = "prediction_writes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a file stream over table ``name`` should look: ``(path, file_glob)``.

    A table stored as one file is followed by watching ``folder`` for that file
    name (a file stream needs a folder); a table stored as a folder of part
    files is followed as that folder.
    """
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    as_one_file = all(f.rstrip("/").endswith("/" + name + ".parquet") for f in files)
    if as_one_file:
        return folder, f"{name}.parquet"
    return path, None
