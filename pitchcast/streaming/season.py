"""A season as it happens: serve each month with what was learned before it, then learn from it.

Two jobs share a folder of models. Serving follows the feature rows that arrive and scores each
micro-batch with the models published last. Training reads the feature files, fits both models and
publishes them as one new version, so serving takes both up at once and never sees half a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from pitchcast.functions.rates import TARGETS
from pitchcast.functions.times import utc_month
from pitchcast.operators import models, serving
from pitchcast.operators.features import to_dump_format
from pitchcast.session import run_dir
from pitchcast.sources.feature_dump import DUMP_SCHEMA, feature_names
from pitchcast.sources.files import json_scan, ndjson_sink
from pitchcast.sources.versions import current_version, publish_version

DOCUMENT_SCHEMA = ("team_offset long, player_offset long, kind string, month date, player string, "
                   "role string, team string, actual int, expected double, predicted double, "
                   "trained_rows long")


@dataclass(frozen=True)
class SeasonPaths:
    """Where one season's feature rows, training files, models and documents are kept."""

    root: str

    @property
    def arrivals(self) -> str:
        return self.root + "/arrivals"

    @property
    def training_files(self) -> str:
        return self.root + "/training_files"

    @property
    def models(self) -> str:
        return self.root + "/models"

    @property
    def index(self) -> str:
        return self.root + "/index"

    @property
    def checkpoint(self) -> str:
        return self.root + "/checkpoint"


def train_from_files(spark: SparkSession, paths: SeasonPaths) -> None:
    """Fit each target on all training files and publish the models. A target whose rows allow
    no unique fit is left out."""
    rows = feature_names(json_scan(spark, paths.training_files, DUMP_SCHEMA)).select(
        "played", "goals", "assists", "xg", "xag").persist()
    try:
        stats = models.fit_statistics(rows, TARGETS)
        able = [t for t in TARGETS if models.has_unique_fit(stats[t.name])]
        base = run_dir(spark, "season_models")
        for model in models.fit_all(rows, able):
            models.save(model, f"{base}/{model.target.name}")
    finally:
        rows.unpersist()
    table = [(t.name, f"{base}/{t.name}", stats[t.name]["rows"]) for t in able]
    publish_version(spark.createDataFrame(table, "target string, path string, trained_rows long")
                    .coalesce(1), paths.models)


def serve_arrivals(spark: SparkSession, schema, paths: SeasonPaths) -> StreamingQuery:
    """Score feature rows as they arrive, until the returned query is stopped.

    Each micro-batch loads the models that are current then. Its documents go to a folder of
    their own, overwritten if the batch is repeated after a failure.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = current_version(session, paths.models)
        fitted = {r["target"]: r for r in current.collect()} if current is not None else {}
        documents = session.createDataFrame([], DOCUMENT_SCHEMA)
        for t in TARGETS:
            if t.name in fitted:
                model = models.load(fitted[t.name]["path"], t, session)
                documents = documents.unionByName(serving.documents_of_kind(
                    batch, model, [*serving.PAIR, "month"]).withColumn(
                        "trained_rows", F.lit(fitted[t.name]["trained_rows"])))
        documents.write.mode("overwrite").parquet(f"{paths.index}/batch_id={batch_id}")

    arrivals = spark.readStream.schema(schema).parquet(paths.arrivals)
    return (arrivals.writeStream.option("checkpointLocation", paths.checkpoint)
            .foreachBatch(write_batch).start())


def indexed_documents(spark: SparkSession, paths: SeasonPaths) -> DataFrame:
    """All documents served so far."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{paths.index}/*")


def play_season(features: DataFrame, paths: SeasonPaths) -> DataFrame:
    """Let the months of ``features`` (feature rows with ``arrived_at``) arrive one after another
    while serving runs, train after each, and return the documents.

    Only the list of months reaches the driver.
    """
    spark = features.sparkSession
    stored = f"{paths.root}/features"
    features.withColumn("month", utc_month("arrived_at")).drop("arrived_at").withColumn(
        "part", F.date_format("month", "yyyyMM")).write.partitionBy("part").parquet(stored)
    try:
        rows = spark.read.parquet(stored)
    except AnalysisException as empty:  # no feature rows, so no files
        if empty.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    months = [r["part"] for r in rows.select("part").distinct().orderBy("part").collect()]
    query = None
    try:
        for part in months:
            month = rows.where(F.col("part") == part).drop("part")
            month.write.mode("append").parquet(paths.arrivals)
            query = query or serve_arrivals(spark, month.schema, paths)
            query.processAllAvailable()
            ndjson_sink(to_dump_format(month), f"{paths.training_files}/part={part}")
            train_from_files(spark, paths)
    finally:
        if query is not None:
            query.stop()
    return indexed_documents(spark, paths)
