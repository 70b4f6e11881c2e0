"""Leaderboards and summaries over the prediction index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast import catalog
from pitchcast.operators.leaderboard import leaderboard, top_per_group
from pitchcast.operators.medians import exact_medians
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.messages import name_variants, variants_sql
from pitchcast.session import run_dir

DOC_FIELDS = ["Giocatore", "Ruolo", "Squadra", "Reti", "xG", "prediction_gol", "Assist",
              "xAG", "prediction_assist"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load(spark, folder, catalog.PREDICTION_DOCS)


def goal_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten by median projected goals, with median current goals, plus Other."""
    return leaderboard(documents(spark, folder), "Giocatore", "prediction_gol", "Reti")


def assist_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten by median projected assists, with median current assists, plus Other."""
    return leaderboard(documents(spark, folder), "Giocatore", "prediction_assist", "Assist")


def assist_leaderboard_by_actual(spark: SparkSession, folder: str) -> DataFrame:
    """The older assist panel, ranked by median current assists."""
    return leaderboard(documents(spark, folder), "Giocatore", "prediction_assist", "Assist",
                       rank_by="actual")


def goal_leaderboard_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The goal leaderboard with sketch-estimated medians."""
    return leaderboard(documents(spark, folder), "Giocatore", "prediction_gol", "Reti",
                       exact=False)


def assist_leaderboard_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The assist leaderboard with sketch-estimated medians."""
    return leaderboard(documents(spark, folder), "Giocatore", "prediction_assist", "Assist",
                       exact=False)


def player_median_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per player name: median projected and current goals and assists."""
    docs = documents(spark, folder).where(F.col("Giocatore").isNotNull())
    medians = exact_medians(
        docs, ["Giocatore"],
        {"median_predicted_goals": "prediction_gol", "median_goals": "Reti",
         "median_predicted_assists": "prediction_assist", "median_assists": "Assist"},
        counts={"goal_docs": "median_predicted_goals",
                "assist_docs": "median_predicted_assists"})
    names = docs.select("Giocatore").distinct()
    return (names.join(medians, "Giocatore", "left")
            .select(F.col("Giocatore").alias("player"),
                    F.coalesce("goal_docs", F.lit(0)).alias("goal_docs"),
                    "median_predicted_goals", "median_goals",
                    F.coalesce("assist_docs", F.lit(0)).alias("assist_docs"),
                    "median_predicted_assists", "median_assists"))


def leaderboard_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Per club, its three players with the highest median projected goals."""
    top = top_per_group(documents(spark, folder), "Squadra", "Giocatore", "prediction_gol",
                        "Reti", 3)
    return top.select(F.col("Squadra").alias("team"), "rank",
                      F.col("Giocatore").alias("player"), "median_predicted",
                      "median_actual")


def deduplicate(docs: DataFrame) -> DataFrame:
    """One document per distinct content (all fields but the id, nulls equal)."""
    return (docs.groupBy(*DOC_FIELDS)
            .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
            .select("doc_id", *DOC_FIELDS, "copies"))


def dedup_prediction_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed index documents collapsed, written as a new table."""
    path = run_dir(spark, "dedup_index") + "/documents"
    deduplicate(documents(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def goal_leaderboard_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The goal leaderboard over distinct document contents."""
    return leaderboard(dedup_prediction_docs(spark, folder), "Giocatore", "prediction_gol", "Reti")


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Player names in the index that differ only by case or outer white space."""
    return name_variants(documents(spark, folder).select("Giocatore"), "Giocatore",
                         "documents")


# Reference SQL (DuckDB) stating what the jobs above return.

GOAL_LEADERBOARD_SQL = "WITH " + sq.leaderboard("prediction_docs", "Giocatore",
                                                "prediction_gol", "Reti")
ASSIST_LEADERBOARD_SQL = "WITH " + sq.leaderboard("prediction_docs", "Giocatore",
                                                  "prediction_assist", "Assist")
ASSIST_LEADERBOARD_BY_ACTUAL_SQL = "WITH " + sq.leaderboard(
    "prediction_docs", "Giocatore", "prediction_assist", "Assist",
    order="median_actual DESC NULLS LAST, median_predicted DESC NULLS LAST, player ASC")

PLAYER_MEDIAN_PREDICTIONS_SQL = f"""SELECT Giocatore AS player,
       count(prediction_gol) AS goal_docs,
       {sq.median('prediction_gol')} AS median_predicted_goals,
       {sq.median('Reti')} AS median_goals,
       count(prediction_assist) AS assist_docs,
       {sq.median('prediction_assist')} AS median_predicted_assists,
       {sq.median('Assist')} AS median_assists
FROM prediction_docs WHERE Giocatore IS NOT NULL GROUP BY Giocatore"""

LEADERBOARD_BY_TEAM_SQL = f"""WITH groups AS (
  SELECT Squadra AS team, Giocatore AS player, {sq.median('prediction_gol')} AS median_predicted,
         {sq.median('Reti')} AS median_actual
  FROM prediction_docs WHERE prediction_gol IS NOT NULL AND Giocatore IS NOT NULL
  GROUP BY Squadra, Giocatore
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team
                               ORDER BY median_predicted DESC NULLS LAST, player ASC) AS r
  FROM groups
)
SELECT team, CAST(r AS INTEGER) AS rank, player, median_predicted, median_actual
FROM ranked WHERE r <= 3"""

_FIELDS = ", ".join(DOC_FIELDS)

DEDUP_PREDICTION_DOCS_SQL = f"""SELECT min(doc_id) AS doc_id, {_FIELDS}, count(*) AS copies
FROM prediction_docs GROUP BY {_FIELDS}"""

GOAL_LEADERBOARD_DEDUPLICATED_SQL = (
    f"WITH deduplicated AS (SELECT DISTINCT {_FIELDS} FROM prediction_docs), "
    + sq.leaderboard("deduplicated", "Giocatore", "prediction_gol", "Reti"))

PLAYER_NAME_VARIANTS_SQL = variants_sql("prediction_docs", "Giocatore", "documents")
