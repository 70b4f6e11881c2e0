"""Jobs over the prediction index together with its write log, which says when each document's
snapshot was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast import catalog
from pitchcast.functions.times import utc_date
from pitchcast.operators.leaderboard import leaderboards_by
from pitchcast.operators.prediction_index import (entries, flat_entries, merge_entries,
                                                  with_write_times)
from pitchcast.plans import sql_fragments as sq
from pitchcast.session import run_dir
from pitchcast.sources.versions import current_version, publish_version


def dated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return with_write_times(catalog.load(spark, folder, catalog.PREDICTION_DOCS),
                            catalog.load(spark, folder, catalog.PREDICTION_WRITES))


def compact_documents(docs: DataFrame, root: str) -> DataFrame:
    """Merge documents into the compacted index below ``root`` and switch its readers to the
    result. Documents that it has already taken up change nothing, so a job may hand over the
    whole index or only what is new."""
    fresh = entries(docs)
    known = current_version(docs.sparkSession, root)
    return publish_version(
        merge_entries(fresh if known is None else fresh.unionByName(known)), root)


def compact_prediction_index(spark: SparkSession, folder: str,
                             root: str | None = None) -> DataFrame:
    """Each player's newest goal and assist projection, published as a new table version.

    The compacted index lives below ``root``, by default in a new folder.
    """
    return flat_entries(compact_documents(dated_documents(spark, folder),
                                          root or run_dir(spark, "compact_index")))


def goal_leaderboard_by_snapshot_day(spark: SparkSession, folder: str) -> DataFrame:
    """The goal leaderboard of every day of the season, by the day of the documents' snapshots."""
    docs = dated_documents(spark, folder).withColumn("day", utc_date("snapshot_at"))
    return leaderboards_by(docs, "day", "Giocatore", "prediction_gol", "Reti")


_DATED = """dated AS (
  SELECT d.*, w.snapshot_at, w.seq_no
  FROM prediction_docs d JOIN prediction_writes w ON d.doc_id = w.doc_id
)"""


def _newest(name: str, actual: str, expected: str, prediction: str) -> str:
    return f"""{name} AS (
  SELECT Squadra, Giocatore, timezone('UTC', snapshot_at) AS {name}_at, {actual}, {expected},
         {prediction}
  FROM dated WHERE {prediction} IS NOT NULL AND Giocatore IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Squadra, Giocatore
                             ORDER BY snapshot_at DESC, seq_no DESC) = 1
)"""


COMPACT_PREDICTION_INDEX_SQL = f"""WITH {_DATED},
{_newest('goals', 'Reti', 'xG', 'prediction_gol')},
{_newest('assists', 'Assist', 'xAG', 'prediction_assist')}
SELECT coalesce(g.Squadra, a.Squadra) AS Squadra, coalesce(g.Giocatore, a.Giocatore) AS Giocatore,
       g.goals_at, g.Reti, g.xG, g.prediction_gol, a.assists_at, a.Assist, a.xAG,
       a.prediction_assist
FROM goals g FULL JOIN assists a ON g.Squadra = a.Squadra AND g.Giocatore = a.Giocatore"""

GOAL_LEADERBOARD_BY_SNAPSHOT_DAY_SQL = f"""WITH {_DATED},
used AS (
  SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day, Giocatore AS player,
         prediction_gol AS predicted, Reti AS actual
  FROM dated WHERE prediction_gol IS NOT NULL AND Giocatore IS NOT NULL
),
groups AS (
  SELECT day, player, {sq.median('predicted')} AS median_predicted,
         {sq.median('actual')} AS median_actual
  FROM used GROUP BY day, player
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY median_predicted DESC, player) AS rnk
  FROM groups
),
top_rows AS (SELECT * FROM ranked WHERE rnk <= 10)
SELECT day, CAST(rnk AS INTEGER) AS rank, player, false AS is_other, median_predicted,
       median_actual
FROM top_rows
UNION ALL
SELECT day, NULL, NULL, true, {sq.median('predicted')}, {sq.median('actual')}
FROM used u WHERE NOT EXISTS (SELECT 1 FROM top_rows t WHERE t.day = u.day AND t.player = u.player)
GROUP BY day"""
