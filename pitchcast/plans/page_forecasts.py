"""From stored stat pages to projections in one run.

The tables of each page are exported as feed files, ingested into the two topics and decoded, as
if the feeds had been shipped from elsewhere. Each record carries its page and row, and a player
is joined only to the clubs of his own page. So a page's projections depend on nothing but that
page and the season models, and pages may be added in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.coercion import utc_iso_text
from pitchcast.functions.rates import TARGETS, per_match_rate
from pitchcast.operators import serving
from pitchcast.operators.decode import decode_player_records, decode_team_records
from pitchcast.operators.extraction import (PLAYER_FIELDS, PLAYER_TABLE, TEAM_TABLE, player_table,
                                            team_table)
from pitchcast.operators.ingest import (PLAYER_FEED_SUFFIX, ROUTES, TEAM_FEED_SUFFIX,
                                        routed_messages)
from pitchcast.operators.models import FittedModel
from pitchcast.plans import sql_fragments as sq
from pitchcast.plans.extraction import pages
from pitchcast.plans.training import train_season_models
from pitchcast.session import materialize, run_dir
from pitchcast.sources.files import feed_file_lines, ndjson_sink
from pitchcast.sources.html_tables import table_rows
from pitchcast.sources.topics import published_messages, topic_folder_sink
from pitchcast.streaming.serving import load_models

# Where a record comes from: fields that its feed line has besides the feed's own.
PLACE = ["page_id", "row_index"]
ROW_KEYS = ["page_id", "team_row", "player_row"]


def export_feeds(stored_pages: DataFrame, path: str) -> None:
    """Write the club and the player table of all pages as two feeds below ``path``."""
    spark = stored_pages.sparkSession
    rows = materialize(spark, table_rows(stored_pages, [TEAM_TABLE, PLAYER_TABLE]),
                       "page_forecasts", "rows")
    fetched = stored_pages.select("page_id", utc_iso_text("fetched_at").alias("@timestamp"))
    for table_id, clean, names, feed in (
            (TEAM_TABLE, team_table, {"team": "Squadra", "played": "PG"}, TEAM_FEED_SUFFIX),
            (PLAYER_TABLE, player_table, PLAYER_FIELDS, PLAYER_FEED_SUFFIX)):
        table = clean(rows.where(F.col("table_id") == table_id)).withColumnsRenamed(names)
        ndjson_sink(table.join(fetched, "page_id"), f"{path}/{feed}")


def ingest_feeds(spark: SparkSession, feeds: str, topics: str) -> DataFrame:
    """Publish the feed files' lines to their topics and return the published records."""
    lines = feed_file_lines(spark, f"{feeds}/{TEAM_FEED_SUFFIX}", f"{feeds}/{PLAYER_FEED_SUFFIX}")
    topic_folder_sink(routed_messages(lines), topics)
    return published_messages(spark, topics)


def page_features(records: DataFrame) -> DataFrame:
    """Feature rows that pair each player with the clubs of the same name on the same page."""
    def row(name: str) -> Column:
        return F.col("row_index").cast("int").alias(name)

    page = F.col("page_id").cast("long").alias("page_id")
    teams = decode_team_records(records.where(F.col("topic") == ROUTES["squadre"]), [], PLACE)
    players = decode_player_records(records.where(F.col("topic") == ROUTES["giocatori"]), [],
                                    PLACE)
    joined = teams.select(page, row("team_row"), "team", "played").join(
        players.select(page, row("player_row"), "team", "player", "role", "goals", "assists",
                       "xg", "xag"), ["page_id", "team"])
    return joined.withColumns({t.rate: per_match_rate(t.expected, "played") for t in TARGETS})


def forecast_features(features: DataFrame, goal_model: FittedModel,
                      assist_model: FittedModel) -> DataFrame:
    """Both projections beside each feature row; null where an input is null."""
    return features.select(*ROW_KEYS, "team", "played", "player", "role", "goals", "assists", *(
        m.predict(m.target.actual, m.target.rate).alias(m.target.prediction)
        for m in (goal_model, assist_model)))


def forecast_from_pages(spark: SparkSession, folder: str, models_dir: str | None = None,
                        index: str | None = None) -> DataFrame:
    """Project season goals and assists for every player on the stored pages.

    Without ``models_dir``, the season models are first trained on the folder's feature dump.
    The projections are appended as documents to ``index``, by default in a new folder.
    """
    base = run_dir(spark, "page_forecasts")
    if models_dir is None:
        models_dir = f"{base}/models"
        train_season_models(spark, folder, models_dir)
    export_feeds(pages(spark, folder), f"{base}/feeds")
    records = ingest_feeds(spark, f"{base}/feeds", f"{base}/topics")
    features = materialize(spark, page_features(records), "page_forecasts", "features")
    fitted = load_models(models_dir)
    documents = serving.documents(features, *fitted, keys=ROW_KEYS)
    serving.index_documents(documents, ROW_KEYS).write.mode("append").parquet(
        index or f"{base}/index")
    return forecast_features(features, *fitted)


def forecast_sql(teams: str, players: str) -> str:
    """The projections from clean club and player tables, which DuckDB cannot read from pages."""
    return f"""WITH {sq.DUMP_ROWS}, {sq.dump_model('goals', 'goals', 'xg')},
{sq.dump_model('assists', 'assists', 'xag')},
clubs AS (SELECT page_id, row_index, team, {sq.guarded_int('played')} AS played FROM {teams}),
squad AS (
  SELECT page_id, row_index, team, player, role, {sq.guarded_int('goals')} AS goals,
         {sq.guarded_int('assists')} AS assists, {sq.guarded_float('xg')} AS xg,
         {sq.guarded_float('xag')} AS xag
  FROM {players}
)
SELECT c.page_id, c.row_index AS team_row, s.row_index AS player_row, c.team, c.played, s.player,
       s.role, s.goals, s.assists,
       g.b0 + g.w1 * s.goals + g.w2 * {sq.rate('s.xg', 'c.played')} AS predicted_goals,
       a.b0 + a.w1 * s.assists + a.w2 * {sq.rate('s.xag', 'c.played')} AS predicted_assists
FROM clubs c JOIN squad s ON c.page_id = s.page_id AND c.team = s.team, goals_model g,
     assists_model a"""
