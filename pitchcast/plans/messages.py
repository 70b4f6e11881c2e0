"""Jobs over the broker topics: decoding, audits, latest snapshots, drift checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast import catalog
from pitchcast.functions.coercion import float_matches, int_matches, iso_timestamp
from pitchcast.operators import decode
from pitchcast.operators.replays import copy_groups
from pitchcast.operators.sequences import previous_row, running_max_before
from pitchcast.plans import sql_fragments as sq
from pitchcast.session import materialize, run_dir

HEADER_PLAYER = "Giocatore"
LATE_AFTER_MS = 30 * 60 * 1000


def whole_millis_between(start: str, end: str):
    """``end - start`` in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000)).cast("long")


def utc_hour(ts: str):
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def team_records(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load(spark, folder, catalog.TEAM_MESSAGES)


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.load(spark, folder, catalog.PLAYER_MESSAGES)


def decode_team_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Club records as typed snapshots: team, matches played, ingest time."""
    return decode.decode_team_records(team_records(spark, folder))


def decode_player_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Player records as typed snapshots: counts, expected values, ingest time."""
    return decode.decode_player_records(player_records(spark, folder))


def _field_outcomes(records: DataFrame, schema, fields: dict[str, str]) -> DataFrame:
    """Per record and field: (topic, field, outcome) with outcome one of
    clean / bad_text / missing / overflow. Each value is parsed once."""
    names = [f.name for f in schema.fields]
    texts = decode.text_fields(records, schema, ["topic"])
    items = []
    for name, kind in fields.items():
        t = F.col(f"_f{names.index(name)}")
        if kind == "int":
            matches, value = int_matches(t), t.try_cast("int")
        else:
            matches, value = float_matches(t), t.try_cast("double")
        outcome = (F.when(t.isNull(), "missing")
                   .when(~matches, "bad_text")
                   .when(value.isNull(), "overflow")
                   .otherwise("clean"))
        items.append(F.struct(F.lit(name).alias("field"), outcome.alias("outcome")))
    return (texts.select("topic", F.explode(F.array(*items)).alias("o"))
            .select("topic", "o.field", "o.outcome"))


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each numeric field fared in decoding, per topic and field."""
    outcomes = _field_outcomes(team_records(spark, folder), decode.TEAM_SCHEMA,
                               {"PG": "int"}).unionByName(
        _field_outcomes(player_records(spark, folder), decode.PLAYER_SCHEMA,
                        {"Reti": "int", "Assist": "int", "xG": "float", "xAG": "float"}))
    return outcomes.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o)
          for o in ("clean", "bad_text", "missing", "overflow")])




def _quarantine_reasons(records: DataFrame, player: bool) -> DataFrame:
    """Each record's first disqualifying reason, from a single parse of its value.

    The parse gives null exactly when the value is not a JSON object; ``tags`` is
    read as raw JSON text and then as a (short) list.
    """
    names = ["Squadra", "@timestamp", "tags"] + (["Giocatore"] if player else [])
    parsed = decode.fields(T.StructType([T.StructField(n, T.StringType()) for n in names]))
    j = F.col("_j")
    staged = records.select("topic", "partition", "offset", "value",
                            F.explode(F.array(parsed)).alias("_j"))
    tags = F.from_json(j["tags"], "array<string>")
    failed = F.coalesce(F.array_contains(tags, decode.PARSE_FAILURE_TAG), F.lit(False))
    reason = (F.when(j.isNull(), "not_json")
              .when(failed, "parse_failure")
              .when(j["Squadra"].isNull(), "no_team")
              .when(iso_timestamp(j["@timestamp"]).isNull(), "no_time"))
    if player:
        reason = (reason.when(j["Giocatore"] == F.lit(HEADER_PLAYER), "header_row")
                  .when(j["Giocatore"].isNull(), "no_player"))
    return staged.select("topic", "partition", "offset", reason.alias("reason"),
                         F.col("value")).where(F.col("reason").isNotNull())


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that can never reach a prediction, with the first reason.

    The quarantined records, raw value included, are written as a table below
    the shared folder; the returned rows are read back from it.
    """
    bad = _quarantine_reasons(team_records(spark, folder), player=False).unionByName(
        _quarantine_reasons(player_records(spark, folder), player=True))
    path = run_dir(spark, "quarantine") + "/records"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "reason")


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent more than once with identical value bytes, per topic."""
    cols = ["topic", "value", "offset", "timestamp"]
    both = team_records(spark, folder).select(*cols).unionByName(
        player_records(spark, folder).select(*cols))
    groups = copy_groups(both, [
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")])
    return groups.select("topic", F.col("value").cast("string").alias("value"), "copies",
                         "first_offset", "last_offset", "first_seen", "last_seen")


def latest_team_played(teams: DataFrame) -> DataFrame:
    """Per club: latest ingest time, matches played then, and snapshot count."""
    latest = (teams.where(F.col("team").isNotNull() & F.col("team_ts").isNotNull())
              .groupBy("team")
              .agg(F.max(F.struct("team_ts", "played")).alias("_l"),
                   F.count(F.lit(1)).alias("snapshots")))
    return latest.select("team", F.col("_l.team_ts").alias("latest_ts"),
                         F.col("_l.played").alias("played"), "snapshots")


def team_latest_played(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known matches played per club, as a standings snapshot."""
    return latest_team_played(decode_team_messages(spark, folder))


def tracked_players(players: DataFrame) -> DataFrame:
    """Player snapshots that name a player and a club and carry a time."""
    return players.where(F.col("player").isNotNull() & F.col("team").isNotNull()
                         & F.col("player_ts").isNotNull()
                         & (F.col("player") != F.lit(HEADER_PLAYER)))


def latest_player_stats(players: DataFrame) -> DataFrame:
    """Latest line per (team, player): the record with the largest time, then
    partition, then offset; plus the number of snapshots."""
    latest = (tracked_players(players).groupBy("team", "player")
              .agg(F.max(F.struct("player_ts", "partition", "offset", "role", "goals",
                                  "assists", "xg", "xag")).alias("_l"),
                   F.count(F.lit(1)).alias("snapshots")))
    return latest.select("team", "player", "_l.role", "_l.goals", "_l.assists", "_l.xg",
                         "_l.xag", "_l.player_ts", "snapshots")


def player_latest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Current season-to-date line of every tracked player and club."""
    return latest_player_stats(decode_player_messages(spark, folder))


_STAMP_SCHEMA = T.StructType([T.StructField("@timestamp", T.StringType())])


def lag_rows(records: DataFrame) -> DataFrame:
    """``topic, timestamp, ingest_ts`` of topic records (batch or stream)."""
    texts = decode.text_fields(records, _STAMP_SCHEMA, ["topic", "timestamp"])
    return texts.select("topic", "timestamp", iso_timestamp("_f0").alias("ingest_ts"))


def hourly_lag(lagged: DataFrame) -> DataFrame:
    """Per topic and UTC hour of broker time: records, largest lag, late records."""
    lag = whole_millis_between("ingest_ts", "timestamp")
    return (lagged.where(F.col("ingest_ts").isNotNull())
            .select("topic", utc_hour("timestamp").alias("hour"), lag.alias("lag_ms"))
            .groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.max("lag_ms").alias("max_lag_ms"),
                 F.count(F.when(F.col("lag_ms") > LATE_AFTER_MS, 1)).alias("late_records")))


def message_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delivery lag per topic between ingest stamp and broker time."""
    return hourly_lag(lag_rows(team_records(spark, folder)).unionByName(
        lag_rows(player_records(spark, folder))))


def late_player_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Player records more than 30 minutes behind the latest time already seen
    in their partition (in offset order).

    The player topic is decoded once into a table below the shared folder;
    the blocked running maximum reads it in two branches.
    """
    players = materialize(
        spark, decode_player_messages(spark, folder).where(F.col("player_ts").isNotNull())
        .select("partition", "offset", "team", "player", "player_ts"), "late_players", "players")
    seen = running_max_before(players, ["partition"], "offset", "player_ts")
    lateness = whole_millis_between("player_ts", "seen_max")
    late = F.col("player_ts") < F.col("seen_max") - F.expr("INTERVAL 30 MINUTES")
    return (seen.where(F.col("seen_max").isNotNull() & late)
            .select("partition", "offset", "team", "player", "player_ts", "seen_max",
                    lateness.alias("lateness_ms")))


def xg_overperformance(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The players scoring most above expected goals on their latest line."""
    latest = latest_player_stats(decode_player_messages(spark, folder))
    excess = (F.col("goals") - F.col("xg")).alias("excess")
    order = [F.col("excess").desc_nulls_last(), F.col("team").asc(), F.col("player").asc()]
    best = latest.select("team", "player", "goals", "xg", excess).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "team", "player", "goals", "xg", "excess")


def team_attack_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per club: sums over its players' latest lines and its latest matches played."""
    latest = latest_player_stats(decode_player_messages(spark, folder))
    totals = latest.groupBy("team").agg(
        F.count(F.lit(1)).alias("players"), F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"), F.sum("xg").alias("xg"),
        F.sum("xag").alias("xag"))
    played = latest_team_played(decode_team_messages(spark, folder)).select("team", "played")
    return totals.join(played, "team", "left")


def played_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Club snapshots whose matches played fall below the previous snapshot."""
    teams = decode_team_messages(spark, folder).where(
        F.col("team").isNotNull() & F.col("team_ts").isNotNull() & F.col("played").isNotNull())
    prev = previous_row(teams, ["team"], ["team_ts", "partition", "offset"], ["played"],
                        block=F.date_trunc("day", "team_ts"))
    return (prev.where(F.col("played") < F.col("prev_played"))
            .select("partition", "offset", "team", "team_ts", "played", "prev_team_ts",
                    "prev_played")
            .withColumnRenamed("prev_team_ts", "prev_ts")
            .select("partition", "offset", "team", "team_ts", "played", "prev_ts",
                    "prev_played"))


def player_stat_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Player snapshots whose goals or assists drop below the previous snapshot."""
    players = tracked_players(decode_player_messages(spark, folder))
    prev = previous_row(players, ["team", "player"], ["player_ts", "partition", "offset"],
                        ["goals", "assists"], block=F.date_trunc("day", "player_ts"))
    dropped = ((F.col("goals") < F.col("prev_goals"))
               | (F.col("assists") < F.col("prev_assists")))
    return (prev.where(F.coalesce(dropped, F.lit(False)))
            .select("partition", "offset", "team", "player", "player_ts", "goals",
                    "prev_goals", "assists", "prev_assists"))


def normal_name(name: str) -> Column:
    """A name without outer white space, in lower case."""
    return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))


def name_variants(names: DataFrame, name: str, count_alias: str) -> DataFrame:
    """Names that differ only by case or surrounding white space.

    ``norm`` is the name with outer white space removed, lower-cased; one row
    per norm with at least two distinct exact spellings.
    """
    return (names.where(F.col(name).isNotNull())
            .select(normal_name(name).alias("norm"), F.col(name))
            .groupBy("norm")
            .agg(F.array_sort(F.collect_set(name)).alias("spellings"),
                 F.count(F.lit(1)).alias(count_alias))
            .where(F.size("spellings") >= 2))


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Club names on the topics that differ only by case or outer white space."""
    names = decode_team_messages(spark, folder).select("team").unionByName(
        decode_player_messages(spark, folder).select("team"))
    return name_variants(names, "team", "records")


def cross_club_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player names seen under two or more clubs on the player topic."""
    players = decode_player_messages(spark, folder).where(
        F.col("player").isNotNull() & F.col("team").isNotNull()
        & (F.col("player") != F.lit(HEADER_PLAYER)))
    return (players.groupBy("player")
            .agg(F.array_sort(F.collect_set("team")).alias("teams"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.size("teams") >= 2))


def distinct_players_per_team_approx(spark: SparkSession, folder: str,
                                     exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct player names per club, plus the exact number of records.

    By default the count is exact and still cheap: the first aggregation keeps
    one row per distinct (club, player) pair, combined map-side before the
    shuffle, and the second counts those pairs per club, so a busy club costs
    no more than its roster. ``exact=False`` uses a HyperLogLog++ sketch of
    fixed size per club instead.
    """
    players = decode_player_messages(spark, folder).where(
        F.col("team").isNotNull() & F.col("player").isNotNull())
    if not exact:
        return players.groupBy("team").agg(
            F.approx_count_distinct("player", rsd).alias("players_estimate"),
            F.count(F.lit(1)).alias("records"))
    pairs = players.groupBy("team", "player").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("team").agg(F.count(F.lit(1)).alias("players_estimate"),
                                     F.sum("_n").cast("long").alias("records"))


# Reference SQL (DuckDB) stating what the jobs above return.

DECODE_TEAM_MESSAGES_SQL = f"""WITH {sq.DECODED_TEAMS}
SELECT "offset", "partition", team, played, team_ts FROM decoded_teams"""

DECODE_PLAYER_MESSAGES_SQL = f"""WITH {sq.DECODED_PLAYERS}
SELECT "offset", "partition", player, role, team, goals, assists, xg, xag, player_ts
FROM decoded_players"""


def _audit_rows(table: str, name: str, kind: str) -> str:
    text = sq.field(name)
    pattern = sq.INT_RE if kind == "int" else sq.FLOAT_RE
    cast = "INTEGER" if kind == "int" else "DOUBLE"
    return f"""
  SELECT topic, '{name}' AS field,
         CASE WHEN {text} IS NULL THEN 'missing'
              WHEN NOT regexp_full_match({text}, '{pattern}') THEN 'bad_text'
              WHEN TRY_CAST({text} AS {cast}) IS NULL THEN 'overflow'
              ELSE 'clean' END AS outcome
  FROM (SELECT topic, {sq.json_object()} AS j FROM {table})"""


COERCION_AUDIT_SQL = f"""WITH outcomes AS (
{_audit_rows('team_messages', 'PG', 'int')}
  UNION ALL {_audit_rows('player_messages', 'Reti', 'int')}
  UNION ALL {_audit_rows('player_messages', 'Assist', 'int')}
  UNION ALL {_audit_rows('player_messages', 'xG', 'float')}
  UNION ALL {_audit_rows('player_messages', 'xAG', 'float')}
)
SELECT topic, field, count(*) AS records,
       count(*) FILTER (WHERE outcome = 'clean') AS clean,
       count(*) FILTER (WHERE outcome = 'bad_text') AS bad_text,
       count(*) FILTER (WHERE outcome = 'missing') AS missing,
       count(*) FILTER (WHERE outcome = 'overflow') AS overflow
FROM outcomes GROUP BY topic, field"""


def _quarantine_rows(table: str, player: bool) -> str:
    tags = "coalesce(list_contains(json_extract_string(j, '$.tags[*]'), '_jsonparsefailure'), false)"
    extra = ""
    if player:
        extra = (f"""WHEN {sq.field('Giocatore')} = 'Giocatore' THEN 'header_row'
              WHEN {sq.field('Giocatore')} IS NULL THEN 'no_player'""")
    return f"""
  SELECT topic, "partition", "offset",
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN {tags} THEN 'parse_failure'
              WHEN {sq.field('Squadra')} IS NULL THEN 'no_team'
              WHEN {sq.iso_ts(sq.field('@timestamp'))} IS NULL THEN 'no_time'
              {extra}
         END AS reason
  FROM (SELECT topic, "partition", "offset", {sq.json_object()} AS j FROM {table})"""


QUARANTINE_BAD_MESSAGES_SQL = f"""SELECT * FROM (
{_quarantine_rows('team_messages', False)}
  UNION ALL {_quarantine_rows('player_messages', True)}
) WHERE reason IS NOT NULL"""

REPLAYED_MESSAGES_SQL = f"""SELECT topic, decode(value) AS value, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       {sq.utc('min(timestamp)')} AS first_seen, {sq.utc('max(timestamp)')} AS last_seen
FROM (SELECT topic, value, "offset", timestamp FROM team_messages
      UNION ALL SELECT topic, value, "offset", timestamp FROM player_messages)
GROUP BY topic, value HAVING count(*) > 1"""

TEAM_LATEST_PLAYED_SQL = f"""WITH {sq.TEAM_LATEST}
SELECT team, latest_ts, played, snapshots FROM team_latest"""

PLAYER_LATEST_STATS_SQL = f"""WITH {sq.PLAYER_LATEST}
SELECT * FROM player_latest"""


def _lag_rows(table: str) -> str:
    return f"""SELECT topic, {sq.utc('timestamp')} AS broker_ts,
         {sq.iso_ts(sq.field('@timestamp'))} AS ingest_ts
  FROM (SELECT topic, timestamp, {sq.json_object()} AS j FROM {table})"""


MESSAGE_LAG_BY_HOUR_SQL = f"""WITH lagged AS (
  SELECT topic, date_trunc('hour', broker_ts) AS hour,
         CAST(floor((epoch_us(broker_ts) - epoch_us(ingest_ts)) / 1000) AS BIGINT) AS lag_ms
  FROM ({_lag_rows('team_messages')} UNION ALL {_lag_rows('player_messages')})
  WHERE ingest_ts IS NOT NULL
)
SELECT topic, hour, count(*) AS records, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 1800000) AS late_records
FROM lagged GROUP BY topic, hour"""

LATE_PLAYER_MESSAGES_SQL = f"""WITH {sq.DECODED_PLAYERS},
seen AS (
  SELECT *, max(player_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM decoded_players WHERE player_ts IS NOT NULL
)
SELECT "partition", "offset", team, player, player_ts, seen_max,
       CAST(floor((epoch_us(seen_max) - epoch_us(player_ts)) / 1000) AS BIGINT) AS lateness_ms
FROM seen WHERE seen_max IS NOT NULL AND player_ts < seen_max - INTERVAL 30 MINUTE"""

XG_OVERPERFORMANCE_SQL = f"""WITH {sq.PLAYER_LATEST},
scored AS (
  SELECT team, player, goals, xg, goals - xg AS excess,
         row_number() OVER (ORDER BY goals - xg DESC NULLS LAST, team ASC, player ASC) AS r
  FROM player_latest
)
SELECT CAST(r AS INTEGER) AS rank, team, player, goals, xg, excess FROM scored WHERE r <= 20"""

TEAM_ATTACK_TOTALS_SQL = f"""WITH {sq.PLAYER_LATEST}, {sq.DECODED_TEAMS}, {sq.TEAM_LATEST_BODY}
SELECT p.team, count(*) AS players, CAST(sum(p.goals) AS BIGINT) AS goals,
       CAST(sum(p.assists) AS BIGINT) AS assists, sum(p.xg) AS xg, sum(p.xag) AS xag,
       any_value(t.played) AS played
FROM player_latest p LEFT JOIN team_latest t ON p.team = t.team
GROUP BY p.team"""

PLAYED_REGRESSIONS_SQL = f"""WITH {sq.DECODED_TEAMS},
ordered AS (
  SELECT *, lag(played) OVER w AS prev_played, lag(team_ts) OVER w AS prev_ts
  FROM decoded_teams
  WHERE team IS NOT NULL AND team_ts IS NOT NULL AND played IS NOT NULL
  WINDOW w AS (PARTITION BY team ORDER BY team_ts, "partition", "offset")
)
SELECT "partition", "offset", team, team_ts, played, prev_ts, prev_played
FROM ordered WHERE played < prev_played"""

PLAYER_STAT_REGRESSIONS_SQL = f"""WITH {sq.DECODED_PLAYERS},
ordered AS (
  SELECT *, lag(goals) OVER w AS prev_goals, lag(assists) OVER w AS prev_assists
  FROM decoded_players
  WHERE player IS NOT NULL AND team IS NOT NULL AND player_ts IS NOT NULL
    AND player <> 'Giocatore'
  WINDOW w AS (PARTITION BY team, player ORDER BY player_ts, "partition", "offset")
)
SELECT "partition", "offset", team, player, player_ts, goals, prev_goals, assists, prev_assists
FROM ordered WHERE goals < prev_goals OR assists < prev_assists"""


def variants_sql(names: str, name: str, count_alias: str) -> str:
    return f"""SELECT {sq.normal_name(name)} AS norm,
       list_sort(list(DISTINCT {name})) AS spellings, count(*) AS {count_alias}
FROM {names} WHERE {name} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {name}) >= 2"""


TEAM_NAME_VARIANTS_SQL = f"""WITH {sq.DECODED_TEAMS}, {sq.DECODED_PLAYERS},
names AS (SELECT team FROM decoded_teams UNION ALL SELECT team FROM decoded_players)
{variants_sql('names', 'team', 'records')}"""

CROSS_CLUB_PLAYERS_SQL = f"""WITH {sq.DECODED_PLAYERS}
SELECT player, list_sort(list(DISTINCT team)) AS teams, count(*) AS records
FROM decoded_players
WHERE player IS NOT NULL AND team IS NOT NULL AND player <> 'Giocatore'
GROUP BY player HAVING count(DISTINCT team) >= 2"""

DISTINCT_PLAYERS_PER_TEAM_SQL = f"""WITH {sq.DECODED_PLAYERS}
SELECT team, count(DISTINCT player) AS players_estimate, count(*) AS records
FROM decoded_players WHERE team IS NOT NULL AND player IS NOT NULL GROUP BY team"""
