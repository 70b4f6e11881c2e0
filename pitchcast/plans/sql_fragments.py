"""Shared pieces of the DuckDB reference queries that state what the jobs return.

The reference queries run over the same tables registered as views under their
own names. They restate each rule independently of the Spark code: JSON
decoding, coercion, the interval join, exact medians, closed-form least
squares. Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

INT_RE = "[0-9]+"
FLOAT_RE = r"[0-9]+(\.[0-9]+)?"
TS_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
         r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
ZONE_RE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def field(name: str, doc: str = "j") -> str:
    """Text of a top-level JSON key (null when absent or JSON null)."""
    return f"""json_extract_string({doc}, '$."{name}"')"""


def guarded_int(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{INT_RE}') "
            f"THEN TRY_CAST({text} AS INTEGER) ELSE 0 END")


def guarded_float(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{FLOAT_RE}') "
            f"THEN TRY_CAST({text} AS DOUBLE) ELSE 0.0 END")


def iso_ts(text: str) -> str:
    zoned = f"CASE WHEN regexp_matches({text}, '{ZONE_RE}') THEN {text} ELSE {text} || 'Z' END"
    return (f"CASE WHEN regexp_full_match({text}, '{TS_RE}') "
            f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END")


def utc(col: str) -> str:
    """A stored timestamp as a UTC wall-clock value."""
    return f"timezone('UTC', {col})"


def normal_name(name: str) -> str:
    return f"lower(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'))"


def json_object(value_col: str = "value") -> str:
    v = f"decode({value_col})"
    return f"CASE WHEN json_valid({v}) AND json_type({v}) = 'OBJECT' THEN {v} END"


def decoded_teams(src: str = "team_messages", name: str = "decoded_teams") -> str:
    """CTEs decoding club records of ``src`` into ``name``."""
    return f"""
{name}_docs AS (
  SELECT "offset", "partition", {json_object()} AS j FROM {src}
),
{name} AS (
  SELECT "offset", "partition", {field('Squadra')} AS team,
         {guarded_int(field('PG'))} AS played,
         {iso_ts(field('@timestamp'))} AS team_ts
  FROM {name}_docs
)"""


def decoded_players(src: str = "player_messages", name: str = "decoded_players") -> str:
    """CTEs decoding player records of ``src`` into ``name``."""
    return f"""
{name}_docs AS (
  SELECT "offset", "partition", {json_object()} AS j FROM {src}
),
{name} AS (
  SELECT "offset", "partition", {field('Giocatore')} AS player, {field('Ruolo')} AS role,
         {field('Squadra')} AS team,
         {guarded_int(field('Reti'))} AS goals, {guarded_int(field('Assist'))} AS assists,
         {guarded_float(field('xG'))} AS xg, {guarded_float(field('xAG'))} AS xag,
         {iso_ts(field('@timestamp'))} AS player_ts
  FROM {name}_docs
)"""


DECODED_TEAMS = decoded_teams()
DECODED_PLAYERS = decoded_players()


def rate(expected: str, played: str) -> str:
    return f"CAST({expected} AS DOUBLE) / (CAST({played} AS DOUBLE) + CAST(0.000001 AS DOUBLE))"


def label(actual: str, expected: str, played: str) -> str:
    p = f"CAST({played} AS DOUBLE)"
    return (f"(CAST({actual} AS DOUBLE) + (CAST({expected} AS DOUBLE) / NULLIF({p}, 0.0))"
            f" * (38.0 - {p}))")


def features_from(teams: str, players: str) -> str:
    """Interval join of two decoded relations with rates."""
    return f"""
  SELECT t."offset" AS team_offset, p."offset" AS player_offset, t.team, t.played, t.team_ts,
         p.player, p.role, p.goals, p.assists, p.xg, p.xag, p.player_ts,
         {rate('p.xg', 't.played')} AS xg_per_match,
         {rate('p.xag', 't.played')} AS xag_per_match,
         p."partition" AS player_partition
  FROM {teams} t JOIN {players} p
    ON t.team = p.team AND p.player_ts >= t.team_ts
   AND p.player_ts <= t.team_ts + INTERVAL 10 SECOND"""


FEATURES = f"""{DECODED_TEAMS},{DECODED_PLAYERS},
features AS ({features_from('decoded_teams', 'decoded_players')}
)"""

FEATURE_COLUMNS = ("team_offset, player_offset, team, played, team_ts, player, role, goals, "
                   "assists, xg, xag, player_ts, xg_per_match, xag_per_match")

PLAYER_LATEST = f"""{DECODED_PLAYERS},
tracked AS (
  SELECT * FROM decoded_players
  WHERE player IS NOT NULL AND team IS NOT NULL AND player_ts IS NOT NULL
    AND player <> 'Giocatore'
),
latest_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, player
                               ORDER BY player_ts DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY team, player) AS snapshots
  FROM tracked
),
player_latest AS (
  SELECT team, player, role, goals, assists, xg, xag, player_ts, snapshots
  FROM latest_ranked WHERE rn = 1
)"""

TEAM_LATEST_BODY = """
team_known AS (
  SELECT * FROM decoded_teams WHERE team IS NOT NULL AND team_ts IS NOT NULL
),
team_last AS (SELECT team, max(team_ts) AS latest_ts FROM team_known GROUP BY team),
team_latest AS (
  SELECT k.team, l.latest_ts, max(k.played) FILTER (WHERE k.team_ts = l.latest_ts) AS played,
         count(*) AS snapshots
  FROM team_known k JOIN team_last l ON k.team = l.team GROUP BY k.team, l.latest_ts
)"""

TEAM_LATEST = f"""{DECODED_TEAMS},{TEAM_LATEST_BODY}"""


def median(col: str) -> str:
    """Exact median: the mean of the two middle values for even counts."""
    lst = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    n = f"len({lst})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE "
            f"(CAST({lst}[({n} + 1) // 2] AS DOUBLE) + CAST({lst}[{n} // 2 + 1] AS DOUBLE)) / 2 END")


def leaderboard(rows: str, key: str, predicted: str, actual: str,
                order: str = "median_predicted DESC NULLS LAST, player ASC",
                k: int = 10) -> str:
    """Top-k groups by median plus one Other row over the remaining rows."""
    return f"""
used AS (
  SELECT {key} AS player, {predicted} AS predicted, {actual} AS actual
  FROM {rows} WHERE {key} IS NOT NULL AND {predicted} IS NOT NULL
),
groups AS (
  SELECT player, {median('predicted')} AS median_predicted, {median('actual')} AS median_actual
  FROM used GROUP BY player
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {order}) AS rnk FROM groups
),
top_rows AS (
  SELECT CAST(rnk AS INTEGER) AS rank, player, false AS is_other, median_predicted, median_actual
  FROM ranked WHERE rnk <= {k}
),
other_rows AS (
  SELECT CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS player, true AS is_other,
         {median('predicted')} AS median_predicted, {median('actual')} AS median_actual
  FROM used WHERE player NOT IN (SELECT player FROM top_rows)
  HAVING count(*) > 0
)
SELECT * FROM top_rows UNION ALL SELECT * FROM other_rows"""


def ols(rows: str, x1: str, x2: str, y: str, keys: str = "") -> str:
    """Closed-form least squares with intercept from population covariances. ``keys`` are
    columns, each with a comma after it, for a query that goes on to group by them."""
    return f"""
  SELECT {keys}
    (covar_pop({x1},{y}) * var_pop({x2}) - covar_pop({x2},{y}) * covar_pop({x1},{x2}))
      / (var_pop({x1}) * var_pop({x2}) - covar_pop({x1},{x2}) * covar_pop({x1},{x2})) AS w1,
    (covar_pop({x2},{y}) * var_pop({x1}) - covar_pop({x1},{y}) * covar_pop({x1},{x2}))
      / (var_pop({x1}) * var_pop({x2}) - covar_pop({x1},{x2}) * covar_pop({x1},{x2})) AS w2,
    avg({y}) AS my, avg({x1}) AS m1, avg({x2}) AS m2, count(*) AS n
  FROM {rows}"""


DUMP_ROWS = """
dump AS (
  SELECT file_name, line_no,
         json_extract_string(line, '$."Squadra"') AS team,
         TRY_CAST(json_extract(line, '$."PG"') AS BIGINT) AS played,
         json_extract_string(line, '$."Giocatore"') AS player,
         TRY_CAST(json_extract(line, '$."Reti"') AS BIGINT) AS goals,
         TRY_CAST(json_extract(line, '$."Assist"') AS BIGINT) AS assists,
         TRY_CAST(json_extract(line, '$."xG"') AS DOUBLE) AS xg,
         TRY_CAST(json_extract(line, '$."xAG"') AS DOUBLE) AS xag
  FROM feature_dump
)"""


def dump_model(target: str, actual: str, expected: str) -> str:
    """Coefficients of one target fitted on the dump rows."""
    return f"""
{target}_train AS (
  SELECT CAST({actual} AS DOUBLE) AS x1, {rate(expected, 'played')} AS x2,
         {label(actual, expected, 'played')} AS y
  FROM dump WHERE {actual} IS NOT NULL AND {expected} IS NOT NULL
    AND played IS NOT NULL AND played > 0
),
{target}_fit AS ({ols(f'{target}_train', 'x1', 'x2', 'y')}),
{target}_model AS (
  SELECT w1, w2, my - w1 * m1 - w2 * m2 AS b0 FROM {target}_fit
)"""
