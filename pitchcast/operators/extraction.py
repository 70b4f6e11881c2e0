"""Clean tables from raw stat-table rows: name columns, prune, clean cells.

Input rows come from :func:`pitchcast.sources.html_tables.table_rows`:
``header`` (group row, then leaf row) and ``cells``. Columns are looked up by
name in each row's own header, so pages may order their columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.coercion import decimal_comma

TEAM_TABLE = "stats_squads_standard_for"
PLAYER_TABLE = "stats_standard"
# Group headers whose columns the player table drops (per-90 and progression
# blocks and the age column), matched case-insensitively as substrings.
PLAYER_DROPPED_GROUPS = ("progressione", "per 90 minuti", "età")
PLAYER_FIELDS = {"player": "Giocatore", "role": "Ruolo", "team": "Squadra",
                 "goals": "Reti", "assists": "Assist", "xg": "xG", "xag": "xAG"}


def group_header() -> Column:
    return F.get(F.col("header"), 0)


def leaf_header() -> Column:
    """The second header row, or the only one when a table has a single row."""
    return F.coalesce(F.get(F.col("header"), 1), F.get(F.col("header"), 0))


def _indices(arr: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(arr) - 1, F.lit(-1)))


def first_index(arr: Column, predicate) -> Column:
    """0-based index of the first element satisfying ``predicate(element)``."""
    found = F.filter(F.when(F.size(arr) > 0, _indices(arr)).otherwise(F.array().cast("array<int>")),
                     lambda i: F.coalesce(predicate(F.get(arr, i)), F.lit(False)))
    return F.get(found, 0)


def cell_at(index: Column) -> Column:
    return F.get(F.col("cells"), index)


def clean_cell(c: Column) -> Column:
    """Decimal commas become dots; empty text is already null."""
    return decimal_comma(c)


def team_table(rows: DataFrame) -> DataFrame:
    """Club table: team under the first leaf column containing 'squadra' (any
    case), played under the first containing 'PG' (exact case)."""
    leaf = leaf_header()
    team_i = first_index(leaf, lambda n: F.lower(n).contains("squadra"))
    played_i = first_index(leaf, lambda n: n.contains("PG"))
    return rows.select(
        "page_id", "row_index",
        clean_cell(cell_at(team_i)).alias("team"),
        clean_cell(cell_at(played_i)).alias("played"))


def kept_by_group(patterns=PLAYER_DROPPED_GROUPS) -> Column:
    """Indices of columns whose group header matches none of ``patterns``."""
    group = group_header()
    leaf = leaf_header()

    def dropped(i):
        g = F.lower(F.get(group, i))
        hit = None
        for p in patterns:
            h = F.coalesce(g.contains(p), F.lit(False))
            hit = h if hit is None else (hit | h)
        return hit
    return F.filter(_indices(leaf), lambda i: ~dropped(i))


def named(leaf: Column, name: str):
    """Predicate on a column index: its leaf header equals ``name`` exactly."""
    def test(i: Column) -> Column:
        return F.coalesce(F.get(leaf, i) == F.lit(name), F.lit(False))
    return test


def player_table(rows: DataFrame) -> DataFrame:
    """Player table: columns under dropped group headers go first, then each
    field is the first remaining column with that leaf name."""
    leaf = leaf_header()
    kept = kept_by_group()
    picks = []
    for out, name in PLAYER_FIELDS.items():
        idx = F.get(F.filter(kept, named(leaf, name)), 0)
        picks.append(clean_cell(cell_at(idx)).alias(out))
    return rows.select("page_id", "row_index", *picks)
