"""Table extraction from stored pages: header levels, spans, hidden rows, cleaning."""

from __future__ import annotations

import pyarrow as pa

from pitchcast.operators.extraction import player_table, team_table
from pitchcast.plans.extraction import extract_any_stat_table
from pitchcast.sources.html_tables import (_BATCH_ROWS, _rows_batches, read_table, table_rows,
                                           with_presence)

# A made-up stat page for the test: a commented-out decoy, a blank group
# header, a per-90 block, entities, links and decimal commas.
PLAYER_PAGE = """<html><body>
<!-- <table id="stats_standard"><tr><td>decoy</td></tr></table> -->
<table id="stats_standard">
  <thead>
    <tr><th colspan="3"></th><th colspan="2">Totali</th><th>Per 90 minuti</th></tr>
    <tr><th>Giocatore</th><th>Ruolo</th><th>Squadra</th><th>Reti</th><th>xG</th><th>xG</th></tr>
  </thead>
  <tbody>
    <tr><th><a href="#">Nicol&ograve; Uno</a></th><td>Att,Cen</td><td>North</td><td>10</td><td>7,5</td><td>0,4</td></tr>
    <tr style="display: none"><td>Hidden</td><td>Dif</td><td>North</td><td>1</td><td>0,1</td><td>0,0</td></tr>
    <tr><th>Due</th><td>Dif</td><td>South</td><td></td><td>0,1</td><td>0,0</td></tr>
    <tr><th>Giocatore</th><th>Ruolo</th><th>Squadra</th><th>Reti</th><th>xG</th><th>xG</th></tr>
    <tr><td>Tre</td><td>Cen</td></tr>
  </tbody>
  <tfoot><tr><td>Totale</td><td></td><td></td><td>11</td><td>7,6</td><td></td></tr></tfoot>
</table></body></html>"""

TEAM_PAGE = """<table id="stats_squads_standard_for"><tr><th></th><th colspan="2">Tempo</th></tr>
<tr><th>Squadra</th><th>PG</th><th>Min</th></tr>
<tr><td rowspan="2">North  Club</td><td>25</td><td>1.234</td></tr><tr><td>24</td><td>900</td></tr>
</table>"""


def test_reader_keeps_both_header_levels_and_spans():
    header, rows = read_table(TEAM_PAGE, "stats_squads_standard_for")
    assert header == [[None, "Tempo", "Tempo"], ["Squadra", "PG", "Min"]]
    assert rows == [["North Club", "25", "1.234"], ["North Club", "24", "900"]]
    assert read_table("<!-- <table id='x'></table> -->", "x") is None


def _pages(spark, pages):
    return spark.createDataFrame(pages, "page_id long, html string")


def test_player_table_drops_per_90_and_cleans_cells(spark):
    rows = table_rows(_pages(spark, [(1, PLAYER_PAGE), (2, "<p>no table</p>")]),
                      ["stats_standard"])
    got = player_table(rows).orderBy("row_index").collect()
    assert [(r.row_index, r.player, r.role, r.team, r.goals, r.xg) for r in got] == [
        (0, "Nicolò Uno", "Att.Cen", "North", "10", "7.5"),
        (1, "Due", "Dif", "South", None, "0.1"),
        (2, "Giocatore", "Ruolo", "Squadra", "Reti", "xG"),
        (3, "Tre", "Cen", None, None, None),
        (4, "Totale", None, None, "11", "7.6"),
    ]


def test_team_table_and_presence(spark):
    pages = _pages(spark, [(1, TEAM_PAGE), (2, PLAYER_PAGE)])
    got = team_table(table_rows(pages, ["stats_squads_standard_for"])).collect()
    assert [(r.page_id, r.team, r.played) for r in got] == [(1, "North Club", "25"),
                                                            (1, "North Club", "24")]
    pages = pages.unionByName(_pages(spark, [(3, None), (4, "")]))
    flagged = with_presence(pages, {"clubs": "stats_squads_standard_for",
                                    "players": "stats_standard"})
    assert {r.page_id: (r.clubs, r.players) for r in flagged.collect()} == {
        1: (True, False), 2: (False, True), 3: (False, False), 4: (False, False)}


def test_a_cell_over_several_rows_keeps_its_column_past_a_short_row():
    _, rows = read_table("""<table id="t"><tr><th>a</th><th>b</th><th>c</th></tr>
        <tr><td>1</td><td>2</td><td rowspan="3">x</td></tr>
        <tr><td>3</td></tr><tr><td>4</td><td>5</td></tr><tr><td>6</td></tr></table>""", "t")
    assert rows == [["1", "2", "x"], ["3", None, "x"], ["4", "5", "x"], ["6", None, None]]


def test_a_page_cut_off_inside_a_table_keeps_its_last_row():
    _, rows = read_table('<table id="t"><tr><th>a</th></tr><tr><td>1</td></tr><tr><td>2', "t")
    assert rows == [["1"], ["2"]]


def test_a_cell_over_several_rows_ends_with_its_section_and_counts_empty_rows():
    _, rows = read_table("""<table id="t"><thead><tr><th>a</th><th>b</th></tr></thead>
        <tbody><tr><td rowspan="2">1</td><td>2</td></tr><tr></tr><tr><td>3</td><td>4</td></tr>
        <tr><td rowspan="9">5</td><td>6</td></tr></tbody>
        <tbody><tr><td>7</td><td rowspan="0">8</td></tr></tbody>
        <tfoot><tr><td>9</td><td>10</td></tr></tfoot></table>""", "t")
    assert rows == [["1", "2"], ["3", "4"], ["5", "6"], ["7", "8"], ["9", "10"]]


def test_every_column_of_any_table_has_its_own_name(spark, tmp_path):
    cells = "".join(f"<td>{i}</td>" for i in range(6))
    page = ("<table id='t'><tr><th>x</th><th>x</th><th>x.1</th><th></th><th>x</th><th>unnamed</th>"
            f"</tr><tr>{cells}</tr></table>")
    _pages(spark, [(1, page)]).write.parquet(str(tmp_path / "stat_pages.parquet"))
    row = extract_any_stat_table(spark, str(tmp_path), "t").first().asDict()
    assert row == {"page_id": 1, "row_index": 0, "x": "0", "x.2": "1", "x.1": "2", "unnamed": "3",
                   "x.3": "4", "unnamed.1": "5"}


def test_rows_of_many_pages_are_handed_on_in_small_batches():
    page = "<table id='t'><thead><tr><th>A</th></tr></thead>" + "<tr><td>1</td></tr>" * 900 + "</table>"
    pages = pa.RecordBatch.from_pydict({"page_id": range(5), "html": [page] * 5})
    parts = list(_rows_batches(["t"])(iter([pages])))
    assert max(p.num_rows for p in parts) <= _BATCH_ROWS
    rows = pa.Table.from_batches(parts).to_pylist()
    assert rows == [{"page_id": p, "table_id": "t", "row_index": i, "header": [["A"]], "cells": ["1"]}
                    for p in range(5) for i in range(900)]
    assert not list(_rows_batches(["other"])(iter([pages])))
