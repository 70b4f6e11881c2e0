"""Page and feed jobs end to end on small tables the tests write themselves."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pitchcast.plans import extraction
from tests.test_html_tables import PLAYER_PAGE, TEAM_PAGE


def _folder(spark, name, rows, schema):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/tables-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, html string"
NOW = dt.datetime(2027, 1, 1, 12, 0, 0)


def test_page_jobs(spark):
    # Made-up pages: one with both tables, one with only the club table.
    pages = [(1, "https://example.invalid/a", NOW, TEAM_PAGE + PLAYER_PAGE),
             (2, "https://example.invalid/b", NOW, TEAM_PAGE)]
    folder = _folder(spark, "stat_pages", pages, PAGE_SCHEMA)
    missing = extraction.pages_missing_tables(spark, folder).collect()
    assert [(r.page_id, r.has_team_table, r.has_player_table) for r in missing] == [
        (2, True, False)]
    teams = extraction.extract_team_tables(spark, folder).orderBy("page_id", "row_index").collect()
    assert [(r.page_id, r.row_index, r.team, r.played) for r in teams] == [
        (1, 0, "North Club", "25"), (1, 1, "North Club", "24"),
        (2, 0, "North Club", "25"), (2, 1, "North Club", "24")]
    flat = extraction.extract_any_stat_table(spark, folder, "stats_standard")
    assert flat.columns[:2] == ["page_id", "row_index"]
    assert "xG" in flat.columns and "xG.1" in flat.columns
    first = flat.orderBy("row_index").first()
    assert (first["Giocatore"], first["xG"], first["xG.1"]) == ("Nicolò Uno", "7,5", "0,4")
    layouts = extraction.html_header_layouts(spark, folder).collect()
    assert {(r.table_id, r.pages, r.first_page_id) for r in layouts} == {
        ("stats_squads_standard_for", 2, 1), ("stats_standard", 1, 1)}
    back = extraction.clean_table_round_trip(spark, folder).orderBy("row_index").collect()
    assert [r.player for r in back] == ["Nicolò Uno", "Due", "Giocatore", "Tre", "Totale"]


LINE_SCHEMA = "source_file string, line_no int, read_at timestamp, line string"


def test_columns_without_a_header_keep_their_cells_and_order(spark):
    # Made-up pages whose headers differ and are partly blank.
    first = """<table id="t"><tr><th>Name</th><th></th><th>xG</th><th></th></tr>
        <tr><td>Uno</td><td>1</td><td>2</td><td>3</td></tr></table>"""
    second = """<table id="t"><tr><th>Name</th><th>xG</th></tr>
        <tr><td>Due</td><td>4</td></tr></table>"""
    folder = _folder(spark, "stat_pages", [(1, "a", NOW, first), (2, "b", NOW, second)], PAGE_SCHEMA)
    table = extraction.extract_any_stat_table(spark, folder, "t")
    assert table.columns == ["page_id", "row_index", "Name", "unnamed", "xG", "unnamed.1"]
    assert [tuple(r)[2:] for r in table.orderBy("page_id").collect()] == [
        ("Uno", "1", "2", "3"), ("Due", None, "4", None)]
