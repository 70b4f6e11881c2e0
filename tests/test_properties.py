"""Properties: rendering then extracting a table returns it; results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import html
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchcast.operators.interval_join import interval_join
from pitchcast.sources.html_tables import table_rows

CELL = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zl", "Zp", "Zs")),
            min_size=1, max_size=8))


def _render(header, rows):
    def cells(tag, values):
        return "".join(f"<{tag}>{html.escape(v or '')}</{tag}>" for v in values)
    head = "".join(f"<tr>{cells('th', h)}</tr>" for h in header)
    body = "".join(f"<tr>{cells('td', r)}</tr>" for r in rows)
    return (f"<html><body><!-- <table id='t'><tr><td>x</td></tr></table> -->"
            f"<table id='t'><thead>{head}</thead><tbody>{body}</tbody></table></body></html>")


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 5).flatmap(lambda w: st.tuples(
    st.lists(st.lists(CELL, min_size=w, max_size=w), min_size=2, max_size=2),
    st.lists(st.lists(CELL, min_size=w, max_size=w), min_size=0, max_size=6))))
def test_render_then_extract_round_trip(spark, table):
    header, rows = table
    page = spark.createDataFrame([(7, _render(header, rows))], "page_id long, html string")
    got = table_rows(page, ["t"]).orderBy("row_index").collect()
    assert [r.cells for r in got] == rows
    assert all(r.header == header for r in got)


def test_join_result_does_not_depend_on_partitioning(spark):
    random.seed(2)
    base = dt.datetime(2026, 3, 1)
    teams = [(i, random.choice("ABC"), base + dt.timedelta(seconds=random.randint(0, 600)))
             for i in range(80)]
    players = [(i, random.choice("ABC"), base + dt.timedelta(seconds=random.randint(0, 610)))
               for i in range(500)]
    t = spark.createDataFrame(teams, "tid int, team string, team_ts timestamp")
    p = spark.createDataFrame(players, "pid int, pteam string, player_ts timestamp")
    results = []
    for parts in (1, 3, 11):
        joined = interval_join(t.repartition(parts), p.repartition(parts), "team", "pteam",
                               "team_ts", "player_ts", 10)
        results.append(sorted((r.tid, r.pid) for r in joined.collect()))
    assert results[0] == results[1] == results[2]
