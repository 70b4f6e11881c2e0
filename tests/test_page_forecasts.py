"""The run from stored pages to projections, and line numbers of split feed files."""

from __future__ import annotations

import shutil

import pytest

from pitchcast import catalog
from pitchcast.plans.extraction import extract_player_tables, extract_team_tables
from pitchcast.plans.page_forecasts import forecast_from_pages, forecast_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_forecasts_match_reference(spark, request, tmp_path, folder_name):
    folder = request.getfixturevalue(folder_name)
    for name, job in (("clubs", extract_team_tables), ("squads", extract_player_tables)):
        job(spark, folder).write.parquet(str(tmp_path / name))
    tables = [f"read_parquet('{tmp_path}/{name}/*.parquet')" for name in ("clubs", "squads")]
    found = forecast_from_pages(spark, folder, index=str(tmp_path / "index"))
    assert_same(found, folder, forecast_sql(*tables), digits=8)
    scored = found.where("predicted_goals is not null and predicted_assists is not null").count()
    assert spark.read.parquet(str(tmp_path / "index")).count() == 2 * scored


def test_a_further_page_changes_no_other(spark, mid_dir, tmp_path):
    pages = catalog.load(spark, mid_dir, catalog.STAT_PAGES)
    last = pages.agg({"page_id": "max"}).first()[0]
    runs = []
    for name, part in (("all", pages), ("fewer", pages.where(f"page_id < {last}"))):
        part.write.parquet(str(tmp_path / name / "stat_pages.parquet"))
        shutil.copy(f"{mid_dir}/feature_dump.parquet", tmp_path / name)
        runs.append(forecast_from_pages(spark, str(tmp_path / name)))
    every, fewer = runs
    assert fewer.count() and every.where(f"page_id = {last}").count()
    assert fewer.exceptAll(every).count() == 0
    assert every.exceptAll(fewer).where(f"page_id < {last}").count() == 0
