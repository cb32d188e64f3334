"""Plan shape checks: no Python in the analytical plans, pushdown, no unbounded global window."""

import re

import pytest

from ludica.plans import analytics
from ludica.plans.tables import GameTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    import os
    import tempfile

    from ludica.plans import build

    folder = tempfile.mkdtemp(prefix="ludica-plans-")
    build.build_game_tables(spark, os.path.join(data_dir, "sf0.001"), folder)
    return GameTables.from_warehouse(spark, folder)


QUERIES = ["top_year_for_genre", "top_user_for_genre", "top_user_hours_by_year", "most_recommended",
           "least_recommended", "sentiment_by_year", "genre_sentiment", "hours_by_release_year"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_analytical_plans(stored, name):
    plan = _plan(getattr(analytics, name)(stored))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_uses_partial_group_limit(stored):
    plan = _plan(analytics.most_recommended(stored))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(stored):
    plan = _plan(analytics.sentiment_by_year(stored, year=2010))
    assert "PushedFilters: [IsNotNull(year_release), EqualTo(year_release,2010)" in plan


@pytest.mark.parametrize("name", QUERIES)
def test_no_global_window_over_facts(stored, name):
    plan = _plan(getattr(analytics, name)(stored))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["hours_by_release_year", "genre_playtime_summary", "genre_release_trend", "review_volume_by_year"])
def test_distinct_counts_copy_no_rows(stored, name):
    assert "Expand" not in _plan(getattr(analytics, name)(stored))


def test_favourite_genres_read_the_plays_once(stored):
    scans = [line for line in _plan(analytics.user_top_genre(stored)).splitlines() if "FileScan" in line and "playtime" in line]
    assert len(scans) == 1


def test_hours_map_reads_the_plays_once(stored):
    scans = [line for line in _plan(analytics.user_hours_by_year_map(stored)).splitlines() if "FileScan" in line and "playtime" in line]
    assert len(scans) == 1


@pytest.mark.parametrize("name", ["user_hours_by_year_map", "top_user_hours_by_year", "user_genre_affinity", "genre_release_trend", "genre_playtime_summary"])
def test_plays_are_shuffled_by_user_before_genres_become_rows(stored, name):
    keys = re.findall(r"hashpartitioning\((.*?)\)", _plan(getattr(analytics, name)(stored)))
    assert any("user_id" in k for k in keys)
    assert not [k for k in keys if "user_id" in k and "genre" in k]
