"""The batch build: rerun and resume give the same tables; key checks stop the load."""

import os
import shutil

import pytest

from ludica import jobs, schemas
from ludica.plans import analytics, build
from ludica.plans.tables import GameTables
from tests.oracle import rows_of_spark


def test_build_rerun_and_resume(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.table: r.n_rows for r in build.build_game_tables(spark, root, scratch).collect()}
    assert set(first) == set(build.FINAL_TABLES)
    tables = {n: rows_of_spark(spark.read.parquet(os.path.join(scratch, n))) for n in build.FINAL_TABLES}
    # A stop in the middle of the cleaning stage: its output is incomplete.
    os.remove(os.path.join(scratch, "reviews", "_SUCCESS"))
    shutil.rmtree(os.path.join(scratch, "games_aux"))
    again = {r.table: r.n_rows for r in build.build_game_tables(spark, root, scratch).collect()}
    assert again == first
    for n in build.FINAL_TABLES:
        assert rows_of_spark(spark.read.parquet(os.path.join(scratch, n))) == tables[n]
    full = {r.table: r.n_rows for r in
            build.build_game_tables(spark, root, scratch, resume=False).collect()}
    assert full == first
    # A redone upstream stage makes the stages built from it stale: they are redone too.
    before = os.path.getmtime(os.path.join(scratch, "games_aux", "_SUCCESS"))
    os.remove(os.path.join(scratch, "stages", "reviews_labelled", "_SUCCESS"))
    build.build_game_tables(spark, root, scratch).collect()
    assert os.path.getmtime(os.path.join(scratch, "games_aux", "_SUCCESS")) > before
    assert os.path.getmtime(os.path.join(scratch, "playtime", "_SUCCESS")) <= before


def test_load_rejects_repeated_game_ids(spark, scratch):
    # Made-up catalogue whose two lines parse to the same integer id.
    rows = [(0, None, ["A"], "a", None, None, "2010-01-01", None, None, None, None, None, "7", None),
            (1, None, ["B"], "b", None, None, "2011-01-01", None, None, None, None, None, "07", None)]
    folder = os.path.join(scratch, "dumps")
    spark.createDataFrame(rows, schemas.GAME_CATALOG).write.parquet(os.path.join(folder, "game_catalog.parquet"))
    spark.createDataFrame([], schemas.USER_REVIEWS).write.parquet(os.path.join(folder, "user_reviews.parquet"))
    spark.createDataFrame([], schemas.USER_LIBRARIES).write.parquet(os.path.join(folder, "user_libraries.parquet"))
    # Ids "7" and "07" are one game: the first line wins, so the key holds.
    out = {r.table: r.n_rows for r in build.load_warehouse(spark, folder, os.path.join(scratch, "w")).collect()}
    assert out["games"] == 1
    games = spark.createDataFrame([(1, "a", 0), (1, "b", 0)], schemas.GAMES)
    genres = spark.createDataFrame([(1, "A")], schemas.GAME_GENRES)
    with pytest.raises(build.KeyViolation):
        build.check_games_keys(games, genres)
    orphan = spark.createDataFrame([(2, "A")], schemas.GAME_GENRES)
    with pytest.raises(build.KeyViolation):
        build.check_games_keys(games.limit(1), orphan)


def test_jobs_replace_what_they_stored(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for job in (jobs.extract_games, jobs.build_games_aux, jobs.similar_items):
        out = os.path.join(scratch, job.__name__)
        first = rows_of_spark(job(spark, root, out=out))
        assert rows_of_spark(job(spark, root, out=out)) == first == rows_of_spark(spark.read.parquet(out))


def test_stored_tables_answer_what_they_can(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    build.build_game_tables(spark, root, scratch)
    stored, direct = GameTables.from_warehouse(spark, scratch), GameTables.from_dumps(spark, root)
    assert rows_of_spark(analytics.games_without_activity(stored)) == rows_of_spark(analytics.games_without_activity(direct))
    with pytest.raises(ValueError, match="raw dumps"):
        stored.library_snapshot


def test_scans_read_only_the_fields_they_need(spark, data_dir):
    t = GameTables.from_dumps(spark, os.path.join(data_dir, "sf0.001"))
    for table, fields in ((t.raw_playtime, "item_id:string,playtime_forever:"), (t.flat_reviews, "posted:string,item_id:string,recommend:boolean,review:")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert f"array<struct<{fields}" in plan.split("ReadSchema: ")[1]
