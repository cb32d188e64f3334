"""The command line runs a query and the build on the smallest dumps."""

import os

from ludica import cli, jobs


def test_query_names_cover_the_jobs():
    names = cli.query_names()
    assert "top_year_for_genre" in names and "similar_items" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_query_and_build(spark, data_dir, scratch):
    dumps = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "q")
    cli.main(["query", "most_recommended", "--dumps", dumps, "--out", out])
    assert spark.read.parquet(out).count() > 0
    warehouse = os.path.join(scratch, "w")
    cli.main(["build", "--dumps", dumps, "--warehouse", warehouse])
    for table in ("games", "game_genres", "playtime", "reviews", "games_aux"):
        assert os.path.exists(os.path.join(warehouse, table, "_SUCCESS"))


def test_cli_targets(spark, data_dir, scratch):
    dumps = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "s")
    first = spark.read.parquet(os.path.join(dumps, "game_catalog.parquet")).where("id rlike '^[0-9]+$'") \
                 .selectExpr("min(cast(id as bigint))").first()[0]
    cli.main(["query", "similar_items_for_game", "--dumps", dumps, "--out", out, "--target", str(first), "-1"])
    ids = {r.item_id for r in spark.read.parquet(out).collect()}
    assert ids <= {first}


def test_cli_genre_and_year(spark, data_dir, scratch):
    dumps = os.path.join(data_dir, "sf0.001")
    for name, option, column in (("top_year_for_genre", "genre", "genre"), ("most_recommended", "year", "year_review")):
        every = getattr(jobs, name)(spark, dumps).collect()
        key = every[0][column]
        out = os.path.join(scratch, name)
        cli.main(["query", name, "--dumps", dumps, "--out", out, f"--{option}", str(key)])
        assert sorted(spark.read.parquet(out).collect()) == sorted(r for r in every if r[column] == key)
