"""Games that the catalogue lacks: found, named, added once and kept by cleaning."""

import os

from ludica import jobs
from ludica.plans import build
from tests.oracle import rows_of_spark


def test_recovered_games_stay_through_reruns(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")

    def rows(name):
        return rows_of_spark(spark.read.parquet(os.path.join(scratch, name)))

    build.build_game_tables(spark, root, scratch)
    before = {name: rows(name) for name in ("games", "playtime", "reviews")}
    found = jobs.recover_missing_games(spark, root, scratch).collect()
    after = {name: rows(name) for name in before}
    assert found and (after["games"] - before["games"]).total() == len(found) and not before["games"] - after["games"]
    assert (after["playtime"] - before["playtime"]).total() == sum(r.plays for r in found)
    assert (after["reviews"] - before["reviews"]).total() == sum(r.reviews for r in found)
    assert set(jobs.recover_missing_games(spark, root, scratch).collect()) == set(found)
    build.build_game_tables(spark, root, scratch, resume=False)
    assert {name: rows(name) for name in before} == after
