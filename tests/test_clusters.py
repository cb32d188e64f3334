"""Playtime classes: every profiled game gets the class of its nearest centre, ordered by length."""

import math
import os

from ludica.plans import profile
from ludica.plans.tables import GameTables


def test_classes_are_nearest_centres(spark, data_dir):
    t = GameTables.from_dumps(spark, os.path.join(data_dir, "sf0.01"))
    prof = profile.playtime_profile(t.playtime)
    rows = profile.playtime_clusters(prof, k=3).collect()
    expected = prof.where("log_avg_playtime is not null").count()
    assert len(rows) == expected == len({r.item_id for r in rows})
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, math.log(r.centre_minutes))
    assert sorted(centres) == [0, 1, 2]
    assert centres[0] < centres[1] < centres[2]
    for r in rows:
        own = abs(centres[r.cluster] - r.log_avg_playtime)
        assert all(own <= abs(c - r.log_avg_playtime) + 1e-9 for c in centres.values())


def test_training_reads_stored_means(spark):
    plays = spark.range(60).selectExpr("id % 20 AS item_id", "int(60 + id * id) AS playtime")
    rows = profile.playtime_clusters(profile.playtime_profile(plays))
    assert rows.count() == 20
    assert "Range" not in rows._jdf.queryExecution().executedPlan().toString()
