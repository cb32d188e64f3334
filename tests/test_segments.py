"""Player segments: nearest centres, full segments, and tables with few different tastes."""

import os
from collections import defaultdict

import numpy as np

from ludica import jobs
from ludica.plans.segments import player_segments


def check(affinity, found, k):
    genres = sorted({r.genre for r in affinity})
    points = defaultdict(lambda: np.zeros(len(genres)))
    for row in affinity:
        points[row.user_id][genres.index(row.genre)] = row.share
    users = sorted(points)
    placed = {r.user_id: (r.segment, r.distance) for r in found}
    assert len(found) == len(users) and set(placed) == set(users)
    taste = np.array([points[u] for u in users])
    segment = np.array([placed[u][0] for u in users])
    sizes = np.bincount(segment)[1:]
    assert len(sizes) == k and (sizes > 0).all() and (np.diff(sizes) <= 0).all()
    centres = np.array([taste[segment == n + 1].mean(axis=0) for n in range(k)])
    apart = np.linalg.norm(taste[:, None] - centres[None], axis=2)
    own = apart[np.arange(len(users)), segment - 1]
    assert np.allclose(own, [placed[u][1] for u in users], atol=1e-9)
    assert (own > apart.min(axis=1) + 1e-6).mean() <= 0.01
    assert len({(tuple(t), s) for t, s in zip(taste.tolist(), segment.tolist(), strict=True)}) == len({tuple(t) for t in taste.tolist()})


def test_players_are_in_their_nearest_segment(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    affinity = jobs.user_genre_affinity(spark, root)
    check(affinity.collect(), jobs.player_segments(spark, root).collect(), 8)


def test_few_different_tastes(spark):
    schema = "user_id string, genre string, share double"
    rows = [(f"u{n}", "ABC"[n % 3 if n % 4 else 0], 1.0) for n in range(20)] + [("u1", "D", 0.5)]
    affinity = spark.createDataFrame(rows, schema)
    for k, segments in ((2, 2), (3, 3), (4, 4), (8, 4)):
        check(affinity.collect(), player_segments(affinity, k).collect(), segments)
    assert player_segments(affinity.where("false")).count() == 0
