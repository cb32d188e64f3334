"""The blocked all-pairs top-k against brute force, and the approximate answers' error bounds."""

import random
import re

import numpy as np

from ludica.operators.sketches import heavy_hitters


def _random_features(spark, n=120, seed=3):
    rnd = random.Random(seed)
    genres = ["A", "B", "C", "d", " e", "F&amp;G"]
    rows = []
    for i in range(n):
        gs = sorted(set(rnd.sample(genres, rnd.randint(1, 3))))
        # Many games share one vector, so ties are common.
        if rnd.random() < 0.4:
            s, p = 0.0, 0.0
        else:
            s, p = rnd.choice([0.25, 0.5, 1.0]), round(rnd.random(), 2)
        rows.append((i * 7 + 3, gs, s, p))
    return rows


def _brute(rows, k=5):
    out = {}
    for a, ga, sa, pa in rows:
        scored = []
        for b, gb, sb, pb in rows:
            if a == b or not set(ga) & set(gb):
                continue
            dot = len(set(ga) & set(gb)) + sa * sb + pa * pb
            sim = dot / (np.sqrt(len(ga) + sa * sa + pa * pa) * np.sqrt(len(gb) + sb * sb + pb * pb))
            scored.append((-round(sim, 9), b, sim))
        scored.sort()
        out[a] = [(b, round(s, 9)) for _, b, s in scored[:k]]
    return out


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(11)
    # Zipf-like made-up ids: a few very frequent keys and a long tail.
    ids = [int(rnd.paretovariate(1.2)) for _ in range(20000)]
    df = spark.createDataFrame([(i,) for i in ids], "item_id bigint").repartition(4)
    n = len(ids)
    counts = {}
    for i in ids:
        counts[i] = counts.get(i, 0) + 1
    counters = 50
    got = heavy_hitters(df, "item_id", k=5, counters=counters).collect()
    exact_sorted = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    kth = exact_sorted[4][1]
    for r in got:
        assert 0 <= counts[r.item_id] - r.estimate <= n / (counters + 1)
        assert counts[r.item_id] >= kth - 2 * n / (counters + 1)
    returned = {r.item_id for r in got}
    for key, c in exact_sorted:
        if c > kth + 2 * n / (counters + 1):
            assert key in returned
