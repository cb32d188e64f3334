"""Whitening, hard negatives and web archives against plain versions, on rows made up for the tests."""

import hashlib
import io
from fractions import Fraction

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ludica.llm import hard_negatives, polynomials, warc, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture()
def embeddings(spark):
    def make(rows):
        return spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, label int, id long, x string")

    return make


def odd_vectors(count=300, length=6, seed=3):
    """Rows in clusters of a few labels, with ties, equal vectors, repeated rows, nulls and unusable entries."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, length))
    rows = []
    for n in range(count):
        vector = (centres[n % 4] + draw.normal(size=length) * 0.5).round(1)
        rows.append((n, vector.tolist(), int(draw.integers(0, 3))))
    rows += [(1000 + n, rows[0][1], n % 3) for n in range(40)]  # many equal vectors
    rows += [rows[5], rows[5], (2000, None, 1), (2001, rows[1][1], None), (2002, [NAN] * length, 1), (2003, [INF] * length, 1),
             (2004, [None] * length, 1), (2005, [1.0], 1), (2006, [], 0)]
    return rows


def whole(vector):
    return [int(np.floor(256 * np.float64(np.float32(c)))) for c in vector]


def is_usable(vector, length):
    return vector is not None and len(vector) == length and all(c is not None and np.isfinite(c) for c in vector)


def plain_hard_negatives(rows, every):
    points = {i: (label, np.array(whole(v))) for i, v, label in rows if is_usable(v, 6) and label is not None}
    found = set()
    for anchor in (i for i in points if i % every == 0):
        label, x = points[anchor]
        scores = sorted(((-int(x @ y), i, other) for i, (other, y) in points.items() if i != anchor))
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize(("slab", "leaf", "block"), [(1 << 14, 512, 256), (50, 4, 7)])
def test_hard_negatives_equal_brute_force(embeddings, monkeypatch, slab, leaf, block):
    monkeypatch.setattr(hard_negatives, "SLAB", slab)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "BLOCKS", 2)
    rows = odd_vectors()
    got = hard_negatives.mine(embeddings(rows), F.col("vec_id") % 5 == 0).collect()
    assert len(got) > 200 and {tuple(r) for r in got} == plain_hard_negatives(rows, 5) and len(got) == len(set(got))


def test_no_hard_negatives_without_rows_or_labels(embeddings):
    for rows in ([], [(0, [1.0], None)], [(0, [1.0, 2.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]):
        assert hard_negatives.mine(embeddings(rows), F.col("vec_id") == 0).collect() == []


def test_boxes_are_pruned_and_leaves_small():
    draw = np.random.default_rng(0)
    x = draw.integers(-1000, 1000, (2000, 3))
    tree = hard_negatives.Tree(np.arange(2000), np.zeros(2000, int), x, leaf=16)
    assert max(len(leaf[0]) for leaf in tree.leaves) <= 16 and sum(len(leaf[0]) for leaf in tree.leaves) == 2000
    opened = []

    class Watched(list):
        def __getitem__(self, node):
            opened.append(node)
            return super().__getitem__(node)

    tree.leaves = Watched(tree.leaves)
    far = 1 << 40
    _, _, ids, scores = tree.best(np.array([-1]), np.array([0]), x[:1], np.array([[-far]]), np.array([[far]]), 5, same_label=True)
    assert sorted(scores)[::-1] == sorted((x @ x[0]).tolist())[::-1][:5] and len(opened) < len(tree.leaves) / 4


def test_exact_polynomial_and_roots(spark):
    draw = np.random.default_rng(1)
    rows = draw.integers(-10 ** 6, 10 ** 6, (9, 7)).astype(object)
    scatter = rows.T @ rows
    poly = whitening.characteristic_polynomial(spark, scatter)
    for point in (0, 1, -3, 10 ** 9):  # det(point - scatter) in fractions
        a, value = [[Fraction(point * (i == j) - int(v)) for j, v in enumerate(row)] for i, row in enumerate(scatter)], Fraction(1)
        for k in range(7):
            pivot = next(i for i in range(k, 7) if a[i][k])
            if pivot != k:
                a[k], a[pivot], value = a[pivot], a[k], -value
            value *= a[k][k]
            a = [row if i <= k else [v - row[k] / a[k][k] * w for v, w in zip(row, a[k])] for i, row in enumerate(a)]
        assert value == sum(c * point ** k for k, c in enumerate(poly))
    assert polynomials.largest_roots([0, 0, 36, -12, 1], 3, 10) == [6 << 10, 6 << 10, 0]  # x^2 (x - 6)^2
    exact = np.linalg.eigvalsh(scatter.astype(float))[::-1]
    assert np.allclose([r / 2 ** 20 for r in polynomials.largest_roots(poly, 4, 20)], exact[:4], rtol=1e-9)


def test_whitened_vectors_equal_a_plain_version(embeddings):
    rows = odd_vectors()
    got = whitening.whiten(embeddings(rows)).collect()
    used = [(i, whole(v)) for i, v, _ in rows if is_usable(v, 6)]
    fit = np.unique([x for _, x in used], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(used)
    by_id = {(r.vec_id, r.component): r for r in got}
    signs = {}
    for i, x in used:
        off = n * np.array(x) - sums
        for part in range(1, 5):
            row = by_id[i, part]
            want = off / n @ vectors[:, -part] / np.sqrt(values[-part])
            if abs(want) > 0.01:
                signs.setdefault(part, np.sign(want * row.whitened))
            assert row.n == n and row.deviation == int((off ** 2).sum()) and row.identity_error < 1e-9
            assert abs(row.explained - values[-part] / values.sum()) < 1e-9
            assert abs(row.whitened - signs.get(part, 1) * want) < 1e-7 or abs(want) <= 0.01


def test_whitening_of_degenerate_tables(embeddings):
    assert whitening.whiten(embeddings([])).collect() == []
    same = whitening.whiten(embeddings([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, None, None)] * 4
    # Both directions have the same variance, so any pair of orthogonal components will do.
    square = whitening.whiten(embeddings([(n, v, 0) for n, v in enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])])).collect()
    assert {r.explained for r in square} == {0.5} and square[0].identity_error < 1e-12
    flat = whitening.whiten(embeddings([(1, [0.0, 1.0], 0), (2, [4.0, 1.0], 0)])).collect()
    assert [(r.component, r.whitened is None) for r in flat] == [(1, False), (2, True)] * 2 and flat[0].explained == 1


LONG = "<p>copied</p>" * 20


@pytest.fixture()
def pages(spark):
    # Addresses and page texts are made up.
    texts = [LONG, "<p>é漢</p>" * 50, LONG, None, "", "short", "short", "x" * 99, "x" * 99, "x" * 100, "x" * 100, "line\r\n\r\nline" * 30,
             "y" * 3_000_000]
    rows = [(20 - n, f"http://example.net/{n}", text) for n, text in enumerate(texts)]
    rows += [(None, None, LONG), (18, "http://example.net/a b\r\nX: 1", LONG), (None, None, None)]
    return spark.createDataFrame([(*row, "a", 1) for row in rows], "page_id long, url string, html string, id string, digest int")


@pytest.mark.parametrize("frame", [1 << 20, 500])
def test_archives_read_back(pages, scratch, monkeypatch, frame):
    monkeypatch.setattr(warc, "FRAME_BYTES", frame)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 5 * frame)
    index = warc.write(pages, f"{scratch}/archive")
    got = {(r.id, r.record_type, r.refers_to, r.size, r.digest, r.payload) for r in warc.read(index, f"{scratch}/archive").collect()}
    want = set()
    first = {}
    for row in pages.collect():
        data = (row.html or "").encode()
        if len(data) >= 100 and row.page_id is not None:
            first[data] = min(first.get(data, row.page_id), row.page_id)
    for row in pages.collect():
        data = (row.html or "").encode()
        revisits = first[data] if len(data) >= 100 and row.page_id != first[data] else None
        name = None if row.page_id is None else str(row.page_id)
        want.add((name, "response" if revisits is None else "revisit", revisits and str(revisits), len(data),
                  hashlib.sha256(data).hexdigest(), (row.html or "") if revisits is None else None))
    assert got == want and index.count() == pages.count()


def test_any_reader_unpacks_a_bundle_and_one_record_needs_one_frame(pages, scratch):
    folder = f"{scratch}/archive"
    index = warc.write(pages.repartition(1), folder)
    rows = index.collect()
    names = {r.bundle for r in rows}
    data = b""
    for name in names:
        with open(f"{folder}/bundles/{name}", "rb") as file:
            data += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert data.count(b"WARC/1.1\r\n") == len(rows) and data.endswith(b"\r\n\r\n")
    assert max(r.frame for r in rows) > 0
    one = warc.read(index.where("id = '19'"), folder).collect()
    assert [r.payload for r in one] == ["<p>é漢</p>" * 50]


def test_empty_archive(pages, scratch):
    index = warc.write(pages.limit(0), f"{scratch}/archive")
    assert index.count() == 0 and warc.read(index, f"{scratch}/archive").collect() == []
