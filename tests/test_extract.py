"""Extraction rules on small invented dumps, including odd rows."""

import datetime as dt

from ludica import schemas
from ludica.plans import extract, library


def _catalog(spark, rows):
    full = []
    for i, r in enumerate(rows):
        full.append((i, None, r.get("genres"), r.get("app_name"), None, None, r.get("release_date"),
                     None, None, None, None, None, r.get("id"), None))
    return spark.createDataFrame(full, schemas.GAME_CATALOG)


def test_games_and_genres_keep_first_line(spark):
    # Made-up catalogue lines: repeated ids, all-null lines, id-less lines, odd dates and genres.
    cat = _catalog(spark, [
        {"id": "1", "app_name": "Alpha", "release_date": "2010-03-04", "genres": ["Action", "Indie", "Action"]},
        {"id": "1", "app_name": "Alpha again", "release_date": "2011-01-01", "genres": ["RPG"]},
        {"id": "2", "app_name": "Beta", "release_date": "Oct 2010", "genres": []},
        {"id": "3", "release_date": "12-08-2017", "genres": None},
        {"app_name": "No id", "genres": ["Action"]},
        {},
        {"id": "4", "app_name": "Δέλτα", "release_date": None, "genres": [" RPG", "rpg", "Design &amp; Illustration", None]},
        {"id": "x5", "app_name": "Bad id", "release_date": "2015-01-01"},
        {"id": "6", "release_date": "-1-2"},
    ])
    games = {r.item_id: (r.item_name, r.year_release) for r in extract.extract_games(cat).collect()}
    assert games == {1: ("Alpha", 2010), 2: ("Beta", 0), 3: (None, 12), 4: ("Δέλτα", 0), 6: (None, 0)}
    genres = sorted((r.item_id, r.genre) for r in extract.extract_game_genres(cat).collect())
    assert genres == [(1, "Action"), (1, "Indie"), (4, " RPG"), (4, "Design &amp; Illustration"),
                      (4, "rpg")]


def test_games_first_line_wins_whatever_the_order(spark):
    cat = _catalog(spark, [{"id": "7", "app_name": f"name {i}"} for i in range(50)])
    cat = cat.repartition(7)
    assert [r.item_name for r in extract.extract_games(cat).collect()] == ["name 0"]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_REVIEWS)


def _review(item, posted, text, rec=True):
    return (None, posted, None, item, None, rec, text)


def test_flat_reviews(spark):
    ts = dt.datetime(2016, 10, 1)
    # Made-up review records: years with and without a year, repeats, empty lists, odd text.
    df = _reviews(spark, [
        ("70000000000000001", None, [_review("1", "Posted May 3, 2013.", "It's \"True\" fun ♥"),
                                     _review("2", "Posted June 9.", "won't\nstart\xa0up", False)], ts),
        ("bo", None, [_review("1", "Posted July 1, 2014.", ""), _review("1", "Posted July 1, 2014.", "")], ts),
        ("cy", None, [], ts),
        ("di", None, [_review("abc", None, None, None), _review(None, "Posted March 3, .", "  x  ")], ts),
    ])
    rows = [(r.user_id, r.item_id, r.recommend, r.review, r.year_review)
            for r in extract.extract_reviews(df).collect()]
    assert sorted(rows, key=str) == sorted([
        ("70000000000000001", 1, True, "It's \"True\" fun ♥", 2013),
        ("70000000000000001", 2, False, "won't\nstart\xa0up", 2016),
        ("bo", 1, True, "", 2014), ("bo", 1, True, "", 2014),
        ("di", None, None, None, 2016), ("di", None, True, "  x  ", 2016)], key=str)


def _libs(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_LIBRARIES)


def test_playtime_and_snapshot(spark):
    t1, t2, t0 = dt.datetime(2016, 10, 1), dt.datetime(2016, 10, 2), dt.datetime(2016, 9, 25)
    # Made-up library records: repeated crawls, a late older record, repeated entries.
    df = _libs(spark, [
        ("ana", 2, "1", None, [("1", None, 600, 5), ("2", None, 0, 0)], t1),
        ("ana", 2, "1", None, [("1", None, 600, 9), ("1", None, 610, 0)], t2),
        ("ana", 1, "1", None, [("3", None, 999, 0)], t0),
        ("bo", 0, "2", None, [], t1),
        ("cy", 1, "3", None, [("x", None, 5, 5), (None, None, 7, 7)], t1),
    ])
    plays = sorted(tuple(r) for r in extract.extract_playtime(df).collect())
    assert plays == [("ana", 1, 600), ("ana", 1, 610), ("ana", 2, 0), ("ana", 3, 999)]
    snap = sorted(tuple(r) for r in library.latest_library_snapshot(df).collect())
    assert snap == [("ana", 1, 600, 9, t2), ("ana", 1, 610, 0, t2)]
    mismatch = sorted((r.user_id, r.n_items, r.diff) for r in library.library_count_mismatch(df).collect())
    assert mismatch == [("cy", 2, -1)]
