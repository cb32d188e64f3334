"""One function per query: ``(spark, root) -> DataFrame``.

``root`` is a folder holding the three dumps as ``game_catalog.parquet``,
``user_reviews.parquet`` and ``user_libraries.parquet``.  Each function
builds the lineage it needs from the dumps (see ``plans.tables``) with the
library's default parameters and the letter-count checking scorer, and
returns the result lazily.  Jobs that store tables take the folder ``out``, replace what is
there and return the stored table; without it they write to a new folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludica import schemas
from ludica.plans import analytics, clean, coplay, extract, features, library, profile, quality
from ludica.plans import recommend, scorecards, sentiment
from ludica.plans.tables import GameTables
from ludica.session import fresh_dir
from ludica.sources.staging import write_table


def _t(spark: SparkSession, root: str) -> GameTables:
    return GameTables.from_dumps(spark, root)


def _stored(table: DataFrame, name: str, out: str | None, schema: StructType | None = None) -> DataFrame:
    """Write ``table`` to ``out``, by default a new folder, and read it back."""
    spark = table.sparkSession
    path = out or fresh_dir(spark, name)
    write_table(table, path, schema)
    return spark.read.parquet(path)


# extraction and cleaning -----------------------------------------------------

def extract_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).games, "extract_games", out, schemas.GAMES)


def extract_game_genres(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).game_genres, "extract_game_genres", out, schemas.GAME_GENRES)


def extract_playtime(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).raw_playtime, "extract_playtime", out, schemas.PLAYTIME)


def extract_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).flat_reviews, "extract_reviews", out, schemas.FLAT_REVIEWS)


def label_review_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).labelled_reviews, "label_review_sentiment", out, schemas.REVIEWS)


def review_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sentiment.sentiment_scores(t.flat_reviews, t.scorer)


def clean_playtime(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).playtime, "clean_playtime", out, schemas.PLAYTIME)


def clean_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _stored(_t(spark, root).reviews, "clean_reviews", out, schemas.REVIEWS)


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clean.orphan_fact_rows(t.raw_playtime, t.labelled_reviews, t.games)


# features ----------------------------------------------------------------------

def review_sentiment_ratio(spark: SparkSession, root: str) -> DataFrame:
    return features.review_sentiment_ratio(_t(spark, root).reviews)


def normalized_playtime(spark: SparkSession, root: str) -> DataFrame:
    return features.normalized_playtime(_t(spark, root).playtime)


def build_games_aux(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    stored = _stored(t.games_aux, "build_games_aux", out, schemas.GAMES_AUX)
    if not quality.check_foreign_key(stored, t.games, "item_id").isEmpty():
        raise ValueError("games_aux.item_id must exist in games")
    return stored


def item_features(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).item_features


def genre_indicator_matrix(spark: SparkSession, root: str) -> DataFrame:
    return features.genre_indicator_matrix(_t(spark, root).game_genres)


# analytics ---------------------------------------------------------------------

def top_year_for_genre(spark: SparkSession, root: str, genre: str | None = None) -> DataFrame:
    return analytics.top_year_for_genre(_t(spark, root), genre)


def top_user_for_genre(spark: SparkSession, root: str, genre: str | None = None) -> DataFrame:
    return analytics.top_user_for_genre(_t(spark, root), genre)


def top_user_hours_by_year(spark: SparkSession, root: str, genre: str | None = None) -> DataFrame:
    return analytics.top_user_hours_by_year(_t(spark, root), genre)


def user_hours_by_year_map(spark: SparkSession, root: str, genre: str | None = None) -> DataFrame:
    return analytics.user_hours_by_year_map(_t(spark, root), genre)


def most_recommended(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return analytics.most_recommended(_t(spark, root), year)


def least_recommended(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return analytics.least_recommended(_t(spark, root), year)


def sentiment_by_year(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return analytics.sentiment_by_year(_t(spark, root), year)


def sentiment_by_review_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_by_review_year(_t(spark, root))


def genre_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_sentiment(_t(spark, root))


def sentiment_recommend_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_recommend_crosstab(_t(spark, root).labelled_reviews)


def hours_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hours_by_release_year(_t(spark, root))


def user_total_hours(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_total_hours(_t(spark, root))


def game_playtime_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.game_playtime_ranking(_t(spark, root))


def genre_playtime_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_playtime_summary(_t(spark, root))


def games_per_release_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.games_per_release_year(_t(spark, root))


def review_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_volume_by_year(_t(spark, root))


def recommend_rate_by_game(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recommend_rate_by_game(_t(spark, root))


def top_games_by_players_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_games_by_players_per_genre(_t(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_cooccurrence(_t(spark, root))


def user_top_genre(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_top_genre(_t(spark, root))


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_reviewers(_t(spark, root))


def recommend_vs_playtime(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recommend_vs_playtime(_t(spark, root))


def games_without_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.games_without_activity(_t(spark, root))


def repeated_reviews(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeated_reviews(_t(spark, root).flat_reviews)


# libraries -----------------------------------------------------------------------

def latest_library_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).library_snapshot


def library_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return library.library_count_mismatch(_t(spark, root).user_libraries)


def owned_never_played(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return library.owned_never_played(t.library_snapshot, t.games)


def user_library_stats(spark: SparkSession, root: str) -> DataFrame:
    return library.user_library_stats(_t(spark, root).library_snapshot)


def recent_activity_by_game(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return library.recent_activity_by_game(t.library_snapshot, t.games)


# profiling -------------------------------------------------------------------------

def playtime_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.playtime_profile(_t(spark, root).playtime)


def playtime_histograms(spark: SparkSession, root: str) -> DataFrame:
    return profile.playtime_histograms(profile.playtime_profile(_t(spark, root).playtime))


def playtime_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.playtime_box_stats(profile.playtime_profile(_t(spark, root).playtime))


def playtime_clusters(spark: SparkSession, root: str) -> DataFrame:
    return profile.playtime_clusters(profile.playtime_profile(_t(spark, root).playtime))


# quality ---------------------------------------------------------------------------

def catalog_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_key_violations(_t(spark, root).catalog)


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:

    t = _t(spark, root)
    return quality.raw_quality_report(t.catalog, t.user_reviews, t.user_libraries,
                                      fresh_dir(spark, "quarantine"))


# recommendations -------------------------------------------------------------------

def _lowest_feature_ids(t: GameTables, n: int) -> list[int]:
    """The ``n`` smallest item ids with features: default targets of the lookup jobs."""
    rows = t.item_features.select("item_id").orderBy("item_id").limit(n).collect()
    return [r.item_id for r in rows]


def genre_candidates(spark: SparkSession, root: str, target: int | None = None) -> DataFrame:
    t = _t(spark, root)
    if target is None:
        target = (_lowest_feature_ids(t, 1) or [0])[0]
    return recommend.genre_candidates(t.item_features, target)


def similar_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return _stored(recommend.similar_items(t.item_features, t.games), "similar_items", out)


def similar_items_for_game(spark: SparkSession, root: str, targets=None) -> DataFrame:
    """Defaults to the three smallest ids with features, one given twice, plus an unknown id."""
    t = _t(spark, root)
    if targets is None:
        ids = _lowest_feature_ids(t, 3)
        targets = ids + ids[:1] + [-1]
    return recommend.similar_items_for(t.item_features, t.games, targets)


def recommend_for_user(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    snapshot = t.library_snapshot
    return recommend.recommend_for_user(snapshot, recommend.similar_pairs(t.item_features))


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    snapshot = t.library_snapshot
    return recommend.evaluate_recommendations(snapshot, recommend.similar_pairs(t.item_features), t.games)


def also_played_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return _stored(coplay.also_played_games(t.playtime, t.games), "also_played_games", out)


def train_player_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return coplay.train_player_recommendations(t.playtime, t.library_snapshot)


# scorecards ---------------------------------------------------------------------------

def developer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scorecards.developer_scorecard(extract.first_listings(t.catalog, ("developer",)), t.playtime, t.reviews)


def player_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scorecards.player_review_sentiment(t.reviews, t.playtime, t.games)


def weekly_play_growth(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scorecards.weekly_play_growth(t.user_libraries, t.games)


def game_review_keywords(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scorecards.game_review_keywords(t.flat_reviews, t.games)


# deliveries ---------------------------------------------------------------------------

def refresh_game_features(spark: SparkSession, root: str, cutoff: str = "2016-12-01 00:00:00") -> DataFrame:
    """Records crawled before ``cutoff`` (UTC) are the first delivery, all others the next one."""
    from ludica.plans.deliveries import GameStore

    t = _t(spark, root)
    store = GameStore(spark, fresh_dir(spark, "store"), t.scorer)
    store.set_catalog(t.catalog)
    early = F.col("crawled_at") < F.lit(f"{cutoff}+00:00").cast("timestamp")
    store.apply("first", t.user_reviews.where(early), t.user_libraries.where(early))
    return store.apply("next", t.user_reviews.where(~early), t.user_libraries.where(~early))


def erase_users(spark: SparkSession, root: str, user_ids: DataFrame) -> DataFrame:
    """Store the game tables, erase the users in the column ``user_id`` from them, and return the features that are left."""
    from ludica.plans.deliveries import GameStore

    t = _t(spark, root)
    store = GameStore(spark, fresh_dir(spark, "store"), t.scorer)
    store.set_catalog(t.catalog)
    store.apply("all", t.user_reviews, t.user_libraries)
    return store.erase_users(user_ids)


# storage and interchange -------------------------------------------------------------

def staging_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from ludica.plans import interchange

    return interchange.staging_csv_roundtrip(_t(spark, root).flat_reviews, fresh_dir(spark, "staging"))


def jdbc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    from ludica.plans import interchange

    games = _t(spark, root).games
    return interchange.jdbc_roundtrip(games, interchange.embedded_derby_url(spark))


def load_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ludica.plans import build

    return build.load_warehouse(spark, root, out or fresh_dir(spark, "warehouse"))


def build_game_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ludica.plans import build

    return build.build_game_tables(spark, root, out or fresh_dir(spark, "build"))


def recover_missing_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ludica.plans import build

    return build.recover_missing_games(spark, root, out or fresh_dir(spark, "build"))


def publish_answer_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ludica.plans import build

    warehouse = fresh_dir(spark, "build")
    build.build_game_tables(spark, root, warehouse)
    return build.publish_answer_tables(spark, warehouse, out or fresh_dir(spark, "answers"))


# streaming -----------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str, job, dump: str) -> DataFrame:
    import os

    from ludica.streaming.ingest import job_paths

    out, checkpoint = job_paths(fresh_dir(spark, name))
    # Streams take a folder or a pattern; this pattern matches the dump alone.
    return job(spark, os.path.join(root, f"{dump}.parque[t]"), out, checkpoint)


def stream_extract_reviews(spark: SparkSession, root: str) -> DataFrame:
    from ludica.streaming import ingest

    return _stream(spark, root, "stream-reviews", ingest.stream_extract_reviews, "user_reviews")


def stream_extract_playtime(spark: SparkSession, root: str) -> DataFrame:
    from ludica.streaming import ingest

    return _stream(spark, root, "stream-playtime", ingest.stream_extract_playtime, "user_libraries")


def stream_review_counts_by_game(spark: SparkSession, root: str) -> DataFrame:
    from ludica.streaming import ingest

    return _stream(spark, root, "stream-review-counts", ingest.stream_review_counts_by_game,
                   "user_reviews")


def stream_latest_library_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from ludica.streaming import ingest

    return _stream(spark, root, "stream-snapshot", ingest.stream_latest_library_snapshot,
                   "user_libraries")


def stream_crawl_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    from ludica.streaming import ingest

    return _stream(spark, root, "stream-hourly", ingest.stream_crawl_counts_hourly, "user_libraries")


# approximate answers ---------------------------------------------------------------

def approx_distinct_players_per_game(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_players_per_game(_t(spark, root))


def approx_playtime_median_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_playtime_median_by_genre(_t(spark, root))


def approx_top_reviewed_games(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_reviewed_games(_t(spark, root))


def approx_similar_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recommend.approx_similar_items(t.item_features, t.games)


def genre_release_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_release_trend(_t(spark, root))


def user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_genre_affinity(_t(spark, root))


def player_segments(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    from ludica.plans import segments

    return segments.player_segments(user_genre_affinity(spark, root), k)


def review_length_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sentiment.review_length_profile(t.flat_reviews, t.scorer)
