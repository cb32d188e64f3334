"""Schemas of the raw dumps and of the tables the library builds.

Raw readers always apply these explicitly: nothing is inferred, ids that
arrive as text stay text until a job parses them.
"""

from pyspark.sql import types as T

REVIEW_ELEMENT = T.StructType([
    T.StructField("funny", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("last_edited", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("review", T.StringType()),
])

LIBRARY_ELEMENT = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("playtime_forever", T.IntegerType()),
    T.StructField("playtime_2weeks", T.IntegerType()),
])

GAME_CATALOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("app_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("reviews_url", T.StringType()),
    T.StructField("specs", T.ArrayType(T.StringType())),
    T.StructField("price", T.StringType()),
    T.StructField("early_access", T.BooleanType()),
    T.StructField("id", T.StringType()),
    T.StructField("developer", T.StringType()),
])

USER_REVIEWS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
    T.StructField("crawled_at", T.TimestampType()),
])

USER_LIBRARIES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("items_count", T.IntegerType()),
    T.StructField("platform_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("items", T.ArrayType(LIBRARY_ELEMENT)),
    T.StructField("crawled_at", T.TimestampType()),
])

# Tables built by the batch pipeline.
GAMES = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("item_name", T.StringType()),
    T.StructField("year_release", T.IntegerType()),
])

GAME_GENRES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("genre", T.StringType()),
])

PLAYTIME = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("playtime", T.IntegerType()),
])

FLAT_REVIEWS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("review", T.StringType()),
    T.StructField("year_review", T.IntegerType()),
])

REVIEWS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("year_review", T.IntegerType()),
    T.StructField("sentiment", T.IntegerType()),
])

GAMES_AUX = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("overall_review_sentiment", T.DoubleType()),
    T.StructField("norm_average_playtime", T.DoubleType()),
])

LIBRARY_SNAPSHOT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("playtime_forever", T.IntegerType()),
    T.StructField("playtime_2weeks", T.IntegerType()),
    T.StructField("crawled_at", T.TimestampType()),
])
