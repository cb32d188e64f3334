"""Readers for the three crawled dumps: Parquet tables, or the crawler's own line files.

Each reader selects the columns of the dump's schema with explicit types, so
a job that only needs a few fields prunes the rest at the scan.
"""

from __future__ import annotations

import os

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica import schemas
from ludica.sources.text_formats import scan_jsonl, scan_pyliteral

CATALOG = "game_catalog"
REVIEWS = "user_reviews"
LIBRARIES = "user_libraries"

# What the game tables need of each review and of each library entry.
REVIEW_FIELDS = ("posted", "item_id", "recommend", "review")
PLAY_FIELDS = ("item_id", "playtime_forever")
NAME_FIELDS = ("item_id", "item_name")

_SCHEMAS = {
    CATALOG: schemas.GAME_CATALOG,
    REVIEWS: schemas.USER_REVIEWS,
    LIBRARIES: schemas.USER_LIBRARIES,
}


def table_path(root: str, name: str) -> str:
    """Path of dump ``name`` under ``root`` (a folder of ``<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def _only(schema: T.StructType, wanted: tuple[str, ...]) -> T.StructType:
    """``schema`` with just the ``wanted`` fields in the elements of its lists of records."""
    fields = []
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            kind = T.ArrayType(T.StructType([f for f in kind.elementType.fields if f.name in wanted]))
        fields.append(T.StructField(field.name, kind))
    return T.StructType(fields)


def read_dump(spark: SparkSession, root: str, name: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Read one dump and conform it to its declared schema.

    ``fields`` names the fields needed of each review or library entry; the scan reads no others.  The
    optimizer drops unused columns by itself, but of the fields inside a list it keeps all once two are used.  The
    ``select`` with casts pins every column to the declared type (a no-op when they already match).
    """
    schema, path = _SCHEMAS[name], table_path(root, name)
    df = spark.read.parquet(path)
    if fields is not None:
        schema = _only(schema, fields)
        df = spark.read.schema(_only(df.schema, fields)).parquet(path)
    df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if name in _SPREAD:
        df = spread_input(df)
    return df


# Dumps whose rows fan out (nested lists) or feed Python scoring; they are
# spread over the cluster's cores when the files alone give too few splits.
_SPREAD = {REVIEWS, LIBRARIES}


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if its scan has fewer splits.

    A dump stored as a few large row groups is read by a few tasks only; the
    nested lists it holds are then exploded, de-duplicated and scored by
    those few tasks.  Many-file inputs already have enough splits and are
    left untouched (no extra shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_dump(spark, root, CATALOG)


def read_reviews(spark: SparkSession, root: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    return read_dump(spark, root, REVIEWS, fields)


def read_libraries(spark: SparkSession, root: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    return read_dump(spark, root, LIBRARIES, fields)


@dataclass(frozen=True)
class Dumps:
    """The three dumps, and the path that each is read from; ``game_names`` has the libraries with the names of their games."""

    catalog: DataFrame
    reviews: DataFrame
    libraries: DataFrame
    game_names: DataFrame
    files: dict[str, str]


def stored_dumps(spark: SparkSession, root: str) -> Dumps:
    """The dumps stored as Parquet below ``root``."""
    files = {name: table_path(root, name) for name in _SCHEMAS}
    return Dumps(read_catalog(spark, root), read_reviews(spark, root, REVIEW_FIELDS), read_libraries(spark, root, PLAY_FIELDS),
                 read_libraries(spark, root, NAME_FIELDS), files)


def raw_dumps(spark: SparkSession, catalog: str, reviews: str, libraries: str) -> Dumps:
    """The dumps as the crawler wrote them: JSON lines, and Python literals for reviews and libraries.

    The catalogue's ``line_no`` is the line's place in the file, however the file is split for reading.
    """

    def fields(name: str, without: str) -> T.StructType:
        return T.StructType([f for f in _SCHEMAS[name].fields if f.name != without])

    owned = scan_pyliteral(spark, libraries, fields(LIBRARIES, "crawled_at"))
    return Dumps(scan_jsonl(spark, catalog, fields(CATALOG, "line_no"), place="line_no"),
                 scan_pyliteral(spark, reviews, fields(REVIEWS, "crawled_at")), owned, owned,
                 {CATALOG: catalog, REVIEWS: reviews, LIBRARIES: libraries})
