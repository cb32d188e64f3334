"""CSV staging files and typed Parquet tables.

CSV is only an interchange format here (the original pipeline handed files
between processes as CSV).  Free text survives the round trip because the
writer quotes every field that needs it with RFC 4180 doubling, keeps
leading and trailing blanks, writes an empty string as ``""`` and a null as
nothing; the reader uses the same settings, an explicit schema, and
multi-line records.  Multi-line CSV files cannot be split, so keep CSV for
hand-offs and Parquet between stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV of ``df``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with an explicit schema."""
    opts = dict(_CSV_OPTIONS)
    # A quoted empty field is an empty string; an unquoted empty field comes
    # back from the parser as the null marker, which then reads as null.
    opts["emptyValue"] = ""
    # It is drawn anew for each read, so that no text written before can equal it.
    opts["nullValue"] = f"null-{uuid.uuid4().hex}"
    return (spark.read.schema(schema).options(**opts)
                 .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by position, cast to the declared types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select([F.col(src).cast(f.dataType).alias(f.name)
                      for src, f in zip(df.columns, schema.fields)])


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> None:
    """Store ``df`` (conformed to ``schema`` when given) as Parquet, replacing ``path``."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _hadoop(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _hadoop(spark, path)
    return files.exists(place)


def changed_at(spark: SparkSession, path: str) -> int | None:
    """When the newest file at or below ``path`` was written (ms), or None if there is no file."""
    place, files = _hadoop(spark, path)
    if not files.exists(place):
        return None
    newest, listed = None, files.listFiles(place, True)
    while listed.hasNext():
        newest = max(newest or 0, listed.next().getModificationTime())
    return newest
