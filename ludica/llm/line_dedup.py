"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.columns import BLANKS, fold_case, free_name, let, wide_hash
from ludica.llm.storage import stored


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The same rows and columns without common lines, and ``n_lines`` and ``n_dropped``.

    Lines are compared without surrounding white space and with A-Z in lower
    case.  One of at least ``min_chars`` characters that at least ``min_docs``
    rows hold stays only in the row with the largest id, in all its places there.
    A null or empty text is one empty line, and a text that loses nothing is
    returned as it is.  A null id is the smallest; rows of equal id and text are
    separate documents that keep or lose a line together.  The columns
    ``n_lines`` and ``n_dropped`` replace any of these names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    keys = F.transform(F.split(fold_case(text), "\n", -1), lambda line, n: F.struct(n.alias("n"), F.btrim(line, F.lit(BLANKS)).alias("key")))
    keys = F.transform(F.filter(keys, lambda x: F.length(x["key"]) >= min_chars),
                       lambda x: F.struct(x["n"].alias("n"), wide_hash(x["key"]).alias("hash")))
    # Only hashes are stored: both the count and the search for places read them.
    hashed = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), keys.alias("lines"))
                    .where(F.size("lines") > 0), "line-hashes")

    held = hashed.select("id", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    common = held.groupBy("hash").agg(F.count("*").alias("docs"), F.max("id").alias("keeper")) \
                 .where(F.col("docs") >= min_docs).select("hash", "keeper")
    places = hashed.dropDuplicates(["id", "text_hash"]).select("id", "text_hash", F.explode("lines").alias("line"))
    own_id, own_hash, gone = (free_name(name, docs.columns) for name in ("_id", "_hash", "_dropped"))
    dropped = places.join(common, places["line.hash"] == common["hash"]) \
                    .where(~F.col("id").eqNullSafe(F.col("keeper"))) \
                    .groupBy(F.col("id").alias(own_id), F.col("text_hash").alias(own_hash)) \
                    .agg(F.collect_list("line.n").alias(gone))

    base = docs.drop("n_lines", "n_dropped")
    joined = base.join(dropped, base[id_col].eqNullSafe(dropped[own_id]) & (F.xxhash64(text) == dropped[own_hash]), "left")
    kept = let(lines, lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone), lambda n: all_lines[n]), "\n"))
    return joined.select(
        *[F.when(F.col(gone).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else c for c in base.columns],
        (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"))
