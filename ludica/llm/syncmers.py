"""Document fingerprints of closed syncmers.

A text is a sequence of words and single marks.  Of all runs of ``K`` of them,
those are chosen whose smallest inner run of ``S``, by hash, lies at one of the
two ends.  The choice depends on the run alone, so an edit elsewhere in the text
changes nothing, and two texts choose the same anchors wherever they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.llm.columns import let
from ludica.llm.ranges import RANGE_BYTES, range_number

K = 8
S = 2
#: Words are letters and digits; scripts written without blanks count by character.
UNIT = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+|[^\s]"
MAX_RANGES = 2048


def anchors(text: Column) -> Column:
    """The anchors of a text in order, each as the 32-bit hash of its run.

    A text with fewer than ``K`` units, or so few that no run is chosen, has one
    anchor, its whole sequence; a null text or one without any unit has none.
    """
    units = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda unit: F.xxhash64(unit))
    inner = K - S + 1

    def chosen(unit: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(unit) - S), lambda n: F.xxhash64(F.slice(unit, n + 1, S)))
        return let(runs, lambda run: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(unit) - K),
                     lambda n: F.array_min(F.slice(run, n + 1, inner)) == F.least(run[n], run[n + inner - 1])),
            lambda n: F.hash(F.slice(unit, n + 1, K))))

    none = F.array().cast("array<int>")
    return let(units, lambda unit: let(
        F.when(F.size(unit) >= K, chosen(unit)).otherwise(none),
        lambda found: F.when((F.size(found) > 0) | (F.size(unit) == 0), found).otherwise(F.array(F.hash(unit)))))


def likeness(one: Column, other: Column) -> Column:
    """Shared anchors over all anchors of two texts, 0 to 1; 1 if neither has any."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              rows_per_range: int = 1000) -> tuple[DataFrame, Window]:
    """Each row's id and text in ranges of ids where the row that follows, by descending id, is at hand.

    The first row of a range also goes to the range before it, marked ``guest``,
    and the very first to the last.  Returns the rows and the window that orders
    them.  Null ids come last; repeated ids are ordered by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    limits = max(rows_per_range, count // MAX_RANGES), max(RANGE_BYTES, size // MAX_RANGES)
    rows = rows.withColumn("range", range_number(rows, "id", "text", *limits))
    # At most a few thousand ranges, whatever the size of the table.
    tops = rows.groupBy("range").agg(F.max("id").alias("top")).orderBy(F.desc("range")).collect()
    moves = [(tops[n].range, tops[n].top, tops[n - 1].range, n == 0) for n in range(len(tops))]
    kind = rows.schema["id"].dataType.simpleString()
    heads = docs.sparkSession.createDataFrame(moves, f"of long, top {kind}, to long, wraps boolean")
    placed = rows.join(F.broadcast(heads), (rows["range"] == heads["of"]) & rows["id"].eqNullSafe(heads["top"]), "left")
    home = F.struct(F.col("range").alias("in"), F.lit(False).alias("guest"))
    away = F.struct(F.col("to").alias("in"), F.lit(True).alias("guest"))
    placed = placed.select("id", "text", F.explode(F.when(F.col("of").isNull(), F.array(home)).otherwise(F.array(home, away))).alias("place"))
    return (placed.select("id", "text", "place.*"),
            Window.partitionBy("in").orderBy("guest", F.desc_nulls_last("id"), F.xxhash64("text")))


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited version, and how alike they are.

    The edit replaces the last third of the characters with the opening of the
    next text by descending id; the first text follows the last.  Columns: id,
    ``text``, ``edited``, ``anchors``, ``edited_anchors``, ``near_edited`` and
    ``near_next``.  A null text is empty.
    """
    rows, order = with_next(docs, id_col, text_col)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.left(F.col("text"), F.length("text") - third), F.left(F.col("next"), third))
    marked = rows.withColumn("next", F.coalesce(F.lead("text").over(order), F.lit(""))) \
        .withColumn("edited", edited).drop("next") \
        .withColumn("anchors", anchors(F.col("text"))) \
        .withColumn("next_anchors", F.lead("anchors").over(order)).where("not guest") \
        .withColumn("edited_anchors", anchors(F.col("edited")))
    return marked.select(F.col("id").alias(id_col), "text", "edited", "anchors", "edited_anchors",
                         likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                         likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
