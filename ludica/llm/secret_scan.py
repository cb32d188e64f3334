"""Secrets in text, judged by how many owners hold the same value.

A credential that many owners hold was copied from documentation; one that a
single owner holds looks live.  Patterns find candidates, their hashes are
counted over the whole corpus by distinct repository and owner, and the counts
decide.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.llm.columns import free_name
from ludica.llm.storage import stored

#: Kinds in the order in which equal positions are listed.
KINDS = ("assign", "access", "hex", "opaque")

# An assignment is matched with any value length first and then dropped if the
# value is short, because a short one still uses up its text.
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Other long values that mix digits with both letter cases; live only by their owners.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}={0,2}")
_KEYWORD = re.compile(r"(?i:passw|secret|token|api_?key)", re.ASCII)

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Candidates as (kind, start, end, value) by start, then kind; offsets count code points."""
    found = []
    if _KEYWORD.search(text):
        found += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    found += [("opaque", *m.span(), m[0]) for m in _OPAQUE.finditer(text)
              if all(m.end() <= start or end <= m.start() for start, end in taken)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _candidates(texts: pa.Array) -> pa.Array:
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]
    rows = []
    for text in texts:
        found = find_spans(text.as_py() or "")
        rows.append([(kind, start, end, hashlib.sha256(value.encode()).hexdigest()) for kind, start, end, value in found])
    return pa.array([[dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in row] for row in rows],
                    pa.list_(pa.struct(fields)))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repo_col: str | None = None, common_owners: int = 3) -> DataFrame:
    """One row per input row: its id, the text's hash and its judged spans.

    ``spans`` is an array of kind, start, end, value (SHA-256), repos, owners and
    ``live``.  A value that ``common_owners`` or more owners hold is a copied
    example and not live.  ``repo_col`` defaults to the id: each document is a
    repository of its own.  Spans of the kind ``opaque`` appear only if live.
    A null text is empty; a null owner or repository counts as one of its own.
    Repeated rows are each reported.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("\0")).alias("owner"),
        F.coalesce(F.col(repo_col or id_col).cast("string"), F.lit("\0")).alias("repo"),
        F.arrow_udf(_candidates, SPANS)(F.col(text_col)).alias("found"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.select("row", "owner", "repo", F.explode("found").alias("span"))
    value = F.col("span.value").alias("value")

    def holders(column: str) -> DataFrame:
        # Distinct first, so that a value held by a third of all rows is counted in parts.
        return spans.select(value, column).distinct().groupBy("value").agg(F.count("*").alias(f"{column}s"))

    counted = holders("owner").join(holders("repo"), "value")
    judged = spans.withColumn("value", value).join(counted, "value").select("row", F.struct(
        F.col("span.start").alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).cast("int").alias("order"),
        F.col("span.kind").alias("kind"), F.col("span.end").alias("end"), "value", "repos", "owners",
        (F.col("owners") < common_owners).alias("live")).alias("span"))
    judged = judged.where("span.kind != 'opaque' or span.live")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    return rows.join(by_row, "row", "left").select(
        F.col("id").alias(id_col), "text_hash",
        F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
           common_owners: int = 3, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with live-looking secrets replaced by ``mark``.

    Widely copied examples stay.  Overlapping spans are replaced together.
    """
    found = scan(docs, id_col, text_col, owner_col, common_owners=common_owners)
    own_id, own_hash, marks = (free_name(name, docs.columns) for name in ("_id", "_hash", "_live"))
    live = found.select(F.col(id_col).alias(own_id), F.col("text_hash").alias(own_hash),
                        F.filter("spans", lambda s: s["live"]).alias(marks)) \
                .where(F.size(marks) > 0).dropDuplicates([own_id, own_hash])
    marked = docs.join(live, docs[id_col].eqNullSafe(live[own_id]) & (F.xxhash64(docs[text_col]) == live[own_hash]), "left")
    text = F.col(text_col)
    # Walk over the spans by start: what was built so far, and up to where the text is used.
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.when(fresh, F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    cut = F.aggregate(marks, begin, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return marked.withColumn(text_col, F.when(F.col(marks).isNotNull(), cut).otherwise(text)).select(docs.columns)
