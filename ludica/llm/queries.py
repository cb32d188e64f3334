"""The operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` is a folder that holds ``documents.parquet`` with ``doc_id``, ``text``,
``lang`` and ``source``, and for ``grade_quality`` also ``labels.parquet`` with
``doc_id``, ``quality`` and ``toxic``; ``embeddings.parquet`` has ``vec_id`` and ``embedding``,
and ``pages.parquet`` has ``page_id``, ``url`` and ``html``.  Each result has a row per document or page (packing: per piece,
whitening: per component) with digests of the real outputs, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm import (
    bpe, exact_dedup, jaccard, language, line_dedup, packing, quality, secret_scan, substrings, syncmers,
    warc, whitening,
)
from ludica.llm.storage import shared_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language and its score for every document, learned from those that aren't held out."""
    docs = _documents(spark, root)
    filters = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.predict(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade (0 toxic, 1 poor, 2 good) of every document, and whether it is more likely good than not."""
    docs = _documents(spark, root)
    ratings = quality.grade_labels(spark.read.parquet(f"{root}/labels.parquet"))
    model = quality.train(docs.where(~held_out(F.col("doc_id"))), ratings)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality.predict(F.col("text"), model, least=2).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.expected").alias("expected_grade"),
                        F.col("found.reaches").alias("p_good"), (F.col("found.reaches") >= 0.5).alias("keep"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every tokenised document in training sequences of 1024 tokens."""
    packed = packing.pack(_documents(spark, root), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by links between texts that share 85 % of their four-word sequences."""
    return jaccard.link(_documents(spark, root), size=4, percent=85)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: numbers by kind, places, and how many look live."""
    found = secret_scan.scan(_documents(spark, root))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _sha256(secret_scan.span_list(base)).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """Of documents with the same text but for the case of A-Z, which one stays."""
    found = exact_dedup.deduplicate(spark, f"{root}/documents.parquet", shared_path(spark, "dedup-stream"))
    return found.withColumnRenamed("digest", "text_sha256")


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more documents share."""
    kept = line_dedup.drop_common_lines(_documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 13 words or more that an earlier one holds."""
    kept = substrings.drop_repeated_passages(_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    found = syncmers.compare_with_edit(_documents(spark, root))
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"), _sha256(F.col("edited")).alias("edited_sha256"),
                        F.array_join("anchors", " ").alias("fingerprint"),
                        F.array_join("edited_anchors", " ").alias("edited_fingerprint"), "near_edited", "near_next")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = _documents(spark, root).select("doc_id", bpe.encode_and_decode(F.col("text"), tokenizer_file()).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        _sha256(F.col("coded.ids")).alias("ids_sha256"), _sha256(F.col("coded.text")).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates on the four main components, scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into seekable web archives and list the records that are read back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = shared_path(spark, "web-archive")
    found = warc.read(warc.write(pages, folder), folder)
    return found.select(F.col("id").cast("long").alias("page_id"), F.col("size").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
