"""The text jobs as functions of (spark, folder of the tables)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import (context_packing, decontamination, host_reputation, language_id, near_duplicates,
                            quality_model, ranked_search, secret_scan, syncmers, web_archive)
from commitlens.llm import personal_data as pii
from commitlens.session import require_checkpoint_root, scratch_path
from commitlens.sources.tables import read_table


def _held_out() -> Column:
    """A fifth of the documents, set aside by their id: no model learns from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, base, "documents")
    model = language_id.train(docs.where(~_held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    require_checkpoint_root(spark)
    described = quality_model.describe(read_table(spark, base, "documents")).checkpoint()
    labels = (read_table(spark, base, "labels").where("quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("label")))
    model = quality_model.train(described.where(~_held_out()).join(labels, "doc_id"))
    scored = quality_model.score_quality(described, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-copies of every document, linked at 85 % of common five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, and how it holds when a quarter of the text is replaced."""
    compared = syncmers.compare_with_edits(read_table(spark, base, "documents"))
    return compared.withColumns({c: F.base64(c) for c in ("fingerprint", "edited_fingerprint")})


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence, its token ids as a checksum."""
    packed = context_packing.pack_documents(read_table(spark, base, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_id")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the plain patterns' spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, base, "documents"))
    return found.select("doc_id", *[_count(F.col("known"), k) for k in pii.KINDS],
                        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the known patterns' spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents"))
    known = F.filter("spans", lambda x: x.kind != "random")
    return found.select("doc_id", *[_count(known, k) for k in ("assign", "access", "hex")],
                        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited copies included."""
    return decontamination.benchmark_copies(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


# Sites and sections of the crawl that are decided by hand.
CRAWL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each crawled page, by rule or by how many of its host's pages hold an article."""
    pages = read_table(spark, base, "pages")
    labelled = pages.select("page_id", "url", host_reputation.has_article(F.col("html")).alias("good"))
    return host_reputation.judge_pages(labelled, CRAWL_RULES)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every crawled page as read back from web archives that store equal pages once."""
    require_checkpoint_root(spark)
    found = web_archive.archive_pages(read_table(spark, base, "pages"), scratch_path(spark, f"archives-{uuid.uuid4().hex}"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def closest_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
