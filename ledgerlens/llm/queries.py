"""Each operator applied to a whole stored table: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bpe, langid, license_scan, packing, simhash, substrings, suffixes, topk,
                            url_rules)

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
             ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: the place of every piece of every document."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best rows by inner product for each hundredth vector, against all vectors."""
    vectors = _read(spark, folder, "embeddings").where(topk.is_finite(F.col("embedding")))
    rows = vectors.select("vec_id", topk.quantize(F.col("embedding")).alias("weights"))
    return topk.top_k(rows, rows.where("vec_id % 100 = 0"), 10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(False))
    model = langid.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        langid.identify(docs, F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.scan_licenses(_read(spark, folder, "documents"))
    own = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0))["at"].alias("first_word"),
        F.try_element_at("places", F.lit(-1))["at"].alias("last_word"),
        F.array_join(own, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document after removal of repeated passages."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = _read(spark, folder, "documents")
    encoded = docs.select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(spark, F.col("ids")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and digest of every document after removal of strings of 200 bytes that repeat."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return suffixes.cut_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
