"""Corpus jobs over a folder of ``<table>.parquet`` inputs, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.llm import (
    alignment,
    decontaminate,
    embeddings,
    language,
    manifest,
    mixing,
    passages,
    personal,
    secrets,
    sharding,
    simhash,
    spans,
    substrings,
    webpages,
)
from clockfix.session import work_folder
from clockfix.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that stand in a window of a benchmark item, and the items found."""
    found = decontaminate.find_matches(read_table(spark, folder, "documents").select("doc_id", "text"),
                                       read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language; a quarter of the ids is kept out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.filter(~held_out)))
    return found.select("row.doc_id", "language", "score", "rejected").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def _digest(found: DataFrame, kinds: tuple[str, ...], known: int) -> DataFrame:
    return found.select("row.doc_id", *[spans.count(F.col("known"), i).alias(f"n_{kinds[i]}") for i in range(known)],
                        F.sha2(spans.listed(F.col("known"), kinds), 256).alias("base_sha256"),
                        spans.listed(F.col("spans"), kinds).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of passwords, keys and random-looking tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _digest(secrets.find(docs), secrets.KINDS, 3)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _digest(personal.find(docs), personal.KINDS, 4)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes it keeps once strings of 100 bytes that occur earlier are cut."""
    found = substrings.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words it keeps once passages of earlier documents are cut."""
    found = passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select("row.doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of links, its group, and whether it stands for the group."""
    found = embeddings.near_duplicates(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page with its main text."""
    found = webpages.extract(read_table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance in a sample of the target mixture, and whether it was drawn."""
    found = mixing.mix(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability", "sampled")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in eight written shards that all have the corpus's mixture of sources."""
    found = sharding.write_shards(read_table(spark, folder, "documents"), work_folder(spark, "shards"), shards=8)
    text = F.coalesce("row.text", F.lit(""))
    return found.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its proof in the table's manifest, tried on a copy in which a seventh is tampered with."""
    docs = read_table(spark, folder, "documents")
    original = manifest.leaf("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.leaf("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", original.alias("leaf"), F.when(tampered, changed).alias("changed"))
    found = manifest.prove(leaves, group="lang", order="doc_id")
    folded = manifest.fold(F.coalesce("row.changed", "row.leaf"), F.col("proof"))
    return found.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its tokens in two vocabularies and how common their links are in the corpus."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

    def digest(groups):
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = alignment.align(read_table(spark, folder, "documents"), *vocabularies, kept=digest)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
