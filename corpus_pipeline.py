"""The corpus pipeline: from raw documents to a clean sample in the target mixture.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns of docs; the last
adds what it measured. ``folder`` holds the ``<table>.parquet`` inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.llm import decontaminate, language, mixing, personal, simhash
from clockfix.llm.shared import saved
from clockfix.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language can be told."""
    found = language.identify(docs, language.train(docs))
    return found.filter("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, or one without an id if none has any.

    Documents are told apart by id and text together, as ids may be missing or shared.
    """
    name = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")
    named = docs.select(name.alias("name"), "doc_id", "text")
    groups = simhash.near_duplicates(named, key="name").select(F.col("id").alias("name"), "component").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "name"))
    kept = named.select("name", "doc_id").distinct().join(groups, "name").groupBy("component").agg(first.alias("first"))
    kept = saved(kept.select("first.name"), "kept-documents")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, name.alias("name")).join(kept, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that repeat a passage of a benchmark item."""
    found = decontaminate.find_matches(docs, read_table(spark, folder, "benchmark"))
    return found.filter(F.size("spans") == 0).select("row.*")


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws a sample whose tokens meet the target shares of sources, languages and topics."""
    found = mixing.mix(docs).filter("sampled")
    return found.select("row.*", "topic", "n_tokens", "probability")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("personal_data", no_personal_data),
    ("mixture", target_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents, each saved before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
