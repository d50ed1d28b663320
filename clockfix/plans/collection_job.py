"""Collection planning and ingestion jobs that save their queues and observation shards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clockfix.functions.vocabulary import HEADER_ARCHIVE
from clockfix.operators import collection, live_files
from clockfix.sources.lineage import identity_digest, lineage_of, read_if_exists


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def plan_live_collection(spark: SparkSession, release: DataFrame, raw: DataFrame, reports: DataFrame,
                         folder: str, since: str = "2024-01-01", input_paths: list[str] | tuple = (),
                         sample_n: int | None = None, seed: int = 0) -> DataFrame:
    """Raw rows to look up in live JSON: every row of each pending block.

    The block selection (optionally a frozen sample of ``sample_n`` blocks) is saved once with
    its cutoff, sample parameters and input identity; a rerun reuses it (refusing other
    parameters or changed inputs) and leaves out blocks settled by their fetch reports.
    """
    identity = identity_digest(lineage_of(spark, {"input": list(input_paths)})) if input_paths else ""
    params = f"{since}|{sample_n}|{seed}"
    saved = read_if_exists(spark, f"{folder}/selection_meta", "json")
    if saved is None:
        blocks = collection.unresolved_blocks(release, raw, since).cache()
        if blocks.isEmpty():
            raise ValueError(f"no block holds an unresolved filing on or after {since}")
        collection.sample_blocks(blocks, sample_n, seed).write.mode("errorifexists").parquet(f"{folder}/selection")
        blocks.unpersist()
        selection = spark.read.parquet(f"{folder}/selection")
        spark.createDataFrame([(params, identity, _stamp())], "parameters string, input_identity string, saved_at string"
                              ).coalesce(1).write.json(f"{folder}/selection_meta")
    else:
        meta = saved.first()
        if (meta["parameters"], meta["input_identity"]) != (params, identity):
            raise ValueError("the saved block selection used other parameters or other inputs")
        selection = spark.read.parquet(f"{folder}/selection")
    pending = collection.pending_blocks(selection, reports)
    targets = collection.block_targets(raw, pending).select("source_file", "cik", "accession_number", "zip_text")
    path = f"{folder}/queue-{_stamp()}"
    targets.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def plan_header_collection(spark: SparkSession, release: DataFrame, log: DataFrame, folder: str,
                           max_attempts: int = 2, base: str = HEADER_ARCHIVE) -> DataFrame:
    """The header queue for unresolved accessions, saved before any fetch."""
    queue = collection.plan_header_collection(release, log, max_attempts, base)
    path = f"{folder}/queue-{_stamp()}"
    queue.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_live_responses(spark: SparkSession, targets: DataFrame, responses: DataFrame, observations: str,
                          reports: str) -> DataFrame:
    """Match fetched live files and append the observations and the block reports to their logs.

    Reports come last: a run stopped between the two leaves its blocks pending, and observations
    that are then saved again change no result. Returns the new observations.
    """
    found, report = live_files.match_live_responses(targets, responses)
    shard = f"shard-{_stamp()}"
    found.write.mode("errorifexists").parquet(f"{observations}/{shard}")
    report.write.mode("errorifexists").parquet(f"{reports}/{shard}")
    return spark.read.parquet(f"{observations}/{shard}")


def ingest_header_responses(spark: SparkSession, responses: DataFrame, log: str) -> DataFrame:
    """Parse fetched headers and append them to the header log as a new shard."""
    parsed = collection.parse_headers(responses)
    shard = f"{log}/shard-{_stamp()}"
    parsed.write.mode("errorifexists").parquet(shard)
    written = spark.read.parquet(shard)
    return written.select(*parsed.columns)
