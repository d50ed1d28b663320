"""The audit job: freeze a sample, queue header look-ups, compare and bound the error rate.

State lives in one audit folder: ``frozen`` with the sample (Parquet and CSV) and its metadata
(input identity, size, seed and time), ``log`` with the headers that the audit reused or fetched,
and a folder for each run with the header queue, the row outcomes and the reports. A rerun
with the same input, size and seed reuses the frozen sample; anything else is refused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.operators import audit, collection
from clockfix.session import folder_exists, reveal
from clockfix.sources.lineage import file_lineage, identity_digest, read_if_exists
from clockfix.sources.tables import SGML_LOG_SCHEMA

DEFAULT_SIZE = 10000
DEFAULT_SEED = 20261001


def freeze_sample(spark: SparkSession, release_path: str, folder: str, n: int = DEFAULT_SIZE,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw (or reload) the frozen sample of ``n`` release rows saved in ``folder``."""
    identity = identity_digest(file_lineage(spark, release_path, "release"))
    meta = read_if_exists(spark, f"{folder}/frozen/sample_meta", "json")
    if meta is not None:
        saved = meta.first()
        if (saved["input_identity"], int(saved["sample_size"]), int(saved["seed"])) != (identity, n, seed):
            raise ValueError("the saved audit sample was drawn from other input, size or seed")
        return spark.read.parquet(f"{folder}/frozen/sample")
    release = spark.read.parquet(release_path)
    population = release.count()
    if not 0 < n <= population:
        raise ValueError(f"sample size {n} must be positive and at most the {population} release rows")
    sample = audit.draw_sample(release, n, seed, population)
    attempt = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    sample.write.mode("errorifexists").parquet(f"{attempt}/sample")
    saved = spark.read.parquet(f"{attempt}/sample")
    saved.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{attempt}/sample_csv")
    spark.createDataFrame(
        [(identity, n, seed, population, dt.datetime.now(dt.timezone.utc).isoformat())],
        "input_identity string, sample_size long, seed long, population long, frozen_at string",
    ).coalesce(1).write.mode("errorifexists").json(f"{attempt}/sample_meta")
    reveal(spark, attempt, f"{folder}/frozen")
    return spark.read.parquet(f"{folder}/frozen/sample")


def audit_release(spark: SparkSession, release_path: str, log: DataFrame, folder: str,
                  n: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED, max_attempts: int = 2) -> DataFrame:
    """Run the audit of a release against a header log; returns the one-row summary.

    Writes the queue of headers still to fetch for sampled accessions, the row outcomes, the
    summary, counts by provenance and unavailable rows by error text into a new run folder
    under ``folder``; the frozen sample is shared by all runs.
    """
    sample = freeze_sample(spark, release_path, folder, n, seed)
    run = f"{folder}/runs/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%fZ')}"
    targets = audit.audit_targets(sample)
    queue = collection.pending_headers(targets, audit.sampled_log(sample, log), max_attempts, audit=True)
    queue.write.mode("errorifexists").parquet(f"{run}/queue")
    outcomes = audit.audit_outcomes(sample, log)
    outcomes.write.mode("errorifexists").parquet(f"{run}/outcomes")
    saved = spark.read.parquet(f"{run}/outcomes")
    audit.audit_by_provenance(saved).write.mode("errorifexists").parquet(f"{run}/by_provenance")
    audit.audit_unavailable(saved).write.mode("errorifexists").parquet(f"{run}/unavailable")
    audit.audit_summary(saved).write.mode("errorifexists").parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest finished run of the audit in ``folder``; its summary is written last."""
    if not folder_exists(spark, f"{folder}/runs"):
        return None
    summaries = spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(f"{folder}/runs")
    finished = summaries.select(F.regexp_extract("path", r"^(.*/runs/[^/]+)/summary/", 1).alias("run")).filter("run <> ''")
    return finished.agg(F.max("run")).first()[0]


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The headers that the audit in ``folder`` reused or fetched so far."""
    schema = SGML_LOG_SCHEMA
    if not folder_exists(spark, f"{folder}/log"):
        return spark.createDataFrame([], schema).select(*audit.LOG_COLUMNS)
    shards = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/log")
    return shards.select(*audit.LOG_COLUMNS)


def extend_log(spark: SparkSession, release_path: str, cache: DataFrame, responses: DataFrame, folder: str,
               n: int = DEFAULT_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add reused and newly fetched headers to the audit's log, judge the sample by it, return the log.

    Rows that the log already holds are not added again, so a stopped run can be repeated.
    """
    sample = freeze_sample(spark, release_path, folder, n, seed)
    reused = audit.reuse_cached_headers(sample, cache).select(*audit.LOG_COLUMNS)
    known = read_log(spark, folder).select("accession_number")
    _append(reused.join(known, "accession_number", "left_anti"), folder)
    _append(audit.new_attempts(sample, read_log(spark, folder), responses), folder)
    log = read_log(spark, folder)
    audit_release(spark, release_path, log, folder, n, seed)
    return log


def _append(rows: DataFrame, folder: str) -> None:
    rows.write.mode("errorifexists").parquet(f"{folder}/log/shard-{uuid.uuid4().hex[:12]}")
