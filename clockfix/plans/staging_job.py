"""Staging a dated release: every table that ships, and one manifest that describes them all.

The manifest names each table with its role, row count, size and digest, and records the version, the
snapshot's date and source, the population counts and the audit. Everything is written beside the
staging folder, checked against the saved manifest, and only then given its name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.operators import release as rel
from clockfix.plans import audit_job
from clockfix.plans.release_job import check_inputs, commit_version, next_version, verify_assets
from clockfix.session import folder_exists, reveal
from clockfix.sources.files import table_digests
from clockfix.sources.lineage import file_lineage, identity_digest
from clockfix.sources.tables import LIVE_LOG_SCHEMA, SGML_LOG_SCHEMA, union_files

COMPANIONS = ("companies", "addresses", "tickers", "former_names", "files")
MANIFEST_SCHEMA = (
    "version string, snapshot_date string, population struct<rows_n: long, supported_rows: long, unresolved_rows: long>, "
    "source map<string, string>, audit struct<sample_size: long, seed: long, frozen_at: string, sampled_rows: long, "
    "verified_rows: long, errors: long, unavailable_rows: long, error_upper_95_among_verifiable: double>, "
    "tables array<struct<name: string, role: string, optional: boolean, row_count: long, size_bytes: long, sha256: string>>")


@dataclass
class Release:
    """What a release is made of.

    ``path`` holds the corrected release, ``live`` and ``sgml`` the observation logs behind it, ``ledger``
    the record of these files from when the correction ran, and ``audit`` the finished audit of ``path``.
    ``source`` describes the archive in a few words and numbers, ``companions`` are tables to ship beside.
    """

    path: str
    live: list[str]
    sgml: list[str]
    ledger: str
    audit: str
    version: str
    snapshot_date: str
    source: dict[str, str]
    companions: dict[str, DataFrame] = field(default_factory=dict)


def stage_release(spark: SparkSession, release: Release, out: str) -> DataFrame:
    """Write all tables of ``release`` and their manifest to the new folder ``out``; returns the tables' entries.

    Refuses an existing folder, inputs that changed, came or went since the correction, an audit of
    another release, and rows without provenance.
    """
    out = out.rstrip("/")
    if folder_exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    check_inputs(spark, {"live": release.live, "sgml": release.sgml}, release.ledger, new_files=False)
    run = audit_job.latest_run(spark, release.audit)
    if run is None:
        raise FileNotFoundError(f"{release.audit} holds no finished audit")
    frozen = spark.read.json(f"{release.audit}/frozen/sample_meta").first()
    if frozen["input_identity"] != identity_digest(file_lineage(spark, release.path, "release")):
        raise ValueError("the audit describes another release")
    filings = spark.read.parquet(release.path)
    population = rel.release_population(filings).first()

    headers = [union_files(spark, release.sgml, SGML_LOG_SCHEMA), audit_job.read_log(spark, release.audit)]
    summary = spark.read.parquet(f"{run}/summary")
    tables = {
        "filings.parquet": ("filings", filings),
        "sgml_observations.parquet": ("sgml", rel.merge_header_evidence(headers)),
        "live_json_timestamp_observations.parquet": ("live", rel.merge_live_evidence([union_files(spark, release.live, LIVE_LOG_SCHEMA)])),
        "audit_sample.csv": ("audit_sample", spark.read.parquet(f"{release.audit}/frozen/sample")),
        "audit_outcomes.parquet": ("audit_outcomes", spark.read.parquet(f"{run}/outcomes")),
        "audit_summary.parquet": ("audit_summary", summary),
        "source_manifest.parquet": ("source", spark.createDataFrame([tuple(release.source.values())], list(release.source))),
    } | {f"{name}.parquet": ("companion", df) for name, df in release.companions.items()}

    attempt = f"{out}.attempt-{uuid.uuid4().hex[:12]}"
    counts = [(name, role, role == "companion", _written(df, f"{attempt}/{name}")) for name, (role, df) in tables.items()]
    entries = spark.createDataFrame(counts, "name string, role string, optional boolean, row_count long").join(
        table_digests(spark, attempt), "name").orderBy("name").collect()
    audit = (frozen["sample_size"], frozen["seed"], frozen["frozen_at"], *summary.first())
    spark.createDataFrame([(release.version, release.snapshot_date, tuple(population), release.source, audit,
                            [tuple(e) for e in entries])], MANIFEST_SCHEMA).coalesce(1).write.json(f"{attempt}/_manifest")
    damaged = verify_assets(spark, attempt, staged_tables(spark, attempt)).filter("status <> 'ok'").collect()
    if damaged or len(entries) < len(tables):
        raise RuntimeError(f"the staged files differ from their manifest: {[(d['name'], d['status']) for d in damaged]}")
    reveal(spark, attempt, out)
    return staged_tables(spark, out)


def staged_tables(spark: SparkSession, out: str) -> DataFrame:
    """The manifest's entries of the release staged in ``out``, one row per table."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{out}/_manifest").select(F.inline("tables"))


def _written(df: DataFrame, path: str) -> int:
    if path.endswith(".csv"):
        df.coalesce(1).write.option("header", True).csv(path)
        return df.count()
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def prepare_release(spark: SparkSession, release: Release, root: str) -> DataFrame:
    """Stage ``release`` as a new version under ``root`` and make it current; returns the commit record."""
    root = root.rstrip("/")
    version, previous = next_version(spark, root, spark.read.parquet(release.path), release.version)
    stage_release(spark, release, f"{root}/{version}")
    return commit_version(spark, f"{root}/{version}", "filings.parquet", version, previous)
