"""Extraction of an archive into six typed tables, written all-or-nothing.

Each table is written into its own attempt folder under ``<out>/staging``; a row-count file
marks an attempt complete. The manifest (table, rows, path) is written last and is the only
thing readers trust, so no table is exposed until all are written. A stopped run resumes:
completed attempts are reused and the rest are written again into new attempt folders, giving
the same tables because every step is deterministic. A resumed run refuses another archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clockfix.operators import extract
from clockfix.operators.release import table_fingerprint
from clockfix.sources.lineage import read_if_exists

TABLES = ("filings", "companies", "addresses", "tickers", "former_names", "files")


def snapshot_tables(members: DataFrame, docs: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six extracted tables of an archive (lazy). ``docs`` may hold the primaries already
    parsed by :func:`extract.primaries`, so that the JSON is parsed once for all tables."""
    docs = docs if docs is not None else extract.primaries(members)
    recent = extract.recent_filing_records(docs)
    history = extract.history_filing_records(docs, members)
    filing_records = recent.unionByName(history)
    companies = extract.company_records(docs)
    addresses = extract.address_records(docs)
    former = extract.former_name_records(docs)
    refs = extract.file_ref_records(docs, members)
    records = {"filings": filing_records, "companies": companies, "addresses": addresses,
               "former_names": former, "files": refs}
    keys = extract.discovered_keys_by_table(records)
    return {
        "filings": extract.widen_records(filing_records, "filings", ["cik", "source_file"], keys["filings"]),
        "companies": extract.widen_records(companies, "companies", ["cik", "source_file"], keys["companies"]),
        "addresses": extract.widen_records(addresses, "addresses", ["cik", "source_file", "address_type"],
                                           keys["addresses"]),
        "tickers": extract.ticker_rows(docs).select(*extract.SEED_COLUMNS["tickers"]),
        "former_names": extract.widen_records(former, "former_names", ["cik", "source_file"], keys["former_names"]),
        "files": extract.widen_records(refs, "files", ["cik", "source_file", "available"], keys["files"]),
    }


def extract_snapshot(spark: SparkSession, members: DataFrame, out: str) -> DataFrame:
    """Write the six tables under ``out`` and return (table_name, row_count)."""
    if read_if_exists(spark, f"{out}/manifest", "json") is not None:
        raise FileExistsError(f"{out} already holds an extracted snapshot")
    _check_archive(spark, members, f"{out}/staging/archive")
    docs = _staged(spark, extract.primaries(members), f"{out}/staging/documents")
    manifest = []
    for name, df in snapshot_tables(members, docs).items():
        done = read_if_exists(spark, f"{out}/staging/{name}/complete", "json")
        if done is not None:
            row = done.first()
            manifest.append((name, int(row["row_count"]), row["path"]))
            continue
        path = f"{out}/staging/{name}/attempt-{uuid.uuid4().hex[:12]}"
        seen = Observation(f"rows_{name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option(
            "compression", "zstd").parquet(path)
        written = spark.read.parquet(path).count()
        if written != seen.get["rows"]:
            raise RuntimeError(f"{name}: wrote {seen.get['rows']} rows but read back {written}")
        spark.createDataFrame([(written, path)], "row_count long, path string").coalesce(1).write.json(
            f"{out}/staging/{name}/complete")
        manifest.append((name, written, path))
    result = spark.createDataFrame(manifest, "table_name string, row_count long, path string")
    result.coalesce(1).write.mode("errorifexists").json(f"{out}/manifest")
    return spark.read.json(f"{out}/manifest").select("table_name", F.col("row_count").cast("bigint"))


def _check_archive(spark: SparkSession, members: DataFrame, path: str) -> None:
    """Record which archive is extracted, or fail if an earlier attempt read another one."""
    now = table_fingerprint(members.select("member", "body"))
    saved = read_if_exists(spark, path, "json")
    if saved is None:
        now.write.json(path)
    elif tuple(saved.select("row_count", "row_hash").first()) != tuple(now.first()):
        raise ValueError("the stopped extraction read another archive")


def _staged(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once under ``folder`` (reused by a resumed run) and read back."""
    done = read_if_exists(spark, f"{folder}/complete", "json")
    if done is not None:
        return spark.read.parquet(done.first()["path"])
    path = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.json(f"{folder}/complete")
    return spark.read.parquet(path)


def read_snapshot(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables of a completed extraction, found through its manifest."""
    manifest = read_if_exists(spark, f"{out}/manifest", "json")
    if manifest is None:
        raise FileNotFoundError(f"{out} holds no completed extraction")
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in manifest.collect()}
