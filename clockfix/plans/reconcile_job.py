"""The correction job: write a corrected release and its diagnostics to a new folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clockfix.plans.reconcile import Reconciliation
from clockfix.session import folder_exists, reveal


def reconcile(spark: SparkSession, r: Reconciliation, out: str, inputs: DataFrame | None = None) -> DataFrame:
    """Write ``out/release`` (row count checked against the raw snapshot) and the diagnostic
    tables under ``out/diagnostics``. Refuses an existing output.

    All of it is written beside ``out`` first, so a run that fails shows no release."""
    out = out.rstrip("/")
    if folder_exists(spark, out):
        raise FileExistsError(f"{out} already exists")
    attempt = f"{out}.attempt-{uuid.uuid4().hex[:12]}"
    started = dt.datetime.now(dt.timezone.utc).isoformat()
    r.persist_stages()
    seen = Observation("release_rows")
    r.release().observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option(
        "compression", "zstd").parquet(f"{attempt}/release")
    raw_rows = r.raw.count()
    if seen.get["rows"] != raw_rows:
        raise RuntimeError(f"the release has {seen.get['rows']} rows, the raw snapshot {raw_rows}")
    tables = r.diagnostics()
    if inputs is not None:
        tables["inputs"] = inputs
    tables["workflow_metadata"] = spark.createDataFrame(
        [(started, dt.datetime.now(dt.timezone.utc).isoformat(), int(raw_rows))],
        "started_at string, finished_at string, raw_rows long")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{attempt}/diagnostics/{name}")
    reveal(spark, attempt, out)
    return spark.read.parquet(f"{out}/release")
