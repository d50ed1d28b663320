"""Identity of input files: path, size and modification time of every file of a table.

Listing uses the ``binaryFile`` source with only its metadata columns selected, so no file
content is read; the result has one row per file and is small enough to compare on the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def file_lineage(spark: SparkSession, path: str, role: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.lit(role).alias("role"), F.col("path"), F.col("length").alias("size_bytes"),
                        (F.unix_micros("modificationTime") * 1000).alias("mtime_ns"))


def lineage_of(spark: SparkSession, inputs: dict[str, list[str]]) -> DataFrame:
    """Lineage rows of every input path, by role."""
    frames = [file_lineage(spark, p, role) for role, paths in inputs.items() for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def identity_digest(lineage: DataFrame) -> str:
    """A digest of a lineage table (one row per file) for metadata comparisons."""
    rows = sorted((r["role"], r["path"], int(r["size_bytes"]), int(r["mtime_ns"])) for r in lineage.collect())
    return hashlib.sha256(json.dumps(rows).encode()).hexdigest()


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The saved table at ``path``, or None when nothing was saved there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def record_files(lineage: DataFrame, ledger: str) -> None:
    """Append the files of one run to the ledger, a folder of such records that never shrinks."""
    taken = dt.datetime.now(dt.timezone.utc).isoformat()
    lineage.withColumn("recorded_at", F.lit(taken)).coalesce(1).write.mode("append").parquet(ledger)


def recorded_files(spark: SparkSession, ledger: str) -> DataFrame | None:
    """For each role the files of its latest record, or None if nothing was recorded yet."""
    records = read_if_exists(spark, ledger)
    if records is None:
        return None
    latest = records.groupBy("role").agg(F.max("recorded_at").alias("recorded_at"))
    return records.join(latest, ["role", "recorded_at"]).drop("recorded_at")


def file_changes(recorded: DataFrame, current: DataFrame, roles: list[str]) -> DataFrame:
    """Files (role, path, change) of the given roles that are 'new', 'changed' or 'vanished' since they were recorded."""
    def known(files: DataFrame, name: str) -> DataFrame:
        return files.filter(F.col("role").isin(roles)).select("role", "path", F.struct("size_bytes", "mtime_ns").alias(name))
    change = F.when(F.col("was").isNull(), "new").when(F.col("now").isNull(), "vanished").when(F.col("was") != F.col("now"), "changed")
    both = known(recorded, "was").join(known(current, "now"), ["role", "path"], "full")
    return both.select("role", "path", change.alias("change")).filter("change is not null")
