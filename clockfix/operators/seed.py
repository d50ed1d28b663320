"""A first previous release built from a raw snapshot alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import is_midnight, ny_instant, parse_clock


def seed_release(raw: DataFrame) -> DataFrame:
    """Every raw row with its clock read as New York time and labelled.

    Unparsable or missing clocks are 'raw_missing', exact midnights
    'historical_midnight_unverified' (never trusted later), the rest 'trusted_snapshot_eastern'.
    The reference id is the accession on every row.
    """
    if dict(raw.dtypes).get("acceptanceDateTime") != "string":
        raise TypeError("the raw snapshot's acceptanceDateTime must be text")
    parsed = raw.withColumn("_clock", parse_clock("acceptanceDateTime"))
    clock = F.col("_clock")
    provenance = (F.when(clock.isNull(), F.lit("raw_missing"))
                  .when(is_midnight(clock), F.lit("historical_midnight_unverified"))
                  .otherwise(F.lit("trusted_snapshot_eastern")))
    cols = [ny_instant("_clock").alias(c) if c == "acceptanceDateTime" else F.col(c) for c in raw.columns]
    return parsed.select(*cols, provenance.alias("timestamp_provenance"),
                         F.col("accessionNumber").alias("timestamp_reference_id"))


def write_seed_release(raw: DataFrame, out: str) -> DataFrame:
    """Write the seeded release to ``out`` (refusing an existing output) and return it as written."""
    release = seed_release(raw)
    release.write.mode("errorifexists").parquet(out)
    return raw.sparkSession.read.parquet(out)
