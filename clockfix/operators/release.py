"""Validating, fingerprinting, exporting and publishing releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.sources.tables import LIVE_SCHEMA

_TWO_64 = 1 << 64
_TWO_63 = 1 << 63


def row_hash(df: DataFrame) -> "F.Column":
    """A 64-bit hash of a whole row in which NULL differs from every value and its position
    matters: each column contributes a NULL marker and its value."""
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts) if parts else F.lit(0).cast("bigint")


def fingerprint_columns(df: DataFrame) -> list[Column]:
    """The aggregates of :func:`table_fingerprint`, for use while ``df`` is being written."""
    two_64 = F.lit(str(_TWO_64)).cast("decimal(38,0)")
    two_63 = F.lit(str(_TWO_63)).cast("decimal(38,0)")
    total = F.coalesce(F.sum(row_hash(df).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
    folded = F.pmod(total, two_64)
    signed = F.when(folded >= two_63, folded - two_64).otherwise(folded)
    return [F.count(F.lit(1)).alias("row_count"), signed.cast("bigint").alias("row_hash")]


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent 64-bit fingerprint (0 for an empty table).

    Per-row hashes are added as exact decimals and folded to a signed 64-bit value, so repeated
    rows count (unlike XOR) and the result depends on neither row order nor partitioning.
    """
    return df.agg(*fingerprint_columns(df))


def validate_candidate(candidate: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row: candidate rows and whether it is publishable (non-empty, instants typed as
    instants, every current column kept with its type)."""
    types = dict(candidate.dtypes)
    ok = types.get("acceptanceDateTime") == "timestamp"
    if current is not None:
        ok = ok and all(types.get(name) == kind for name, kind in current.dtypes)
    rows = candidate.agg(F.count(F.lit(1)).alias("rows_n"))
    return rows.select("rows_n", ((F.col("rows_n") > 0) & F.lit(ok)).alias("valid"))


def release_population(release: DataFrame) -> DataFrame:
    """Rows, supported rows and unresolved rows (provenance starting with 'unresolved').

    Fails on a NULL provenance."""
    prov = F.col("timestamp_provenance")
    agg = release.agg(F.count(F.lit(1)).alias("rows_n"),
                      F.count_if(prov.startswith("unresolved")).alias("unresolved_rows"),
                      F.count_if(prov.isNull()).alias("null_provenance"))
    unresolved = F.when(F.col("null_provenance") > 0,
                        F.raise_error(F.lit("the release has rows without provenance"))).otherwise(
        F.col("unresolved_rows"))
    return agg.select("rows_n", (F.col("rows_n") - F.col("unresolved_rows")).alias("supported_rows"),
                      unresolved.cast("bigint").alias("unresolved_rows"))


def merge_header_evidence(sources: list[DataFrame]) -> DataFrame:
    """Distinct narrow union of header observation inputs (failures kept)."""
    cols = ["accession_number", "acceptance_datetime", "error", "source_url", "retrieved_at"]
    out = sources[0].select(*cols)
    for s in sources[1:]:
        out = out.unionByName(s.select(*cols))
    return out.distinct()


def merge_live_evidence(sources: list[DataFrame]) -> DataFrame:
    """Distinct narrow union of live observation inputs."""
    cols = [f.name for f in LIVE_SCHEMA.fields]
    out = sources[0].select(*cols)
    for s in sources[1:]:
        out = out.unionByName(s.select(*cols))
    return out.distinct()


def release_provenance_profile(release: DataFrame) -> DataFrame:
    """Rows, accessions and NULL instants per provenance, interpretation and filing year."""
    interp = (F.col("timestamp_interpretation") if "timestamp_interpretation" in release.columns
              else F.lit(None).cast("string"))
    year = F.year("filingDate") if "filingDate" in release.columns else F.lit(None).cast("int")
    return release.groupBy("timestamp_provenance", interp.alias("timestamp_interpretation"),
                           year.alias("filing_year")).agg(
        F.count(F.lit(1)).alias("rows_n"), F.count_distinct("accessionNumber").alias("accessions"),
        F.count_if(F.col("acceptanceDateTime").isNull()).alias("null_instants"))
