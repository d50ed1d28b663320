"""Scoring the duplicate-and-snapshot pair method against a known release, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, utc_instant


def comparison_rows(rows: DataFrame, pair_summary: DataFrame, known: DataFrame) -> DataFrame:
    """Current rows with a non-NULL accession, their pair correction and the known row.

    ``rows``: parsed raw rows; ``pair_summary``: per-accession pairs (accession, pair_instant,
    pair_evidence); ``known``: the release keyed by (source_file, accessionNumber).
    """
    pairs = pair_summary.where(F.col("pair_instant").isNotNull()).select(
        F.col("accession").alias("accessionNumber"), F.col("pair_evidence").alias("evidence"),
        F.col("pair_instant").alias("corrected_instant"))
    k = known.select("source_file", "accessionNumber",
                     F.col("acceptanceDateTime").alias("reference_instant"),
                     F.col("timestamp_provenance").alias("reference_provenance"),
                     (F.col("timestamp_interpretation") if "timestamp_interpretation" in known.columns
                      else F.lit(None).cast("string")).alias("reference_interpretation"),
                     F.lit(True).alias("_known"))
    current = rows.where(F.col("accessionNumber").isNotNull())
    joined = current.join(pairs, "accessionNumber", "left").join(k, ["source_file", "accessionNumber"], "left")
    return joined.select("cik", "accessionNumber", "source_file", "form", "raw_clock", "evidence",
                         "corrected_instant", "reference_instant", "reference_provenance",
                         "reference_interpretation", "_known")


def repeated_known_keys(known: DataFrame) -> DataFrame:
    """(source_file, accessionNumber) keys that the known release holds more than once."""
    return known.groupBy("source_file", "accessionNumber").count().where(F.col("count") > 1)


def rows_without_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    keys = known.select("source_file", "accessionNumber")
    return rows.where(F.col("accessionNumber").isNotNull()).join(keys, ["source_file", "accessionNumber"], "left_anti")


def check_keys(rows: DataFrame, known: DataFrame) -> None:
    """Fail on repeated known keys or on current rows that find no known row."""
    repeated = repeated_known_keys(known).count()
    if repeated:
        raise ValueError(f"the known release repeats {repeated} (source_file, accessionNumber) keys")
    unmatched = rows_without_known(rows, known).count()
    if unmatched:
        raise ValueError(f"{unmatched} current rows have no row in the known release")


def coverage_by_evidence(cmp: DataFrame) -> DataFrame:
    c, ref = F.col("corrected_instant"), F.col("reference_instant")
    return cmp.groupBy(F.coalesce(F.col("evidence"), F.lit("unresolved")).alias("evidence")).agg(
        F.count_distinct("accessionNumber").alias("accessions"), F.count(F.lit(1)).alias("rows_n"),
        F.count_if(c == ref).alias("agreements"),
        F.count_if(c.isNotNull() & F.coalesce(c != ref, F.lit(True))).alias("disagreements"))


def pair_step_counts(summary: DataFrame) -> DataFrame:
    """Accessions and current rows that each pair method resolves alone."""
    agg = summary.agg(
        F.count_if(F.col("snapshot_instant").isNotNull()).alias("sa"),
        F.sum(F.when(F.col("snapshot_instant").isNotNull(), F.col("rows_n")).otherwise(0)).alias("sr"),
        F.count_if(F.col("cross_instant").isNotNull()).alias("da"),
        F.sum(F.when(F.col("cross_instant").isNotNull(), F.col("rows_n")).otherwise(0)).alias("dr"))
    x = F.explode(F.array(
        F.struct(F.lit("snapshot").alias("method"), F.col("sa").alias("accessions"), F.col("sr").alias("rows_n")),
        F.struct(F.lit("duplicates").alias("method"), F.col("da").alias("accessions"), F.col("dr").alias("rows_n"))))
    return agg.select(x.alias("x")).select(
        "x.method", F.col("x.accessions").cast("bigint").alias("accessions"),
        F.coalesce(F.col("x.rows_n"), F.lit(0)).cast("bigint").alias("rows_n"))


def unresolved_zone_matches(cmp: DataFrame) -> DataFrame:
    ref = F.col("reference_instant")
    return cmp.where(F.col("corrected_instant").isNull()).groupBy("reference_provenance").agg(
        F.count(F.lit(1)).alias("rows_n"),
        F.count_if(ny_instant("raw_clock") == ref).alias("eastern_matches"),
        F.count_if(utc_instant("raw_clock") == ref).alias("utc_matches"))


def top_disagreements(cmp: DataFrame, k: int = 20) -> DataFrame:
    c, ref = F.col("corrected_instant"), F.col("reference_instant")
    wrong = cmp.where(c.isNotNull() & F.coalesce(c != ref, F.lit(True)))
    groups = wrong.groupBy("reference_provenance", "form").agg(F.count(F.lit(1)).alias("rows_n"))
    return groups.orderBy(F.col("rows_n").desc(), F.col("reference_provenance").asc_nulls_first(),
                          F.col("form").asc_nulls_first()).limit(k)


def fallback_agreement(cmp: DataFrame) -> DataFrame:
    fallback = F.coalesce(F.col("corrected_instant"), ny_instant("raw_clock"))
    return cmp.agg(F.count(F.lit(1)).alias("rows_n"),
                   F.count_if(fallback == F.col("reference_instant")).alias("agreements"))
