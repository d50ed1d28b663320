"""Whole-release checks against header evidence and against the previous release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant
from clockfix.operators.carry import prior_rows


def _valid(sgml: DataFrame) -> DataFrame:
    return sgml.where(F.col("acceptance_datetime").isNotNull() & F.col("error").isNull())


def verify_release_against_headers(release: DataFrame, sgml: DataFrame) -> DataFrame:
    """Every release row with header evidence checked against its latest valid header clock,
    counted per provenance."""
    latest = _valid(sgml).groupBy(F.col("accession_number").alias("accessionNumber")).agg(
        F.max_by("acceptance_datetime", "retrieved_at").alias("hc"))
    joined = release.where(F.col("accessionNumber").isNotNull()).join(latest, "accessionNumber")
    agree = F.coalesce(F.col("acceptanceDateTime") == ny_instant("hc"), F.lit(False))
    counts = joined.groupBy("timestamp_provenance").agg(
        F.count(F.lit(1)).alias("rows_n"), F.count_if(agree).alias("agree"))
    return counts.select("timestamp_provenance", "rows_n", "agree", (F.col("rows_n") - F.col("agree")).alias("disagree"))


def header_clock_conflicts(sgml: DataFrame, prior: DataFrame) -> DataFrame:
    """Accessions whose valid headers disagree with each other or with a supported previous
    instant; one header clock ``h`` conflicts with the previous instants unless all equal NY(h)."""
    headers = _valid(sgml).select("accession_number", "acceptance_datetime").distinct().groupBy(
        "accession_number").agg(F.sort_array(F.collect_list("acceptance_datetime")).alias("header_clocks"))
    prior_sup = prior_rows(prior).where(F.col("supported") & F.col("instant").isNotNull()).select(
        F.col("accession").alias("accession_number"), "instant").distinct().groupBy("accession_number").agg(
        F.sort_array(F.collect_list("instant")).alias("prior_instants"))
    joined = headers.join(prior_sup, "accession_number", "left").withColumn(
        "prior_instants", F.coalesce(F.col("prior_instants"), F.array().cast("array<timestamp>")))
    h = ny_instant(F.get(F.col("header_clocks"), 0))
    lo, hi = F.get(F.col("prior_instants"), 0), F.array_max(F.col("prior_instants"))
    conflict = (F.size("header_clocks") > 1) | ((F.size("prior_instants") > 0) & ((lo != h) | (hi != h)))
    return joined.where(conflict).select("accession_number", "header_clocks", "prior_instants")


def release_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows whose instant or provenance changed between two releases, per filing-row key.

    Repeated keys are first reduced to their distinct (instant, provenance) values on each
    side, so a key contributes one row per changed pair of values.
    """
    key = ["cik", "accessionNumber", "source_file"]

    def values(df: DataFrame, inst: str, prov: str) -> DataFrame:
        return df.where(F.col("accessionNumber").isNotNull()).select(
            *key, F.col("acceptanceDateTime").alias(inst), F.col("timestamp_provenance").alias(prov)).distinct()

    joined = values(old, "old_instant", "old_provenance").join(values(new, "new_instant", "new_provenance"), key)
    changed = ~F.col("old_instant").eqNullSafe(F.col("new_instant")) | ~F.col("old_provenance").eqNullSafe(
        F.col("new_provenance"))
    return joined.where(changed).select(*key, "old_instant", "new_instant", "old_provenance", "new_provenance")


def release_evidence_coverage(release: DataFrame, sgml: DataFrame, live: DataFrame) -> DataFrame:
    """Per provenance and filing year: release rows, and those whose accession has a valid
    header observation, a live observation, or either; where further collection would pay off.

    Evidence is first reduced to one row per accession (map-side combined), so the join with
    the release sees at most one evidence row per accession.
    """
    headers = _valid(sgml).select(F.col("accession_number").alias("accessionNumber"),
                                  F.lit(True).alias("h"), F.lit(False).alias("l"))
    seen_live = live.where(F.col("accession_number").isNotNull()).select(
        F.col("accession_number").alias("accessionNumber"), F.lit(False).alias("h"), F.lit(True).alias("l"))
    evidence = headers.unionByName(seen_live).groupBy("accessionNumber").agg(
        F.max("h").alias("has_header"), F.max("l").alias("has_live"))
    year = F.year("filingDate") if "filingDate" in release.columns else F.lit(None).cast("int")
    joined = release.join(evidence, "accessionNumber", "left")
    header, live_seen = F.coalesce(F.col("has_header"), F.lit(False)), F.coalesce(F.col("has_live"), F.lit(False))
    return joined.groupBy("timestamp_provenance", year.alias("filing_year")).agg(
        F.count(F.lit(1)).alias("rows_n"), F.count_if(header).alias("with_header"),
        F.count_if(live_seen).alias("with_live"), F.count_if(header | live_seen).alias("with_any"))
