"""Ranking evidence, resolving each accession and writing the corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, parse_clock, utc_instant
from clockfix.functions.vocabulary import PRIORITIES, PRIORITY_HEADER, PRIORITY_INFERRED, PRIORITY_PAIR

EVIDENCE_COLUMNS = ["accession_number", "corrected_instant", "provenance", "priority"]


def rank_evidence(carried: DataFrame, live_pairs: DataFrame, inferred: DataFrame,
                  headers: DataFrame, header_tier: int = PRIORITY_HEADER, pair_tier: int = PRIORITY_PAIR,
                  inferred_tier: int = PRIORITY_INFERRED) -> DataFrame:
    """Every proposed instant with provenance and priority tier.

    ``carried`` (accession, instant, provenance): first-pass overrides, tier 40 when inherited
    from a header, else 30. ``live_pairs`` (accession_number, instant): tier 30.
    ``inferred`` (accession_number, instant): tier 10. ``headers``: valid header rows, tier 40.
    """
    prov = F.col("provenance")
    parts = [
        carried.select(F.col("accession").alias("accession_number"),
                       F.col("instant").alias("corrected_instant"), prov,
                       F.when(prov == "sgml", F.lit(header_tier)).otherwise(F.lit(pair_tier))
                       .alias("priority")),
        live_pairs.select("accession_number", F.col("instant").alias("corrected_instant"),
                          F.lit("live_pair").alias("provenance"), F.lit(pair_tier).alias("priority")),
        inferred.select("accession_number", F.col("instant").alias("corrected_instant"),
                        F.lit("live_file_inferred").alias("provenance"),
                        F.lit(inferred_tier).alias("priority")),
        headers.select("accession_number", F.col("instant").alias("corrected_instant"),
                       F.lit("sgml").alias("provenance"), F.lit(header_tier).alias("priority")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("accession_number"), F.col("corrected_instant"), F.col("provenance"),
                      F.col("priority").cast("int").alias("priority"))


def evidence_disagreements(evidence: DataFrame) -> DataFrame:
    """Accessions whose evidence proposes more than one instant at any priority."""
    counted = evidence.groupBy("accession_number").agg(
        F.count_distinct("corrected_instant").alias("instant_count"))
    return counted.where(F.col("instant_count") > 1)


def resolve_evidence(evidence: DataFrame, priorities=PRIORITIES) -> DataFrame:
    """One instant per accession from its top priority tier, only when that tier is unanimous.

    The tiers are a fixed, small set, so each accession is resolved with one partial
    aggregation (per-tier smallest and largest instant and smallest provenance) instead of a
    window over its rows; a hot accession is combined map-side like any other.
    """
    p, inst, prov = F.col("priority"), F.col("corrected_instant"), F.col("provenance")
    aggs = []
    for level in priorities:
        at = p == level
        aggs += [F.count_if(at).alias(f"n{level}"),
                 F.min(F.when(at, inst)).alias(f"lo{level}"),
                 F.max(F.when(at, inst)).alias(f"hi{level}"),
                 F.count_if(at & inst.isNull()).alias(f"null{level}"),
                 F.min(F.when(at, prov)).alias(f"prov{level}")]
    tiers = evidence.groupBy("accession_number").agg(*aggs)
    ordered = sorted(priorities, reverse=True)

    def pick(prefix: str):
        expr = None
        for level in ordered:
            branch = F.col(f"{prefix}{level}")
            expr = F.when(F.col(f"n{level}") > 0, branch) if expr is None else expr.when(
                F.col(f"n{level}") > 0, branch)
        return expr

    lo, hi, nulls, provenance = pick("lo"), pick("hi"), pick("null"), pick("prov")
    resolved = tiers.select("accession_number", lo.alias("lo"), hi.alias("hi"),
                            nulls.alias("nulls"), provenance.alias("provenance"))
    return resolved.where((F.col("lo") == F.col("hi")) & (F.col("nulls") == 0)).select(
        "accession_number", F.col("lo").alias("corrected_instant"), "provenance")


def materialize(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """The corrected release: every raw row, repeats kept, other columns unchanged.

    ``acceptanceDateTime`` becomes the resolved instant, else NY(clock); three status columns
    record provenance, reference accession and how the raw clock relates to the instant.
    """
    res = resolved.select(F.col("accession_number").alias("_acc"),
                          F.col("corrected_instant").alias("_resolved"),
                          F.col("provenance").alias("_provenance"))
    joined = raw.join(res, raw["accessionNumber"] == res["_acc"], "left").withColumn(
        "_clock", parse_clock("acceptanceDateTime"))
    text = F.col("acceptanceDateTime")
    resolved_flag = F.col("_acc").isNotNull()
    instant = F.when(resolved_flag, F.col("_resolved")).otherwise(ny_instant("_clock"))
    provenance = (F.when(resolved_flag, F.col("_provenance"))
                  .when(text.isNull() | (text == ""), F.lit("raw_missing"))
                  .otherwise(F.lit("unresolved_raw_as_eastern")))
    interpretation = (F.when(~resolved_flag, F.lit("unresolved"))
                      .when(utc_instant("_clock") == F.col("_resolved"), F.lit("utc"))
                      .when(ny_instant("_clock") == F.col("_resolved"), F.lit("eastern"))
                      .otherwise(F.lit("anomalous")))
    out_cols = []
    for c in raw.columns:
        out_cols.append(instant.alias(c) if c == "acceptanceDateTime" else F.col(c))
    return joined.select(
        *out_cols,
        provenance.alias("timestamp_provenance"),
        F.when(resolved_flag, F.col("accessionNumber")).alias("timestamp_reference_id"),
        interpretation.alias("timestamp_interpretation"),
    )


def unresolved_rows(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Raw rows with clock text whose accession is NULL or unresolved."""
    text = F.col("acceptanceDateTime")
    with_text = raw.where(text.isNotNull() & (text != ""))
    res = resolved.select(F.col("accession_number").alias("accessionNumber"))
    return with_text.join(res, "accessionNumber", "left_anti")


def unresolved_gate(raw: DataFrame, resolved: DataFrame, allow: bool = True) -> DataFrame:
    """One row with the number of unresolved rows; fails when some exist and ``allow`` is off."""
    count = unresolved_rows(raw, resolved).agg(F.count(F.lit(1)).alias("unresolved_rows"))
    if allow:
        return count
    return count.select(
        F.when(F.col("unresolved_rows") > 0,
               F.raise_error(F.format_string("%d raw rows stay unresolved", F.col("unresolved_rows"))))
        .otherwise(F.col("unresolved_rows")).cast("bigint").alias("unresolved_rows"))


def coverage_summary(raw: DataFrame, stages: DataFrame) -> DataFrame:
    """Rows, rows with a supported instant and unresolved rows per stage.

    ``stages`` is (accession, before_inference, final): the instant each stage resolved.
    Raw rows are first counted per accession so that the join sees one row per accession.
    """
    per_acc = raw.groupBy(F.col("accessionNumber").alias("accession")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_acc.join(stages, "accession", "left")
    acc_ok = F.col("accession").isNotNull()
    totals = joined.agg(
        F.sum("n").alias("rows_n"),
        F.sum(F.when(acc_ok & F.col("before_inference").isNotNull(), F.col("n")).otherwise(0)).alias("s0"),
        F.sum(F.when(acc_ok & F.col("final").isNotNull(), F.col("n")).otherwise(0)).alias("s1"),
    )
    rows_n = F.coalesce(F.col("rows_n"), F.lit(0)).cast("bigint")
    stage = F.explode(F.array(
        F.struct(F.lit("before_inference").alias("stage"), F.coalesce(F.col("s0"), F.lit(0)).cast("bigint").alias("s")),
        F.struct(F.lit("final").alias("stage"), F.coalesce(F.col("s1"), F.lit(0)).cast("bigint").alias("s")),
    )).alias("x")
    return totals.select(rows_n.alias("rows_n"), stage).select(
        F.col("x.stage").alias("stage"), "rows_n", F.col("x.s").alias("supported_rows"),
        (F.col("rows_n") - F.col("x.s")).alias("unresolved_rows"))
