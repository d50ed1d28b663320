"""Carrying the previous release forward.

The previous release says, per filing row, which instant it chose and how it knew. A current
accession inherits that instant only when all supported previous rows agree on one instant,
every current clock reads as that instant in UTC or New York time, and neither pair method
contradicts it. Pair instants are merged in, and any rejection removes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_clock, utc_clock
from clockfix.functions.vocabulary import (
    FALLBACK_PROVENANCES,
    PRIOR_PROVENANCE_LAST,
    PRIOR_PROVENANCE_RANK,
    SUPPORTED_PROVENANCES,
)

REASONS = (
    "conflicting_prior_instants",
    "current_clock_matches_neither_timezone",
    "conflicting_current_pair_proposals",
    "prior_conflicts_with_snapshot_pair",
    "prior_conflicts_with_duplicate_pair",
)


def supported(provenance: Column, vocabulary=SUPPORTED_PROVENANCES) -> Column:
    return provenance.isin(*vocabulary)


def provenance_rank(provenance: Column) -> Column:
    """Strength of a supported provenance; smaller is stronger."""
    expr = F.lit(len(PRIOR_PROVENANCE_RANK))
    expr = F.when(provenance == PRIOR_PROVENANCE_LAST, F.lit(len(PRIOR_PROVENANCE_RANK) + 1)).otherwise(expr)
    for i, name in reversed(list(enumerate(PRIOR_PROVENANCE_RANK))):
        expr = F.when(provenance == name, F.lit(i)).otherwise(expr)
    return expr


def prior_rows(prior: DataFrame, supported_set=SUPPORTED_PROVENANCES) -> DataFrame:
    """Uniform view of a previous release: accession, instant, provenance, reference id,
    interpretation (NULL when the optional columns are absent) and the supported flag."""
    cols = prior.columns
    return prior.select(
        F.col("accessionNumber").alias("accession"),
        F.col("acceptanceDateTime").alias("instant"),
        F.col("timestamp_provenance").alias("provenance"),
        (F.col("timestamp_reference_id") if "timestamp_reference_id" in cols
         else F.lit(None).cast("string")).alias("reference_id"),
        (F.col("timestamp_interpretation") if "timestamp_interpretation" in cols
         else F.lit(None).cast("string")).alias("interpretation"),
        F.coalesce(supported(F.col("timestamp_provenance"), supported_set), F.lit(False)).alias("supported"),
    )


def prior_summary(prior: DataFrame, supported_set=SUPPORTED_PROVENANCES) -> DataFrame:
    """One row per accession of the previous release.

    Over supported rows: smallest instant, distinct instant count, NULL-instant rows, sorted
    provenances and reference ids, the strongest provenance and, when unanimous (exactly one
    instant, no NULL), ``prior_instant``. An accession's previous rows are few, so its sets are
    collected in one partial aggregation rather than with an extra distinct-count shuffle. Over all rows: ``reference_instant`` when every row
    carries one and the same instant, and the sorted provenances joined by ', '.
    """
    rows = prior_rows(prior, supported_set).where(F.col("accession").isNotNull())
    sup, inst, prov = F.col("supported"), F.col("instant"), F.col("provenance")
    summary = rows.groupBy("accession").agg(
        F.count_if(sup).alias("supported_rows"),
        F.min(F.when(sup, inst)).alias("consensus_instant"),
        F.max(F.when(sup, inst)).alias("consensus_max"),
        F.count_if(sup & inst.isNull()).alias("consensus_invalid"),
        F.size(F.collect_set(F.when(sup, inst))).cast("bigint").alias("instant_count"),
        F.sort_array(F.collect_set(F.when(sup, prov))).alias("inherited_provenances"),
        F.sort_array(F.collect_set(F.when(sup, F.col("reference_id")))).alias("inherited_reference_ids"),
        F.min(F.when(sup, F.struct(provenance_rank(prov).alias("r"), prov.alias("p")))).alias("best"),
        F.count(F.lit(1)).alias("prior_rows"),
        F.min(inst).alias("all_min"),
        F.max(inst).alias("all_max"),
        F.count_if(inst.isNull()).alias("all_invalid"),
        F.array_join(F.sort_array(F.collect_set(prov)), ", ").alias("reference_provenances"),
    )
    unanimous = ((F.col("supported_rows") > 0) & (F.col("consensus_invalid") == 0)
                 & (F.col("consensus_instant") == F.col("consensus_max")))
    return summary.select(
        "accession", "supported_rows", "consensus_instant", "consensus_max", "instant_count",
        "consensus_invalid",
        "inherited_provenances", "inherited_reference_ids",
        F.col("best.p").alias("consensus_provenance"),
        F.when(F.col("supported_rows") > 0, unanimous).alias("unanimous"),
        F.when(unanimous, F.col("consensus_instant")).alias("prior_instant"),
        F.when((F.col("all_invalid") == 0) & (F.col("all_min") == F.col("all_max")),
               F.col("all_min")).alias("reference_instant"),
        "reference_provenances", "prior_rows",
    )


def prior_source_clocks(prior: DataFrame, supported_set=SUPPORTED_PROVENANCES) -> DataFrame | None:
    """Raw clocks behind the previous release's instants, as (accession, clock) rows.

    Supported rows are rendered in their recorded zone ('utc' or 'eastern'); fallback rows
    with interpretation 'unresolved' in New York time. ``None`` when the release does not
    record interpretations.
    """
    if "timestamp_interpretation" not in prior.columns:
        return None
    rows = prior_rows(prior, supported_set)
    interp, prov = F.col("interpretation"), F.col("provenance")
    used = ((F.col("supported") & interp.isin("utc", "eastern"))
            | (prov.isin(*FALLBACK_PROVENANCES) & (interp == "unresolved")))
    rendered = F.when(interp == "utc", utc_clock("instant")).otherwise(ny_clock("instant"))
    return rows.where(used & F.col("accession").isNotNull()).select(
        "accession", rendered.alias("clock"))


def with_rejections(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: every reason that forbids carrying an instant forward.

    Expects the per-accession columns of the pair summary and the prior summary.
    """
    p = F.col("prior_instant")
    unanimous = F.coalesce(F.col("unanimous"), F.lit(False))
    has_prior = F.coalesce(F.col("supported_rows"), F.lit(0)) > 0
    checks = [
        F.when(has_prior & ~unanimous, F.lit(REASONS[0])),
        F.when(unanimous & (F.col("neither_rows") > 0), F.lit(REASONS[1])),
        F.when(F.col("pair_conflict"), F.lit(REASONS[2])),
        F.when(unanimous & F.col("snapshot_instant").isNotNull() & (F.col("snapshot_instant") != p),
               F.lit(REASONS[3])),
        F.when(unanimous & F.col("cross_instant").isNotNull() & (F.col("cross_instant") != p),
               F.lit(REASONS[4])),
    ]
    return df.withColumn("reasons", F.array_compact(F.array(*checks)))


def with_carry_forward(df: DataFrame) -> DataFrame:
    """Adds the inherited instant and the first-pass override (``carry_*`` columns)."""
    rejected = F.size("reasons") > 0
    inherited = F.coalesce(F.col("unanimous"), F.lit(False)) & ~rejected
    inst = F.when(inherited, F.col("prior_instant"))
    pair = F.when(~rejected, F.col("pair_instant"))
    pair_tag = F.col("pair_evidence")
    evidence = (F.when(inst.isNotNull() & pair.isNotNull(), F.lit("prior_and_pair"))
                .when(inst.isNotNull(), F.lit("prior_only"))
                .when(pair.isNotNull() & (pair_tag == "snapshot_only"), F.lit("snapshot_pair"))
                .when(pair.isNotNull() & (pair_tag == "duplicates_only"), F.lit("cross_cik_pair"))
                .when(pair.isNotNull() & (pair_tag == "both"), F.lit("snapshot_and_cross_cik_pair")))
    provenance = (F.when(inst.isNotNull(), F.col("consensus_provenance"))
                  .when(pair.isNotNull() & pair_tag.isin("snapshot_only", "both"), F.lit("snapshot_pair"))
                  .when(pair.isNotNull(), F.lit("cross_cik_pair")))
    return df.withColumns({
        "inherited": inherited,
        "carry_instant": F.coalesce(inst, pair),
        "carry_evidence": evidence,
        "carry_provenance": provenance,
    })
