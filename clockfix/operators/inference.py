"""Learning how each live JSON file writes its clocks.

A live response version is one download ``(source_url, retrieved_at)``. Accessions whose
instant is already known (anchors) show whether the version wrote that clock in UTC or in New
York time; a version whose anchors all agree gets a rule, and the rule reads every other clock
of the same version. Candidate instants are accepted only when they agree with each other and
with every other piece of evidence for the accession.

Rules group by version, candidates by accession; both are partial aggregations, so a version
that lists a hot filer's whole history is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, parse_clock, utc_instant, zone_label

VERSION = ["source_url", "retrieved_at"]


def live_clocks(live: DataFrame) -> DataFrame:
    """Live observations with the parsed ``live_clock``."""
    return live.select("source_url", "accession_number", "retrieved_at",
                       parse_clock("acceptance_datetime_text").alias("live_clock"))


def valid_headers(sgml: DataFrame) -> DataFrame:
    """Header observations that carry a clock and no error, with NY(clock) as ``instant``."""
    return (sgml.where(F.col("acceptance_datetime").isNotNull() & F.col("error").isNull())
            .select("accession_number", "acceptance_datetime",
                    ny_instant("acceptance_datetime").alias("instant")))


def response_evidence(live: DataFrame, anchors: DataFrame) -> DataFrame:
    """Label each live row of an anchored accession 'utc', 'eastern' or 'contradiction'.

    ``anchors`` is (accession, instant).
    """
    joined = live_clocks(live).join(
        anchors.select(F.col("accession").alias("accession_number"), F.col("instant").alias("anchor")),
        "accession_number")
    return joined.select("source_url", "accession_number", "retrieved_at",
                         zone_label("live_clock", "anchor", "contradiction").alias("interpretation"))


def response_rules(labels: DataFrame) -> DataFrame:
    """A rule per version whose labels are all 'utc' or all 'eastern'."""
    agg = labels.groupBy(*VERSION).agg(
        F.min("interpretation").alias("lo"),
        F.max("interpretation").alias("hi"),
        F.count_distinct("accession_number").alias("evidence_count"),
        F.min("retrieved_at").alias("first_observed"),
        F.max("retrieved_at").alias("last_observed"),
    )
    return agg.where((F.col("lo") == F.col("hi")) & (F.col("lo") != "contradiction")).select(
        "source_url", F.col("retrieved_at").alias("observation_version"),
        F.col("lo").alias("interpretation"), "evidence_count", "first_observed", "last_observed")


def _rule_keys(rules: DataFrame) -> DataFrame:
    return rules.select("source_url", F.col("observation_version").alias("retrieved_at"), "interpretation")


def header_anchor_rows(live: DataFrame, headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Live rows of versions without a rule, each paired with every valid header instant of
    its accession (repeats kept), with the live clock."""
    unruled = live_clocks(live).join(_rule_keys(rules).drop("interpretation"), VERSION, "left_anti")
    return unruled.join(headers.select("accession_number", "instant"), "accession_number")


def header_anchors(anchor_rows: DataFrame) -> DataFrame:
    return anchor_rows.select("source_url", "accession_number", "retrieved_at", "instant")


def header_labels(anchor_rows: DataFrame) -> DataFrame:
    """Label of each header-anchored live row."""
    return anchor_rows.select("source_url", "accession_number", "retrieved_at",
                              zone_label("live_clock", "instant", "contradiction").alias("interpretation"))


def apply_rules(live: DataFrame, rules: DataFrame) -> DataFrame:
    """Every live clock of a ruled version read in that version's zone."""
    joined = live_clocks(live).join(_rule_keys(rules), VERSION)
    instant = F.when(F.col("interpretation") == "utc", utc_instant("live_clock")).otherwise(
        ny_instant("live_clock"))
    return joined.select("source_url", "accession_number", instant.alias("instant"))


def candidate_summary(candidates: DataFrame) -> DataFrame:
    """Per accession: smallest and largest candidate instant, NULL candidates, smallest URL.

    Observations without an accession identify no filing and are left out.
    """
    inst = F.col("instant")
    return candidates.where(F.col("accession_number").isNotNull()).groupBy("accession_number").agg(
        F.min(inst).alias("cand_min"),
        F.max(inst).alias("cand_max"),
        F.count_if(inst.isNull()).alias("cand_null"),
        F.min("source_url").alias("source_url"),
    )


def validation_summary(validation: DataFrame) -> DataFrame:
    """Per accession: smallest and largest instant that an inference must not contradict."""
    return validation.groupBy("accession").agg(
        F.min("instant").alias("valid_min"), F.max("instant").alias("valid_max"))


def judge_candidates(candidates: DataFrame, validation: DataFrame) -> DataFrame:
    """Per candidate accession: ``rejected`` and the accepted ``instant``.

    Rejected when the candidates hold two instants or a NULL, or when some candidate differs
    from some validation instant; with one candidate instant ``c`` that means a validation
    minimum or maximum other than ``c``.
    """
    summary = candidate_summary(candidates)
    v = validation_summary(validation).withColumnRenamed("accession", "accession_number")
    judged = summary.join(v, "accession_number", "left")
    c = F.col("cand_min")
    contradicts = F.col("valid_min").isNotNull() & ((F.col("valid_min") != c) | (F.col("valid_max") != c))
    rejected = (F.col("cand_null") > 0) | (F.col("cand_min") != F.col("cand_max")) | contradicts
    return judged.select("accession_number", F.coalesce(rejected, F.lit(True)).alias("rejected"),
                         c.alias("instant"), "source_url")


def inference_rejections(judged: DataFrame) -> DataFrame:
    return judged.where("rejected").select("accession_number")


def unnamed_rejection(candidates: DataFrame) -> DataFrame:
    """One row with a NULL accession if the candidates without an accession disagree or miss an instant."""
    unnamed = candidates.where(F.col("accession_number").isNull()).agg(
        F.min("instant").alias("low"), F.max("instant").alias("high"), F.count_if(F.col("instant").isNull()).alias("missing"))
    return unnamed.where("low <> high or missing > 0").select(F.lit(None).cast("string").alias("accession_number"))


def inferred_instants(judged: DataFrame) -> DataFrame:
    return judged.where(~F.col("rejected")).select("accession_number", "instant", "source_url")
