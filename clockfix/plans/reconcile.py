"""The correction: raw snapshot, previous release and observations to a corrected release.

Shape of the plan (every shuffle is keyed by accession except rule learning, which keys on
the live response version)::

    clock rows (current, old, live) --(accession, clock)--> per-clock counts
        --accession--> per-accession summary  <-- previous-release summary
        = first pass: pairs, live pairs, rejections, carried instants, anchors
    anchors x live --version--> rules (pass 1) ; + header anchors --> rules (pass 2)
    rules x live --accession--> candidates, judged against validation instants
    carried + live pairs + inferred + headers --accession--> resolved
    raw x resolved --> release

Every intermediate is a lazy DataFrame property, so each diagnostic is one more plan over the
same inputs. :meth:`Reconciliation.persist_stages` cuts lineage at the reused points when a
job materialises many of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, utc_instant
from clockfix.functions.vocabulary import PRIORITY_HEADER, PRIORITY_INFERRED, PRIORITY_PAIR, SUPPORTED_PROVENANCES
from clockfix.operators import carry, inference, pairs, resolve
from clockfix.operators.seed import seed_release
from clockfix.sources.tables import narrow_live, narrow_sgml, saved_stage

PRIOR_REQUIRED = {"accessionNumber": None, "acceptanceDateTime": ("timestamp",),
                  "timestamp_provenance": ("string",)}
RAW_REQUIRED = {"acceptanceDateTime": ("string",), "cik": None, "accessionNumber": None,
                "source_file": None, "form": None}
# Raw rows whose accessions share a bucket of a saved stage; joining them takes a task about 550 MB.
ROWS_PER_BUCKET = 200_000


def check_columns(df: DataFrame, required: dict, role: str) -> None:
    """Fail on a missing or mistyped required column."""
    types = dict(df.dtypes)
    for name, allowed in required.items():
        if name not in types:
            raise ValueError(f"{role} input lacks column {name}")
        if allowed and types[name] not in allowed:
            raise TypeError(f"{role} input column {name} is {types[name]}, expected {allowed[0]}")


class Reconciliation:
    """All stages of one correction run over DataFrames.

    ``raw``: current raw snapshot (filings). ``prior``: previous corrected release.
    ``live``, ``sgml``: live-JSON and header observations (wide or narrow).
    ``old_raw``: an earlier raw snapshot; without it the earlier clocks are recovered from the
    previous release's instants and interpretations.
    ``supported``: provenances whose previous instants count as evidence. ``tiers``: priorities
    of header, pair and inference evidence (higher wins).
    """

    def __init__(self, raw: DataFrame, prior: DataFrame, live: DataFrame | None = None,
                 sgml: DataFrame | None = None, old_raw: DataFrame | None = None, reuse: bool = True,
                 supported: tuple[str, ...] = SUPPORTED_PROVENANCES,
                 tiers: tuple[int, int, int] = (PRIORITY_HEADER, PRIORITY_PAIR, PRIORITY_INFERRED)):
        check_columns(raw, RAW_REQUIRED, "raw")
        check_columns(prior, PRIOR_REQUIRED, "previous")
        self.spark = raw.sparkSession
        self.raw = raw
        self.prior = prior
        self.old_raw = old_raw
        self.live = narrow_live(live) if live is not None else self.spark.createDataFrame(
            [], "source_url string, accession_number string, acceptance_datetime_text string, "
                "retrieved_at timestamp")
        self.sgml = narrow_sgml(sgml) if sgml is not None else self.spark.createDataFrame(
            [], "accession_number string, acceptance_datetime timestamp_ntz, error string")
        self.reuse = reuse
        self.supported = tuple(supported)
        self.tiers = tuple(tiers)
        self._stages: dict[str, DataFrame] = {}

    # ----------------------------------------------------------------- clocks and summaries
    @cached_property
    def rows(self) -> DataFrame:
        return pairs.parse_clocks(self.raw)

    @cached_property
    def current_accessions(self) -> DataFrame:
        return self.rows.where(F.col("accessionNumber").isNotNull()).select(
            F.col("accessionNumber").alias("accession")).distinct()

    @cached_property
    def prior_summary(self) -> DataFrame:
        return self._stage("prior_summary", lambda: carry.prior_summary(self.prior, self.supported))

    def _old_clock_rows(self) -> DataFrame:
        if self.old_raw is not None:
            return pairs.clock_rows(pairs.parse_clocks(self.old_raw), pairs.OLD, cik=None)
        recovered = carry.prior_source_clocks(self.prior, self.supported)
        if recovered is None:
            return self.spark.createDataFrame([], "accession string, clock timestamp_ntz, cik bigint, side string")
        return recovered.select("accession", "clock", F.lit(None).cast("bigint").alias("cik"),
                                F.lit(pairs.OLD).alias("side"))

    def _live_clock_rows(self) -> DataFrame:
        return pairs.clock_rows(inference.live_clocks(self.live), pairs.LIVE,
                                accession="accession_number", clock="live_clock", cik=None)

    def summary(self, sides=(pairs.CURRENT, pairs.OLD, pairs.LIVE), with_prior: bool = True) -> DataFrame:
        """Per current accession: clock statistics and pair instants from the given sources."""
        sources = [pairs.clock_rows(self.rows, pairs.CURRENT)]
        if pairs.OLD in sides:
            sources.append(self._old_clock_rows())
        if pairs.LIVE in sides:
            sources.append(self._live_clock_rows())
        per_clock = pairs.distinct_clocks(sources)
        prior_instant = None
        if with_prior:
            prior_instant = self.prior_summary.where(F.col("prior_instant").isNotNull()).select(
                "accession", "prior_instant")
        summary = pairs.summarize_accessions(per_clock, prior_instant)
        return pairs.with_merged_pairs(pairs.with_pairs(summary.where(F.col("rows_n") > 0)))

    @cached_property
    def first_pass(self) -> DataFrame:
        """One row per current accession with pairs, prior consensus, rejection reasons,
        carried instant and anchor instant."""
        def build():
            wide = self.summary().join(self.prior_summary, "accession", "left")
            wide = carry.with_carry_forward(carry.with_rejections(wide))
            c, lp = F.col("carry_instant"), F.col("live_pair_instant")
            anchor = (F.when(c.isNotNull() & lp.isNotNull(), F.when(c == lp, c))
                      .otherwise(F.coalesce(c, lp)))
            return wide.withColumn("anchor_instant", anchor)
        return self._stage("first_pass", build)

    # --------------------------------------------------------------------- pair queries
    def cross_cik_pairs(self) -> DataFrame:
        s = self.summary(sides=(pairs.CURRENT,), with_prior=False)
        return s.where(F.col("cross_instant").isNotNull()).select(
            F.col("accession").alias("accessionNumber"), F.col("cross_eastern").alias("eastern_clock"),
            F.col("cross_utc").alias("utc_clock"), F.col("cross_instant").alias("corrected_instant"))

    def snapshot_pairs(self) -> DataFrame:
        s = self.summary(sides=(pairs.CURRENT, pairs.OLD), with_prior=False)
        return s.where(F.col("snapshot_instant").isNotNull()).select(
            F.col("accession").alias("accessionNumber"), F.col("snapshot_eastern").alias("eastern_clock"),
            F.col("snapshot_utc").alias("utc_clock"), F.col("snapshot_instant").alias("corrected_instant"))

    def pair_conflicts(self) -> DataFrame:
        s = self.summary(sides=(pairs.CURRENT, pairs.OLD), with_prior=False)
        return s.where("pair_conflict").select(F.col("accession").alias("accessionNumber"))

    def merge_pairs(self) -> DataFrame:
        s = self.summary(sides=(pairs.CURRENT, pairs.OLD), with_prior=False)
        return s.where(F.col("pair_instant").isNotNull()).select(
            F.col("accession").alias("accessionNumber"), F.col("pair_instant").alias("corrected_instant"),
            F.col("pair_evidence").alias("evidence"))

    # ----------------------------------------------------------------- previous release
    def _current_prior_rows(self) -> DataFrame:
        rows = carry.prior_rows(self.prior, self.supported)
        return rows.join(self.current_accessions, "accession", "left_semi")

    def prior_source_clocks(self) -> DataFrame:
        recovered = carry.prior_source_clocks(self.prior, self.supported)
        if recovered is None:
            return self.spark.createDataFrame([], "accessionNumber string, clocks array<timestamp_ntz>, invalid bigint")
        recovered = recovered.join(self.current_accessions, "accession", "left_semi")
        return recovered.groupBy(F.col("accession").alias("accessionNumber")).agg(
            F.sort_array(F.collect_set("clock")).alias("clocks"),
            F.count_if(F.col("clock").isNull()).alias("invalid"))

    def prior_evidence(self) -> DataFrame:
        return self._current_prior_rows().select(
            F.col("accession").alias("accessionNumber"), F.col("instant").alias("corrected_instant"),
            "provenance", "reference_id", "supported")

    def prior_consensus(self) -> DataFrame:
        s = self.prior_summary.where(F.col("supported_rows") > 0).join(
            self.current_accessions, "accession", "left_semi")
        return s.select(F.col("accession").alias("accessionNumber"),
                        F.col("consensus_instant").alias("corrected_instant"), "instant_count",
                        F.col("consensus_invalid").alias("invalid"), "inherited_provenances",
                        "inherited_reference_ids", F.col("consensus_provenance").alias("provenance"))

    def prior_clock_checks(self) -> DataFrame:
        p = self.prior_summary.where(F.col("prior_instant").isNotNull()).select(
            F.col("accession").alias("accessionNumber"), "prior_instant")
        joined = self.rows.join(p, "accessionNumber")
        inst = F.col("prior_instant")
        return joined.select("cik", "accessionNumber", "source_file", "form", "raw_clock", "prior_instant",
                             F.coalesce(utc_instant("raw_clock") == inst, F.lit(False)).alias("utc_matches"),
                             F.coalesce(ny_instant("raw_clock") == inst, F.lit(False)).alias("eastern_matches"))

    def carry_rejections(self) -> DataFrame:
        return self.first_pass.select(F.col("accession").alias("accessionNumber"),
                                      F.explode("reasons").alias("reason"))

    def inherited_instants(self) -> DataFrame:
        return self.first_pass.where("inherited").select(
            F.col("accession").alias("accessionNumber"), F.col("prior_instant").alias("corrected_instant"),
            F.col("consensus_provenance").alias("provenance"), "inherited_provenances")

    def carry_forward(self) -> DataFrame:
        return self.first_pass.where(F.col("carry_instant").isNotNull()).select(
            F.col("accession").alias("accessionNumber"), F.col("carry_instant").alias("corrected_instant"),
            F.col("carry_evidence").alias("evidence"), F.col("carry_provenance").alias("provenance"))

    def prior_reference(self) -> DataFrame:
        s = self.prior_summary.join(self.current_accessions, "accession", "left_semi")
        return s.select(F.col("accession").alias("accessionNumber"), "reference_instant",
                        "reference_provenances")

    def release_comparison(self) -> DataFrame:
        fp = self.first_pass.select(
            F.col("accession").alias("accessionNumber"), F.col("carry_instant").alias("corrected_instant"),
            F.col("carry_evidence").alias("evidence"), "reference_instant", "reference_provenances",
            F.col("prior_rows").isNotNull().alias("reference_found"))
        joined = self.rows.join(fp, "accessionNumber", "left")
        return joined.select(
            "cik", "accessionNumber", "source_file", "form", "raw_clock", "corrected_instant", "evidence",
            "reference_instant", "reference_provenances",
            F.coalesce(F.col("reference_found"), F.lit(False)).alias("reference_found"),
            F.coalesce(F.col("corrected_instant"), ny_instant("raw_clock")).alias("prospective_instant"))

    def rejected_prior_evidence(self) -> DataFrame:
        fp = self.first_pass.where((F.size("reasons") > 0) & (F.col("supported_rows") > 0))
        return fp.select(F.col("accession").alias("accessionNumber"),
                         F.col("consensus_instant").alias("corrected_instant"), "instant_count",
                         F.col("consensus_invalid").alias("invalid"),
                         F.col("consensus_provenance").alias("provenance"))

    # ------------------------------------------------------------------------ inference
    def live_pairs(self) -> DataFrame:
        """(accession_number, instant) of live pairs; from the first pass when it exists."""
        if "first_pass" in self._stages:
            src = self.first_pass
        else:
            src = self.summary(sides=(pairs.CURRENT, pairs.LIVE), with_prior=False)
        return src.where(F.col("live_pair_instant").isNotNull()).select(
            F.col("accession").alias("accession_number"), F.col("live_pair_instant").alias("instant"))

    def _first_pass_live_pairs(self) -> DataFrame:
        return self.first_pass.where(F.col("live_pair_instant").isNotNull()).select(
            F.col("accession").alias("accession_number"), F.col("live_pair_instant").alias("instant"))

    def anchors(self) -> DataFrame:
        return self.first_pass.where(F.col("anchor_instant").isNotNull()).select(
            "accession", F.col("anchor_instant").alias("instant"))

    @cached_property
    def headers(self) -> DataFrame:
        return inference.valid_headers(self.sgml)

    def _validation_rows(self) -> DataFrame:
        """(accession, instant) rows whose per-accession extremes bound every validation set."""
        fp = self.first_pass
        rows = [fp.select("accession", F.col(c).alias("instant"))
                for c in ("carry_instant", "live_pair_instant", "consensus_instant", "consensus_max")]
        rows.append(self.headers.select(F.col("accession_number").alias("accession"), "instant"))
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out.where(F.col("instant").isNotNull())

    def validation_instants(self) -> DataFrame:
        fp = self.first_pass
        prior = self._current_prior_rows().where(F.col("supported") & F.col("instant").isNotNull())
        parts = [
            fp.where(F.col("carry_instant").isNotNull()).select("accession", F.col("carry_instant").alias("instant")),
            fp.where(F.col("live_pair_instant").isNotNull()).select(
                "accession", F.col("live_pair_instant").alias("instant")),
            self.headers.select(F.col("accession_number").alias("accession"), "instant"),
            prior.select("accession", "instant"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    @cached_property
    def first_labels(self) -> DataFrame:
        return inference.response_evidence(self.live, self.anchors())

    @cached_property
    def first_rules(self) -> DataFrame:
        return self._stage("first_rules", lambda: inference.response_rules(self.first_labels))

    def response_evidence(self) -> DataFrame:
        return self.first_labels

    def response_rules(self) -> DataFrame:
        return self.first_rules

    @cached_property
    def header_anchor_rows(self) -> DataFrame:
        return inference.header_anchor_rows(self.live, self.headers, self.first_rules)

    def header_anchors(self) -> DataFrame:
        return inference.header_anchors(self.header_anchor_rows)

    def apply_rules(self) -> DataFrame:
        return inference.apply_rules(self.live, self.first_rules)

    @cached_property
    def first_judged(self) -> DataFrame:
        return inference.judge_candidates(self.apply_rules(), self._validation_rows())

    def inference_rejections(self) -> DataFrame:
        return inference.inference_rejections(self.first_judged).unionByName(
            inference.unnamed_rejection(self.apply_rules()))

    def inferred_instants(self) -> DataFrame:
        return inference.inferred_instants(self.first_judged)

    @cached_property
    def second_labels(self) -> DataFrame:
        return self.first_labels.unionByName(inference.header_labels(self.header_anchor_rows))

    @cached_property
    def second_rules(self) -> DataFrame:
        return self._stage("second_rules", lambda: inference.response_rules(self.second_labels))

    @cached_property
    def second_judged(self) -> DataFrame:
        candidates = inference.apply_rules(self.live, self.second_rules)
        return self._stage("second_judged",
                           lambda: inference.judge_candidates(candidates, self._validation_rows()))

    def infer_two_pass(self) -> DataFrame:
        return inference.inferred_instants(self.second_judged)

    def second_rejections(self) -> DataFrame:
        return inference.inference_rejections(self.second_judged)

    # ----------------------------------------------------------------------- resolution
    def rank_evidence(self) -> DataFrame:
        carried = self.first_pass.where(F.col("carry_instant").isNotNull()).select(
            "accession", F.col("carry_instant").alias("instant"), F.col("carry_provenance").alias("provenance"))
        return resolve.rank_evidence(carried, self._first_pass_live_pairs(), self.infer_two_pass(),
                                     self.headers, *self.tiers)

    def evidence_disagreements(self) -> DataFrame:
        return resolve.evidence_disagreements(self.rank_evidence())

    @cached_property
    def resolved(self) -> DataFrame:
        return self._stage("resolved", lambda: resolve.resolve_evidence(self.rank_evidence(), self.tiers))

    def resolve_evidence(self) -> DataFrame:
        return self.resolved

    def release(self) -> DataFrame:
        """The corrected release with every raw column."""
        return resolve.materialize(self.raw, self.resolved)

    def materialize(self) -> DataFrame:
        return self.release().select(
            "cik", "accessionNumber", "source_file", "form", "acceptanceDateTime", "timestamp_provenance",
            "timestamp_reference_id", "timestamp_interpretation")

    def unresolved_gate(self, allow: bool = True) -> DataFrame:
        return resolve.unresolved_gate(self.raw, self.resolved, allow)

    def coverage_summary(self) -> DataFrame:
        stages = self.first_pass.select("accession", F.col("carry_instant").alias("before_inference")).join(
            self.resolved.select(F.col("accession_number").alias("accession"),
                                 F.col("corrected_instant").alias("final")), "accession", "left")
        return resolve.coverage_summary(self.raw, stages)

    def diagnostic_counts(self) -> DataFrame:
        cnt = F.count(F.lit(1)).alias("n")
        evidence = self.carry_forward().groupBy(F.col("evidence").alias("label")).agg(cnt).select(
            F.lit("evidence").alias("kind"), "label", "n")
        rejection = self.carry_rejections().groupBy(F.col("reason").alias("label")).agg(cnt).select(
            F.lit("rejection").alias("kind"), "label", "n")
        label = F.concat(F.col("provenance"),
                         F.when(F.col("supported"), F.lit(":supported")).otherwise(F.lit(":unsupported")))
        prior = self.prior_evidence().groupBy(label.alias("label")).agg(cnt).select(
            F.lit("prior_provenance").alias("kind"), "label", "n")
        seed = seed_release(self.raw).groupBy(F.col("timestamp_provenance").alias("label")).agg(cnt).select(
            F.lit("seed_provenance").alias("kind"), "label", "n")
        return evidence.unionByName(rejection).unionByName(prior).unionByName(seed)

    # ---------------------------------------------------------------------- persistence
    @cached_property
    def _buckets(self) -> int:
        """Buckets of the saved stages: one for each core, and more once they would hold too many raw rows each.

        A task joins and sorts one bucket, so this bounds its memory whatever the size of the snapshot."""
        cores = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        return max(1, cores, -(-self.raw.count() // ROWS_PER_BUCKET))

    def _stage(self, name: str, build) -> DataFrame:
        """A stage read by several later steps. With ``reuse`` it is saved in the session's
        checkpoint folder when first needed, so later steps read the columns they need of it
        instead of recomputing it, and nothing is pinned in executor memory. Stages with a row
        per accession are kept in buckets of it, so that later joins need not move them."""
        if name not in self._stages:
            df = build()
            if self.reuse:
                key = next((c for c in ("accession", "accession_number") if c in df.columns), None)
                df = saved_stage(df, name, key, self._buckets)
            self._stages[name] = df
        return self._stages[name]

    def persist_stages(self) -> "Reconciliation":
        """Save the reused stages (first pass, rules, judged candidates, resolution) now,
        so that the release and the nine diagnostics read them and a lost executor does not
        replay the whole lineage."""
        reuse, self.reuse = self.reuse, True
        try:
            for name in ("prior_summary", "first_pass", "first_rules", "second_rules", "second_judged", "resolved"):
                getattr(self, name)
        finally:
            self.reuse = reuse
        return self

    def diagnostics(self) -> dict[str, DataFrame]:
        """The nine diagnostic tables of a run (besides ``inputs`` and ``workflow_metadata``,
        which the job adds)."""
        return {
            "summary": self.coverage_summary(),
            "bootstrap_rejections": self.carry_rejections(),
            "evidence_disagreements": self.evidence_disagreements(),
            "rejected_prior_evidence": self.rejected_prior_evidence(),
            "file_rules": self.second_rules,
            "file_evidence": self.second_labels,
            "rejected_accessions": self.second_rejections(),
        }

