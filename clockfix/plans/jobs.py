"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``<table>.parquet`` inputs and returns
the job's result as a DataFrame. Jobs that must save state (samples, queues, shards,
releases) write into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.operators import audit, checks, collection, extract, live_files, pairs, release, reviews, scoring
from clockfix.operators.pairs import clock_groups as _clock_groups
from clockfix.operators.seed import write_seed_release
from clockfix.plans import audit_job, collection_job, extract_job, reconcile_job, release_job, staging_job, update_job
from clockfix.plans.reconcile import Reconciliation
from clockfix.session import checkpoint_root, work_folder
from clockfix.sources import tables
from clockfix.sources.files import file_digest
from clockfix.sources.lineage import identity_digest, lineage_of, record_files
from clockfix.streaming import compaction


CORRECTION_INPUTS = ("filings", "old_filings", "prior_release", "live_obs", "sgml_obs")
_RUNS: dict[tuple, Reconciliation] = {}


def reconciliation(spark: SparkSession, folder: str, with_old: bool = True) -> Reconciliation:
    """A correction over the folder's filings, old_filings, prior_release, live_obs and sgml_obs.

    Jobs of one application share the correction run (and its checkpointed stages) while every
    input file keeps its path, size and modification time; changed inputs start a new run.
    """
    identity = identity_digest(lineage_of(spark, {n: [tables.table_path(folder, n)] for n in CORRECTION_INPUTS}))
    key = (spark.sparkContext.applicationId, folder, with_old, identity)
    if key not in _RUNS:
        def read(name: str) -> DataFrame:
            return tables.read_table(spark, folder, name)

        _RUNS[key] = Reconciliation(
            raw=read("filings"), prior=read("prior_release"), live=read("live_obs"), sgml=read("sgml_obs"),
            old_raw=read("old_filings") if with_old else None)
    return _RUNS[key]


# ------------------------------------------------------------------------ correction
def parse_clocks(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation(spark, folder).rows


def clock_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _clock_groups(reconciliation(spark, folder).rows)


def interpret_clocks(spark: SparkSession, folder: str) -> DataFrame:
    from clockfix.operators.interpret import interpret_clocks as run
    r = reconciliation(spark, folder)
    return run(r.rows, r.prior)


def seed_prior_release(spark: SparkSession, folder: str) -> DataFrame:
    """A first previous release seeded from the raw snapshot, written to a new folder."""
    written = write_seed_release(tables.read_table(spark, folder, "filings"), f"{work_folder(spark, 'seed')}/release")
    return written.select(
        "cik", "accessionNumber", "source_file", "form", "acceptanceDateTime", "timestamp_provenance",
        "timestamp_reference_id")


def _method(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(reconciliation(spark, folder), name)()
    job.__name__ = name
    job.__doc__ = f"The correction's {name.replace('_', ' ')} over the folder's tables."
    return job


cross_cik_pairs = _method("cross_cik_pairs")
snapshot_pairs = _method("snapshot_pairs")
pair_conflicts = _method("pair_conflicts")
merge_pairs = _method("merge_pairs")
prior_source_clocks = _method("prior_source_clocks")
prior_evidence = _method("prior_evidence")
prior_consensus = _method("prior_consensus")
prior_clock_checks = _method("prior_clock_checks")
carry_rejections = _method("carry_rejections")
inherited_instants = _method("inherited_instants")
carry_forward = _method("carry_forward")
prior_reference = _method("prior_reference")
release_comparison = _method("release_comparison")
rejected_prior_evidence = _method("rejected_prior_evidence")
live_pairs = _method("live_pairs")
anchors = _method("anchors")
validation_instants = _method("validation_instants")
response_evidence = _method("response_evidence")
response_rules = _method("response_rules")
header_anchors = _method("header_anchors")
apply_rules = _method("apply_rules")
inference_rejections = _method("inference_rejections")
inferred_instants = _method("inferred_instants")
infer_two_pass = _method("infer_two_pass")
rank_evidence = _method("rank_evidence")
evidence_disagreements = _method("evidence_disagreements")
resolve_evidence = _method("resolve_evidence")
materialize = _method("materialize")
unresolved_gate = _method("unresolved_gate")
coverage_summary = _method("coverage_summary")
diagnostic_counts = _method("diagnostic_counts")


def read_live_observations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_live_observations(spark, [tables.table_path(folder, "live_obs")])


def read_header_observations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_header_observations(spark, [tables.table_path(folder, "sgml_obs")])


# ------------------------------------------------------------------------------ helpers
def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def _columns(df: DataFrame, names: list[str]) -> DataFrame:
    """The named columns in order; a column no record carried is an all-NULL text column."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])


def _work(spark: SparkSession, purpose: str) -> str:
    return work_folder(spark, purpose)


# ----------------------------------------------------------------------------- extraction
def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    return extract.scan_archive(_read(spark, folder, "archive_members"))


def _docs(spark: SparkSession, folder: str):
    members = _read(spark, folder, "archive_members")
    return members, extract.primaries(members)


def explode_filings(spark: SparkSession, folder: str) -> DataFrame:
    _, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.recent_filing_records(docs), "filings", ["cik", "source_file"])
    return _columns(wide, ["cik", "source_file", "accessionNumber", "filingDate", "acceptanceDateTime", "form",
                           "size", "isXBRL"])


def expand_history(spark: SparkSession, folder: str) -> DataFrame:
    members, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.history_filing_records(docs, members), "filings", ["cik", "source_file"])
    return _columns(wide, ["cik", "source_file", "accessionNumber", "filingDate", "acceptanceDateTime", "form"])


def extract_companies(spark: SparkSession, folder: str) -> DataFrame:
    _, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.company_records(docs), "companies", ["cik", "source_file"])
    return _columns(wide, ["cik", "source_file", "name", "sic", "insiderTransactionForOwnerExists",
                           "insiderTransactionForIssuerExists"])


def extract_addresses(spark: SparkSession, folder: str) -> DataFrame:
    _, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.address_records(docs), "addresses", ["cik", "source_file", "address_type"])
    return _columns(wide, ["cik", "source_file", "address_type", "city", "stateOrCountry", "isForeignLocation"])


def extract_tickers(spark: SparkSession, folder: str) -> DataFrame:
    _, docs = _docs(spark, folder)
    return extract.ticker_rows(docs).select("cik", "source_file", "ticker", "exchange")


def extract_former_names(spark: SparkSession, folder: str) -> DataFrame:
    _, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.former_name_records(docs), "former_names", ["cik", "source_file"])
    return _columns(wide, ["cik", "source_file", "name", "from", "to"])


def extract_file_refs(spark: SparkSession, folder: str) -> DataFrame:
    members, docs = _docs(spark, folder)
    wide = extract.widen_records(extract.file_ref_records(docs, members), "files", ["cik", "source_file", "available"])
    return _columns(wide, ["cik", "source_file", "name", "filingCount", "filingFrom", "filingTo", "available"])


def widen_records(spark: SparkSession, folder: str) -> DataFrame:
    """The filings table of the archive (recent and history records), one column per key."""
    members, docs = _docs(spark, folder)
    records = extract.recent_filing_records(docs).unionByName(extract.history_filing_records(docs, members))
    return extract.widen_records(records, "filings", ["cik", "source_file"])


def extract_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return extract_job.extract_snapshot(spark, _read(spark, folder, "archive_members"), _work(spark, "snapshot"))


# ----------------------------------------------------------------------------- collection
def _blocks(spark: SparkSession, folder: str, since: str = "2024-01-01") -> DataFrame:
    blocks = collection.unresolved_blocks(_read(spark, folder, "prior_release"), _read(spark, folder, "filings"), since)
    blocks = blocks.cache()
    if blocks.isEmpty():
        raise ValueError(f"no block holds an unresolved filing on or after {since}")
    return blocks


def unresolved_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder)


def sample_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return collection.sample_blocks(_blocks(spark, folder), n=100, seed=20261001)


def block_targets(spark: SparkSession, folder: str) -> DataFrame:
    return collection.block_targets(_read(spark, folder, "filings"), _blocks(spark, folder))


def pending_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return collection.pending_blocks(_blocks(spark, folder), _read(spark, folder, "block_reports"))


def plan_live_collection(spark: SparkSession, folder: str) -> DataFrame:
    return collection_job.plan_live_collection(
        spark, _read(spark, folder, "prior_release"), _read(spark, folder, "filings"),
        _read(spark, folder, "block_reports"), _work(spark, "live-plan"),
        input_paths=[tables.table_path(folder, n) for n in ("prior_release", "filings", "block_reports")])


def _fetched_targets(spark: SparkSession, folder: str) -> DataFrame:
    fetched = _read(spark, folder, "json_fetches").select("source_file", F.col("cik").cast("bigint")).distinct()
    return collection.block_targets(_read(spark, folder, "filings"), fetched)


def ingest_live_responses(spark: SparkSession, folder: str) -> DataFrame:
    run = _work(spark, "live-log")
    return collection_job.ingest_live_responses(
        spark, _fetched_targets(spark, folder), _read(spark, folder, "json_fetches"), f"{run}/observations", f"{run}/reports")


def block_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    targets = collection.block_targets(_read(spark, folder, "filings"), _blocks(spark, folder))
    _, report = live_files.match_live_responses(targets, _read(spark, folder, "json_fetches"))
    return report


def header_queue(spark: SparkSession, folder: str) -> DataFrame:
    return collection.header_queue(_read(spark, folder, "filings"))


def latest_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return collection.latest_attempts(_read(spark, folder, "sgml_obs"))


def plan_header_collection(spark: SparkSession, folder: str) -> DataFrame:
    return collection_job.plan_header_collection(
        spark, _read(spark, folder, "prior_release"), _read(spark, folder, "sgml_obs"), _work(spark, "header-plan"))


def ingest_header_responses(spark: SparkSession, folder: str) -> DataFrame:
    return collection_job.ingest_header_responses(
        spark, _read(spark, folder, "header_fetches"), _work(spark, "header-log"))


def compact_observations(spark: SparkSession, folder: str) -> DataFrame:
    run = _work(spark, "compaction")
    shards = tables.table_path(folder, "sgml_obs")
    # A glob keeps the folder as the stream's base path whether the log is one file or a folder.
    log = compaction.compact_observations(spark, shards[:-1] + "[" + shards[-1] + "]", f"{run}/log", f"{run}/checkpoint")
    return log.select("accession_number", "cik", "acceptance_datetime", "source_url", "retrieved_at", "error", "origin")


def anchor_probe_queue(spark: SparkSession, folder: str) -> DataFrame:
    r = reconciliation(spark, folder)
    return collection.anchor_probe_queue(r.live, r.second_rules, r.raw)


def suspicious_clock_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Rows outside the filing system's 06:00-22:00 New York hours, or at midnight."""
    return collection.suspicious_clock_screen(_read(spark, folder, "prior_release"), open_hour=6, close_hour=22)


# ---------------------------------------------------------------------------------- audit
_SAMPLES: dict[tuple, str] = {}


def _audit_folder(spark: SparkSession, folder: str) -> str:
    """The audit folder of the folder's release, shared by the audit jobs of one application
    while the release files are unchanged; the sample saved there guards size, seed and input
    identity itself."""
    path = tables.table_path(folder, "prior_release")
    identity = identity_digest(lineage_of(spark, {"release": [path]}))
    key = (spark.sparkContext.applicationId, path, identity)
    if key not in _SAMPLES:
        _SAMPLES[key] = _work(spark, "audit")
    return _SAMPLES[key]


def _sample(spark: SparkSession, folder: str) -> DataFrame:
    """The frozen default audit sample of the folder's release."""
    return audit_job.freeze_sample(spark, tables.table_path(folder, "prior_release"), _audit_folder(spark, folder))


def freeze_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _sample(spark, folder).select(*audit.SAMPLE_COLUMNS)


def reuse_cached_headers(spark: SparkSession, folder: str) -> DataFrame:
    reused = audit.reuse_cached_headers(_sample(spark, folder), _read(spark, folder, "sgml_obs"))
    return reused.select("accession_number", "cik", "origin")


def pending_audit_headers(spark: SparkSession, folder: str) -> DataFrame:
    sample = _sample(spark, folder)
    log = audit.sampled_log(sample, _read(spark, folder, "sgml_obs"))
    return collection.pending_headers(audit.audit_targets(sample), log, audit=True).select("cik", "accession_number")


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_outcomes(_sample(spark, folder), _read(spark, folder, "sgml_obs"))


def audit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _outcomes(spark, folder)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_summary(_outcomes(spark, folder))


def audit_by_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_by_provenance(_outcomes(spark, folder))


def audit_unavailable(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_unavailable(_outcomes(spark, folder))


def audit_release(spark: SparkSession, folder: str) -> DataFrame:
    return audit_job.audit_release(spark, tables.table_path(folder, "prior_release"), _read(spark, folder, "sgml_obs"),
                                   _audit_folder(spark, folder))


def audit_observation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit's own header log after reusing known headers and adding newly fetched ones."""
    return audit_job.extend_log(spark, tables.table_path(folder, "prior_release"), _read(spark, folder, "sgml_obs"),
                                _read(spark, folder, "header_fetches"), _audit_folder(spark, folder))


# -------------------------------------------------------------------------------- scoring
def _comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The pair method beside the later release, which holds each filing of the current snapshot once."""
    r = reconciliation(spark, folder)
    known = _read(spark, folder, "later_release")
    scoring.check_keys(r.rows, known)
    pair_summary = r.summary(sides=(pairs.CURRENT, pairs.OLD), with_prior=False)
    return scoring.comparison_rows(r.rows, pair_summary, known)


def score_pair_method(spark: SparkSession, folder: str) -> DataFrame:
    return _comparison(spark, folder).drop("_known")


def coverage_by_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.coverage_by_evidence(_comparison(spark, folder))


def pair_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = reconciliation(spark, folder)
    return scoring.pair_step_counts(r.summary(sides=(pairs.CURRENT, pairs.OLD), with_prior=False))


def unresolved_zone_matches(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.unresolved_zone_matches(_comparison(spark, folder))


def top_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.top_disagreements(_comparison(spark, folder))


def fallback_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.fallback_agreement(_comparison(spark, folder))


# ------------------------------------------------------------------------------- releases
def _inputs(folder: str, *roles: str) -> dict[str, list[str]]:
    names = {"raw": "filings", "previous": "prior_release", "previous_raw": "old_filings", "live": "live_obs", "sgml": "sgml_obs"}
    return {role: [tables.table_path(folder, names[role])] for role in roles}


def _ledger(spark: SparkSession, folder: str) -> str:
    """The ledger of the folder's input files, shared by the jobs of one application."""
    return f"{checkpoint_root(spark)}/inputs-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def check_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return release_job.check_inputs(spark, _inputs(folder, "raw", "previous", "live", "sgml"), _ledger(spark, folder))


def validate_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return release.validate_candidate(_read(spark, folder, "prior_release"))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return release.table_fingerprint(_read(spark, folder, "prior_release"))


def release_population(spark: SparkSession, folder: str) -> DataFrame:
    return release.release_population(_read(spark, folder, "prior_release"))


def _companion(spark: SparkSession, folder: str, role: str, merged: DataFrame) -> DataFrame:
    """Merged evidence, written compressed once its inputs are found as the correction saw them."""
    release_job.check_inputs(spark, _inputs(folder, role), _ledger(spark, folder), new_files=False)
    path = _work(spark, f"{role}-evidence")
    merged.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def merge_header_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return _companion(spark, folder, "sgml", release.merge_header_evidence([_read(spark, folder, "sgml_obs")]))


def merge_live_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return _companion(spark, folder, "live", release.merge_live_evidence([_read(spark, folder, "live_obs")]))


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    named = {n: _read(spark, folder, n) for n in ("prior_release", "sgml_obs", "live_obs")}
    return release_job.export_tables(spark, named, _work(spark, "export"))


def load_verified_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = _work(spark, "export")
    release_job.export_tables(spark, {"prior_release": _read(spark, folder, "prior_release")}, out)
    loaded = release_job.load_verified_tables(spark, out)
    return loaded["prior_release"]


def _release(spark: SparkSession, folder: str, companions: bool) -> staging_job.Release:
    """The folder's release with its evidence and a finished audit of its own."""
    path, archive = tables.table_path(folder, "prior_release"), tables.table_path(folder, "archive_members")
    audit_folder = _work(spark, "release-audit")
    audit_job.audit_release(spark, path, _read(spark, folder, "sgml_obs"), audit_folder)
    extracted = {}
    if companions:
        snapshot = _work(spark, "snapshot")
        extract_job.extract_snapshot(spark, _read(spark, folder, "archive_members"), snapshot)
        extracted = extract_job.read_snapshot(spark, snapshot)
    newest = _read(spark, folder, "prior_release").agg(F.max("filingDate").cast("string")).first()[0]
    return staging_job.Release(
        path=path, ledger=_ledger(spark, folder), audit=audit_folder, version=f"v{newest}", snapshot_date=newest,
        live=_inputs(folder, "live")["live"], sgml=_inputs(folder, "sgml")["sgml"],
        source={"archive": archive, "sha256": file_digest(spark, archive)},
        companions={name: extracted[name] for name in staging_job.COMPANIONS if companions})


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every table of a staged release: evidence, audit and companions, with counts, sizes and digests."""
    return staging_job.stage_release(spark, _release(spark, folder, companions=True), f"{_work(spark, 'staging')}/release")


def verify_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an exported release against the manifest that was saved with them."""
    out = _work(spark, "assets")
    release_job.export_tables(spark, {n: _read(spark, folder, n) for n in ("prior_release", "live_obs")}, out)
    return release_job.verify_assets(spark, out, release_job.read_manifest(spark, out))


def publish_release(spark: SparkSession, folder: str) -> DataFrame:
    return release_job.publish_release(spark, _read(spark, folder, "prior_release"), _work(spark, "releases"))


def prepare_release(spark: SparkSession, folder: str) -> DataFrame:
    return staging_job.prepare_release(spark, _release(spark, folder, companions=False), _work(spark, "releases"))


def verify_release_against_headers(spark: SparkSession, folder: str) -> DataFrame:
    return checks.verify_release_against_headers(_read(spark, folder, "prior_release"), _read(spark, folder, "sgml_obs"))


def release_provenance_profile(spark: SparkSession, folder: str) -> DataFrame:
    return release.release_provenance_profile(_read(spark, folder, "prior_release"))


def header_clock_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.header_clock_conflicts(_read(spark, folder, "sgml_obs"), _read(spark, folder, "prior_release"))


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    r = reconciliation(spark, folder)
    return checks.release_changes(r.release(), r.prior)


def reconcile_release(spark: SparkSession, folder: str) -> DataFrame:
    """The whole correction written with its diagnostics; returns the written release."""
    inputs = lineage_of(spark, _inputs(folder, "raw", "previous", "live", "sgml", "previous_raw"))
    corrected = reconcile_job.reconcile(spark, reconciliation(spark, folder), _work(spark, "release"), inputs=inputs)
    record_files(inputs, _ledger(spark, folder))
    return corrected


def update_release(spark: SparkSession, folder: str) -> DataFrame:
    """The next corrected release, made from a new archive, the latest release and all evidence."""
    read = [_read(spark, folder, n) for n in ("next_archive", "filings", "later_release", "live_obs", "sgml_obs")]
    return update_job.update_release(spark, *read, _work(spark, "update")).select(
        "cik", "accessionNumber", "source_file", "form", "acceptanceDateTime", "timestamp_provenance",
        "timestamp_reference_id", "timestamp_interpretation")


def release_evidence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows with header or live evidence, per provenance and filing year."""
    return checks.release_evidence_coverage(_read(spark, folder, "prior_release"), _read(spark, folder, "sgml_obs"),
                                            _read(spark, folder, "live_obs"))


# --------------------------------------------------------------------------- reviews
def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accessions that a new raw snapshot added, withdrew or gave other clocks."""
    old = pairs.parse_clocks(_read(spark, folder, "old_filings"))
    return reviews.snapshot_changes(_clock_groups(old), _clock_groups(pairs.parse_clocks(_read(spark, folder, "filings"))))


def response_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How far each live response keeps to one clock convention."""
    return reviews.response_consistency(reconciliation(spark, folder).response_evidence())


def ticker_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Filings of listed companies with tickers and New York acceptance times."""
    return reviews.ticker_filings(_read(spark, folder, "later_release"), extract_tickers(spark, folder))


def block_collection_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each fetch round of a block matched and resolved, to choose what to fetch first."""
    return reviews.block_collection_yield(*[_read(spark, folder, name) for name in (
        "filings", "live_obs", "block_reports", "prior_release", "later_release")])


def names_at_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing with the names that its company bore when it was accepted."""
    return reviews.names_at_acceptance(_read(spark, folder, "later_release"), extract_companies(spark, folder),
                                       extract_former_names(spark, folder))


def score_correction_blind(spark: SparkSession, folder: str) -> DataFrame:
    """How often each correction method is right where it cannot see filing headers.

    The accessions that disagree are saved with both instants."""
    r = reconciliation(spark, folder)
    blind = Reconciliation(raw=r.raw, prior=r.prior.filter(~F.col("timestamp_provenance").eqNullSafe("sgml")), live=r.live, old_raw=r.old_raw)
    judged = reviews.judged_by_headers(blind.release(), r.sgml)
    judged.filter("instant <> header_instant").distinct().write.parquet(f"{_work(spark, 'blind-score')}/disagreements")
    return reviews.scores_by_provenance(judged)


def apply_fetched_headers(spark: SparkSession, folder: str) -> DataFrame:
    """What newly fetched filing headers settle or change in the corrected release."""
    out = _work(spark, "applied-headers")
    return update_job.apply_headers(spark, reconciliation(spark, folder), _read(spark, folder, "sgml_obs"),
                                    _read(spark, folder, "header_fetches"), f"{out}/log", out)
