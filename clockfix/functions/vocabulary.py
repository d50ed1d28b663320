"""Status vocabulary of corrected releases and evidence logs."""

from __future__ import annotations

# Provenances whose instant is backed by evidence; these anchor the next release.
SUPPORTED_PROVENANCES = (
    "sgml",
    "submission_override",
    "snapshot_pair",
    "cross_cik_pair",
    "duplicate_accession_override",
    "live_pair",
    "live_file_inferred",
    "trusted_snapshot_eastern",
)

# Fallback provenances: the raw clock read as New York time without evidence.
FALLBACK_PROVENANCES = ("unresolved_raw_as_eastern", "special_form_unresolved_raw_as_eastern")

# Strength order used when a previous release offers several supported provenances for one
# accession; values not listed rank between live_pair and trusted_snapshot_eastern.
PRIOR_PROVENANCE_RANK = (
    "sgml",
    "submission_override",
    "snapshot_pair",
    "cross_cik_pair",
    "duplicate_accession_override",
    "live_pair",
)
PRIOR_PROVENANCE_LAST = "trusted_snapshot_eastern"

# Priority tiers of resolution evidence: header clocks, then pairs and carried instants, then
# rule-based inference from live files.
PRIORITY_HEADER = 40
PRIORITY_PAIR = 30
PRIORITY_INFERRED = 10
PRIORITIES = (PRIORITY_HEADER, PRIORITY_PAIR, PRIORITY_INFERRED)

# Error text written when a fetched header holds no acceptance clock; logs are matched on it.
MISSING_TAG_ERROR = "ValueError: ACCEPTANCE-DATETIME tag not found"

# Forms whose headers do not anchor a live file (correspondence and uploads).
NON_ANCHOR_FORMS = ("CORRESP", "UPLOAD", "DRSLTR")

# Public address of filing headers: BASE/cik/accession-without-dashes/accession.hdr.sgml
HEADER_ARCHIVE = "https://www.sec.gov/Archives/edgar/data"

# Public address of live per-company JSON files.
SUBMISSIONS_BASE = "https://data.sec.gov/submissions/"
