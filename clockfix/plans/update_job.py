"""Updates of a release: from a new bulk archive, or from newly fetched filing headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clockfix.operators.release import merge_header_evidence
from clockfix.operators.reviews import resolution_changes
from clockfix.plans.collection_job import ingest_header_responses
from clockfix.plans.extract_job import extract_snapshot, read_snapshot
from clockfix.plans.reconcile import Reconciliation
from clockfix.plans.reconcile_job import reconcile
from clockfix.sources.tables import narrow_sgml


def update_release(spark: SparkSession, members: DataFrame, old_raw: DataFrame, prior: DataFrame, live: DataFrame,
                   sgml: DataFrame, out: str) -> DataFrame:
    """Extract ``members`` to ``out/snapshot`` and write its corrected filings to ``out/corrected``.

    ``old_raw`` are the filings of the archive before, ``prior`` is the latest release. Fails if
    ``out`` already holds a snapshot or a release.
    """
    extract_snapshot(spark, members, f"{out}/snapshot")
    raw = read_snapshot(spark, f"{out}/snapshot")["filings"]
    return reconcile(spark, Reconciliation(raw=raw, prior=prior, live=live, sgml=sgml, old_raw=old_raw), f"{out}/corrected")


def apply_headers(spark: SparkSession, before: Reconciliation, sgml: DataFrame, responses: DataFrame, log: str, out: str) -> DataFrame:
    """Correct again with newly fetched headers and list what they settled or changed.

    Appends the parsed headers to ``log``, writes the new release with its diagnostics to ``out/corrected``
    and old and new header evidence together to ``out/headers``. ``sgml`` is the evidence of ``before``.
    """
    fetched = ingest_header_responses(spark, responses, log)
    merge_header_evidence([sgml, fetched]).write.mode("errorifexists").option("compression", "zstd").parquet(f"{out}/headers")
    after = Reconciliation(raw=before.raw, prior=before.prior, live=before.live, old_raw=before.old_raw,
                           sgml=narrow_sgml(sgml).unionByName(narrow_sgml(fetched)))
    reconcile(spark, after, f"{out}/corrected")
    changes = resolution_changes(before.resolve_evidence(), after.resolve_evidence(), fetched)
    current = before.current_accessions.withColumnRenamed("accession", "accession_number")
    return changes.join(current, "accession_number", "left_semi")
