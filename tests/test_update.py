"""The update job from archive to release, on members and evidence made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clockfix.plans.reconcile import Reconciliation
from clockfix.plans.reconcile_job import reconcile
from clockfix.plans.update_job import update_release
from clockfix.session import folder_exists

UTC = dt.timezone.utc
RAW = "cik int, accessionNumber string, source_file string, form string, acceptanceDateTime string"
PRIOR = "accessionNumber string, acceptanceDateTime timestamp, timestamp_provenance string, timestamp_interpretation string"
LIVE = "source_url string, accession_number string, acceptance_datetime_text string, retrieved_at timestamp"
SGML = "accession_number string, acceptance_datetime timestamp_ntz, error string"


def _member(cik, accession, clock):
    recent = {"accessionNumber": [accession], "acceptanceDateTime": [clock], "form": ["4"]}
    return f"CIK{cik:010d}.json", json.dumps({"cik": str(cik), "filings": {"recent": recent, "files": []}})


def _evidence(spark):
    return {"old_raw": spark.createDataFrame([], RAW), "prior": spark.createDataFrame([], PRIOR),
            "live": spark.createDataFrame([], LIVE),
            "sgml": spark.createDataFrame([("B", dt.datetime(2025, 7, 1, 9), None)], SGML)}


def test_archive_becomes_a_release(spark, scratch):
    members = spark.createDataFrame([
        _member(1, "A", "2025-07-01T12:00:00.000Z"), _member(2, "A", "2025-07-01T16:00:00.000Z"),
        _member(3, "B", "2025-07-01T13:00:00.000Z")], "member string, body string")
    found = update_release(spark, members, out=f"{scratch}/next", **_evidence(spark)).select(
        "cik", F.unix_seconds("acceptanceDateTime").alias("s"), "timestamp_provenance").orderBy("cik").collect()
    noon, morning = (int(dt.datetime(2025, 7, 1, h, tzinfo=UTC).timestamp()) for h in (16, 13))
    assert [tuple(r) for r in found] == [(1, noon, "cross_cik_pair"), (2, noon, "cross_cik_pair"), (3, morning, "sgml")]
    with pytest.raises(FileExistsError):
        update_release(spark, members, out=f"{scratch}/next", **_evidence(spark))


def test_failed_diagnostic_shows_no_release(spark, scratch, monkeypatch):
    raw = spark.createDataFrame([(1, "A", "f", "4", "2025-07-01T12:00:00.000Z")], RAW)
    broken = spark.range(1).select(F.raise_error(F.lit("no space")).cast("string").alias("x"))
    with monkeypatch.context() as patch:
        patch.setattr(Reconciliation, "diagnostics", lambda self: {"summary": broken})
        with pytest.raises(Exception, match="no space"):
            reconcile(spark, Reconciliation(raw=raw, **_evidence(spark)), f"{scratch}/out")
    assert not folder_exists(spark, f"{scratch}/out")
    assert reconcile(spark, Reconciliation(raw=raw, **_evidence(spark)), f"{scratch}/out").count() == 1
