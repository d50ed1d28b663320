"""Jobs that must refuse: unresolved rows when not allowed, changed inputs, another cutoff."""

import datetime as dt

import pytest

from clockfix.operators import resolve
from clockfix.plans import collection_job

UTC = dt.timezone.utc


def test_unresolved_gate(spark):
    raw = spark.createDataFrame([(1, "A", "f", "4", "2025-07-01T12:00:00.000Z"), (1, "B", "f", "4", ""),
                                 (1, None, "f", "4", "junk")],
                                "cik int, accessionNumber string, source_file string, form string, acceptanceDateTime string")
    resolved = spark.createDataFrame([("Z", dt.datetime(2025, 7, 1, 16, tzinfo=UTC), "sgml")],
                                     "accession_number string, corrected_instant timestamp, provenance string")
    assert resolve.unresolved_gate(raw, resolved).first().unresolved_rows == 2
    with pytest.raises(Exception, match="unresolved"):
        resolve.unresolved_gate(raw, resolved, allow=False).collect()


def test_block_selection_is_saved_and_guarded(spark, scratch):
    release = spark.createDataFrame([("CIK0000000001.json", "unresolved_raw_as_eastern", dt.datetime(2024, 5, 1, 12, tzinfo=UTC))],
                                    "source_file string, timestamp_provenance string, acceptanceDateTime timestamp")
    raw = spark.createDataFrame([(1, "A", "CIK0000000001.json", "t"), (1, "B", "CIK0000000001.json", "u")],
                                "cik int, accessionNumber string, source_file string, acceptanceDateTime string")
    reports = spark.createDataFrame([], "block_name string, matched long, missing long, error string, requests long, "
                                        "retrieved_at timestamp")
    first = collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/plan")
    assert sorted(r.accession_number for r in first.collect()) == ["A", "B"]
    done = spark.createDataFrame([("CIK0000000001.json", 2, 0, None, 1, dt.datetime(2026, 8, 1, tzinfo=UTC))],
                                 "block_name string, matched long, missing long, error string, requests long, retrieved_at timestamp")
    assert collection_job.plan_live_collection(spark, release, raw, done, f"{scratch}/plan").count() == 0
    with pytest.raises(ValueError):
        collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/plan", since="2025-01-01")
    with pytest.raises(ValueError):
        collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/other", since="2027-01-01")


def test_block_sample_is_frozen_with_its_parameters(spark, scratch):
    release = spark.createDataFrame(
        [(f"CIK{i:010d}.json", "unresolved_raw_as_eastern", dt.datetime(2024, 5, 1, 12, tzinfo=UTC)) for i in range(1, 9)],
        "source_file string, timestamp_provenance string, acceptanceDateTime timestamp")
    raw = spark.createDataFrame([(i, f"A{i}", f"CIK{i:010d}.json", "t") for i in range(1, 9)],
                                "cik int, accessionNumber string, source_file string, acceptanceDateTime string")
    reports = spark.createDataFrame([], "block_name string, matched long, missing long, error string, requests long, "
                                        "retrieved_at timestamp")
    first = collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/p", sample_n=3, seed=9)
    again = collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/p", sample_n=3, seed=9)
    assert sorted(r.source_file for r in first.collect()) == sorted(r.source_file for r in again.collect())
    assert first.select("source_file").distinct().count() == 3
    with pytest.raises(ValueError):
        collection_job.plan_live_collection(spark, release, raw, reports, f"{scratch}/p", sample_n=4, seed=9)
