"""Header parsing and live-file matching on built cases."""

import datetime as dt
import hashlib
import json
import os
import re

import pytest

from clockfix.functions.vocabulary import MISSING_TAG_ERROR
from clockfix.operators import collection, live_files
from clockfix.plans import jobs
from clockfix.sources import tables

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_header_parsing(spark):
    # Made-up header bodies, one for each way a header can be read or fail.
    bodies = {
        "plain": b"<ACCEPTANCE-DATETIME>20250701123456\n<TYPE>4", "broken line": b"x\n<ACCEPTANCE-DATETIME> \n 20250701000000",
        "latin": b"\xe9<ACCEPTANCE-DATETIME>20250701123456999", "no tag": b"<TYPE>4", "short": b"<ACCEPTANCE-DATETIME>2025070112",
        "no such day": b"<ACCEPTANCE-DATETIME>20250231123456", "failed": None}
    when = dt.datetime(2026, 8, 1, tzinfo=UTC)
    rows = [(f"u/{name}", when, 200 if body else 503, 1.0, body, None if body else "HTTP 503", 1, name) for name, body in bodies.items()]
    fetches = spark.createDataFrame(rows, "source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, "
                                          "error string, cik long, accession_number string")
    found = {r.accession_number: r for r in collection.parse_headers(fetches).collect()}
    noon = dt.datetime(2025, 7, 1, 12, 34, 56)
    assert {name: r.acceptance_datetime for name, r in found.items()} == {
        "plain": noon, "broken line": dt.datetime(2025, 7, 1), "latin": noon, "no tag": None, "short": None, "no such day": None, "failed": None}
    assert {name for name, r in found.items() if r.error is None} == {"plain", "broken line", "latin"}
    assert found["no tag"].error == found["short"].error == MISSING_TAG_ERROR and found["failed"].error == "HTTP 503"
    assert found["latin"].sgml_header.startswith("\u00e9<") and found["failed"].content_sha256 is None
    assert found["plain"].content_sha256 == "ca0dafa8a9408c00b2e856873c9bc4ea802f071928d7a2ff40276e8beabedf38"


FETCH = "source_url string, retrieved_at timestamp, body binary, error string, source_file string, cik long"
TARGET = "cik long, accession_number string, zip_text string, source_file string"
BLOCK, ROOT = "CIK0000000007-submissions-001.json", "CIK0000000007.json"


def _fetch(name, minute, accessions=None, clocks=None, error=None, files=()):
    """A made-up download of one live file for the tests' only block."""
    arrays = {"accessionNumber": accessions, "acceptanceDateTime": clocks or [f"{a}@{minute}" for a in accessions or []]}
    body = {"filings": {"recent": arrays, "files": [{"name": f} for f in files]}} if name == ROOT else arrays
    return (f"https://host.example.test/{name}", dt.datetime(2026, 7, 1, 12, minute),
            bytearray(json.dumps(body).encode()) if accessions is not None else None, error, BLOCK, 7)


def _match(spark, *fetches):
    targets = spark.createDataFrame([(7, a, "t", BLOCK) for a in ("a", "b", "c")], TARGET)
    observations, report = live_files.match_live_responses(targets, spark.createDataFrame(fetches, FETCH))
    row = report.first()
    return sorted(r.acceptance_datetime_text for r in observations.collect()), (row.matched, row.missing, row.error, row.requests)


def test_live_files_are_searched_in_order(spark):
    older = "CIK0000000007-submissions-002.json"
    found = _match(spark, _fetch(BLOCK, 1, ["a"]), _fetch(ROOT, 2, ["a", "b"], files=[older]), _fetch(older, 3, ["b", "c", "c"]))
    assert found == (["a@1", "b@2", "c@3"], (3, 0, None, 3))


def test_a_later_success_settles_a_failed_attempt(spark):
    assert _match(spark, _fetch(BLOCK, 1, error="HTTP 503"), _fetch(BLOCK, 2, ["a", "b"])) == (["a@2", "b@2"], (2, 1, None, 2))
    assert _match(spark, _fetch(BLOCK, 1, ["a"]), _fetch(ROOT, 2, error="HTTP 503")) == (["a@1"], (1, 2, "HTTP 503", 2))


def test_each_good_download_gives_an_observation(spark):
    assert _match(spark, _fetch(BLOCK, 1, ["a"]), _fetch(BLOCK, 5, ["a"])) == (["a@1", "a@5"], (1, 2, None, 2))


def test_unequal_arrays_stop_the_search(spark):
    found = _match(spark, _fetch(BLOCK, 1, ["a", "b"], ["x"]), _fetch(ROOT, 2, ["c"]))
    assert found[0] == [] and found[1][2].startswith("ValueError: Mismatched")


def test_second_sixty_is_no_valid_clock(spark):
    rows = [("a", 1, "u", None, 1.0, 200, bytearray(b"<ACCEPTANCE-DATETIME>20250101090060"), None)]
    fetched = spark.createDataFrame(rows, "accession_number string, cik long, source_url string, retrieved_at timestamp, "
                                          "elapsed_ms double, http_status int, body binary, error string")
    row = collection.parse_headers(fetched).first()
    assert row.acceptance_datetime is None and row.error.startswith("ValueError")
