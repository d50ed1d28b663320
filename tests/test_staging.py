"""Staging and publishing a whole release on built rows, and everything that must stop it."""

import datetime as dt
import glob
import hashlib
import os

import pytest
from clockfix.operators.audit import LOG_COLUMNS
from clockfix.sources import files

NOON = dt.datetime(2025, 7, 1, 16, tzinfo=dt.timezone.utc)
REL = ("cik int, accessionNumber string, source_file string, form string, acceptanceDateTime timestamp, "
       "timestamp_provenance string")


def header(accession, minute, error=None):
    clock = None if error else dt.datetime(2025, 7, 1, 12)
    return (accession, 1, clock, "u", NOON + dt.timedelta(minutes=minute), 1.0, 200, "", "", error, "network")


def test_digests_do_not_depend_on_who_reads_which_range(spark, scratch):
    os.makedirs(f"{scratch}/files/table")
    content = bytes(range(256)) * 40
    for name, size in (("one", 10240), ("table/a", 1000), ("table/b", 0), ("table/c", 1001)):
        open(f"{scratch}/files/{name}", "wb").write(content[:size])
    sha = lambda data: hashlib.sha256(data).hexdigest()
    tree = lambda data: sha("".join(sha(data[i:i + 1000]) for i in range(0, len(data), 1000)).encode()) if len(data) > 1000 else sha(data)
    found = {r.name: (r.size_bytes, r.sha256) for r in files.table_digests(spark, f"{scratch}/files", range_bytes=1000).collect()}
    assert found == {"one": (10240, tree(content)),
                     "table": (2001, sha("".join(tree(content[:n]) for n in (1000, 1001)).encode()))}
    assert files.file_digest(spark, f"{scratch}/files/one") == sha(content)
