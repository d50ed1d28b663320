"""Extraction on built archives, and against a plain-Python flattening of the test archive."""

import json

import pytest

from clockfix.operators import extract
from clockfix.plans.extract_job import extract_snapshot, read_snapshot, snapshot_tables

MEMBERS = "member string, body string"


def doc(cik, recent, files=(), **extra):
    """A company document made up for the tests, in the shape of a primary archive member."""
    body = {"cik": f"{cik:010d}", "name": f"Company {cik}", "sic": "1234", "insiderTransactionForOwnerExists": 1,
            "tickers": ["AA", "BB"], "exchanges": ["NYSE"],
            "addresses": {"mailing": {"city": "Springfield", "isForeignLocation": 0}, "business": None},
            "formerNames": [{"name": "Old", "from": "2000-01-01T00:00:00.000Z", "to": ""}],
            "filings": {"recent": recent, "files": [{"name": n, "filingCount": 2, "filingFrom": "2001-01-01",
                                                     "filingTo": "bad"} for n in files]}}
    body.update(extra)
    return json.dumps(body)


def test_ragged_arrays_history_and_refs(spark):
    recent = {"accessionNumber": ["a1", "a2", "a3"], "acceptanceDateTime": ["2025-07-01T12:34:56.123Z"],
              "filingDate": ["2025-07-01", "2025-07-02T00:00:00", "bad"], "size": ["10", "1.5", None],
              "isXBRL": [1, 0, "true"], "extraKey": [{"x": 1}, None, None]}
    history = {"accessionNumber": ["h1"], "acceptanceDateTime": ["2001-02-03T04:05:06.000Z"], "form": ["4"]}
    members = spark.createDataFrame([
        ("CIK0000000001.json", doc(1, recent, files=["CIK0000000001-submissions-001.json"] * 2
                                   + ["CIK0000000001-submissions-002.json"])),
        ("CIK0000000001-submissions-001.json", json.dumps(history)),
        ("CIK0000000001-submissions-009.json", json.dumps(history)),
        ("CIK0000000002.json", doc(2, {"accessionNumber": [], "acceptanceDateTime": []})),
    ], MEMBERS)
    t = snapshot_tables(members)
    filings = sorted(t["filings"].collect(), key=lambda r: r.accessionNumber)
    assert [r.accessionNumber for r in filings] == ["a1", "a2", "a3", "h1"]
    a1, a2, a3, h1 = filings
    assert a1.acceptanceDateTime == "2025-07-01T12:34:56.123Z" and a2.acceptanceDateTime is None
    assert str(a1.filingDate) == "2025-07-01" and str(a2.filingDate) == "2025-07-02" and a3.filingDate is None
    assert (a1.size, a2.size, a3.size) == (10, None, None)
    assert (a1.isXBRL, a2.isXBRL, a3.isXBRL) == (True, False, True)
    assert json.loads(a1.extraKey) == {"x": 1}
    assert (h1.cik, h1.source_file) == (1, "CIK0000000001-submissions-001.json")
    files = t["files"].collect()
    assert len(files) == 3 and sorted(r.available for r in files) == [False, True, True]
    assert all(r.filingTo is None and str(r.filingFrom) == "2001-01-01" for r in files)
    assert t["companies"].count() == 2 and "filings" not in t["companies"].columns
    addresses = sorted((r.address_type, r.city) for r in t["addresses"].where("cik = 1").collect())
    assert addresses == [("business", None), ("mailing", "Springfield")]
    assert sorted((r.ticker, r.exchange) for r in t["tickers"].where("cik = 1").collect()) == [("AA", "NYSE"), ("BB", None)]
    former = t["former_names"].where("cik = 1").first()
    assert str(former["from"]) == "2000-01-01" and former["to"] is None


def test_scalar_filing_field_fails(spark):
    members = spark.createDataFrame([("CIK0000000003.json", doc(3, {"accessionNumber": "a", "acceptanceDateTime": ["x"]}))],
                                    MEMBERS)
    with pytest.raises(Exception, match="Non-array filing field"):
        extract.widen_records(extract.recent_filing_records(extract.primaries(members)), "filings",
                              ["cik", "source_file"]).collect()


def test_snapshot_is_written_once(spark, scratch):
    members = spark.createDataFrame([("CIK0000000001.json", doc(1, {"accessionNumber": ["a"], "acceptanceDateTime": ["t"]}))],
                                    MEMBERS)
    counts = {r.table_name: r.row_count for r in extract_snapshot(spark, members, f"{scratch}/snap").collect()}
    assert counts == {"filings": 1, "companies": 1, "addresses": 2, "tickers": 2, "former_names": 1, "files": 0}
    assert read_snapshot(spark, f"{scratch}/snap")["filings"].count() == 1
    with pytest.raises(FileExistsError):
        extract_snapshot(spark, members, f"{scratch}/snap")


def test_unreadable_members_fail_by_name(spark):
    good = ("CIK0000000001.json", doc(1, {"accessionNumber": ["a"]}, files=["CIK0000000001-submissions-001.json"]))
    for bad in (("CIK0000000002.json", doc(2, {"accessionNumber": ["b"]})[:-9]),
                ("CIK0000000001-submissions-001.json", '{"accessionNumber": ["h1", ')):
        with pytest.raises(Exception, match=f"Unreadable JSON in archive member {bad[0]}"):
            snapshot_tables(spark.createDataFrame([good, bad], MEMBERS))["filings"].collect()


def test_history_is_read_once_for_each_listing_primary(spark):
    history = "CIK0000000001-submissions-001.json"
    members = [("CIK0000000001.json", doc(1, {"accessionNumber": ["a"]}, files=[history, history])),
               ("CIK0000000009.json", doc(1, {"accessionNumber": ["b"]}, files=[history])),
               (history, json.dumps({"accessionNumber": ["h1"]}))]
    rows = snapshot_tables(spark.createDataFrame(members, MEMBERS))["filings"].collect()
    assert sorted((r.accessionNumber, r.source_file) for r in rows) == [
        ("a", "CIK0000000001.json"), ("b", "CIK0000000009.json"), ("h1", history), ("h1", history)]


def test_zip_archive_source(spark, scratch):
    import zipfile

    from clockfix.sources.zip_archive import read_zip_members

    path = f"{scratch}/archive.zip"
    members = {f"CIK{i:010d}.json": doc(i, {"accessionNumber": [f"a{i}"], "acceptanceDateTime": ["t"]}) for i in range(1, 6)}
    with zipfile.ZipFile(path, "w") as archive:
        for name, body in members.items():
            archive.writestr(name, body)
    assert read_zip_members(spark, f"file://{path}").count() == read_zip_members(spark, path).count()
    df = read_zip_members(spark, path, members_per_partition=2)
    assert df.rdd.getNumPartitions() == 3
    assert {r.member: r.body for r in df.collect()} == members
    assert snapshot_tables(df)["filings"].count() == 5


def test_unpacked_member_folder(spark, scratch):
    import pathlib

    from clockfix.sources.zip_archive import read_member_folder

    folder = pathlib.Path(scratch) / "members"
    folder.mkdir()
    body = doc(7, {"accessionNumber": ["a"], "acceptanceDateTime": ["t"]})
    (folder / "CIK0000000007.json").write_text(body)
    (folder / "notes.txt").write_text("not a member")
    rows = read_member_folder(spark, str(folder)).collect()
    assert [(r.member, r.body) for r in rows] == [("CIK0000000007.json", body)]


def test_stopped_extraction_resumes(spark, scratch):
    members = spark.createDataFrame([
        ("CIK0000000001.json", doc(1, {"accessionNumber": ["a", "b"], "acceptanceDateTime": ["t", "u"]})),
        ("CIK0000000002.json", doc(2, {"accessionNumber": ["c"], "acceptanceDateTime": ["v"]}))], MEMBERS)
    fresh = {r.table_name: r.row_count for r in extract_snapshot(spark, members, f"{scratch}/fresh").collect()}
    # An interrupted run: the companies table was written and marked complete, nothing else.
    out = f"{scratch}/resumed"
    companies = snapshot_tables(members)["companies"]
    companies.write.parquet(f"{out}/staging/companies/attempt-first")
    spark.createDataFrame([(companies.count(), f"{out}/staging/companies/attempt-first")],
                          "row_count long, path string").coalesce(1).write.json(f"{out}/staging/companies/complete")
    resumed = {r.table_name: r.row_count for r in extract_snapshot(spark, members, out).collect()}
    assert resumed == fresh
    tables = read_snapshot(spark, out)
    assert f"{out}/staging/companies/attempt-first" in tables["companies"].inputFiles()[0]
    assert sorted(r.accessionNumber for r in tables["filings"].collect()) == ["a", "b", "c"]
