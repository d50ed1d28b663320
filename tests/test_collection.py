import datetime as dt


from clockfix.functions.vocabulary import MISSING_TAG_ERROR
from clockfix.operators import collection, live_files
from clockfix.plans.collection_job import ingest_live_responses

UTC = dt.timezone.utc
FETCH = ("source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, error string, "
         "cik bigint, accession_number string")


def test_parse_headers(spark):
    t0 = dt.datetime(2026, 9, 30, tzinfo=UTC)
    # Header bodies made up for the test: a tag followed by a line break, by blanks, none, an
    # impossible date, a failed fetch, and a second tag after a broken first one.
    rows = [
        ("u1", t0, 200, 1.0, b"<SEC-HEADER>\n<ACCEPTANCE-DATETIME>20260930123456\n", None, 1, "A"),
        ("u2", t0, 200, 1.0, b"<ACCEPTANCE-DATETIME>\n  20250101090000", None, 1, "B"),
        ("u3", t0, 200, 1.0, b"<TYPE>4\n", None, 1, "C"),
        ("u4", t0, 200, 1.0, b"<ACCEPTANCE-DATETIME>20250230090000", None, 1, "D"),
        ("u5", t0, None, 30.0, None, "TimeoutError: The read operation timed out", 1, "E"),
        ("u6", t0, 200, 1.0, "<ACCEPTANCE-DATETIME>x <ACCEPTANCE-DATETIME> 20240102030405 caf\xe9".encode("latin-1"),
         None, 1, "F"),
    ]
    out = {r.accession_number: r for r in collection.parse_headers(spark.createDataFrame(rows, FETCH)).collect()}
    assert out["A"].acceptance_datetime == dt.datetime(2026, 9, 30, 12, 34, 56) and out["A"].error is None
    assert out["B"].acceptance_datetime == dt.datetime(2025, 1, 1, 9, 0, 0)
    assert out["C"].error == MISSING_TAG_ERROR and out["C"].acceptance_datetime is None
    assert out["D"].error.startswith("ValueError") and out["D"].acceptance_datetime is None
    assert out["E"].error.startswith("TimeoutError") and out["E"].sgml_header is None and out["E"].content_sha256 is None
    assert out["F"].acceptance_datetime == dt.datetime(2024, 1, 2, 3, 4, 5) and out["F"].sgml_header.endswith("café")
    assert len(out["A"].content_sha256) == 64 and out["A"].origin == "network"


def test_pending_headers_retry_rules(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    targets = spark.createDataFrame([(1, "N"), (1, "O"), (1, "T"), (1, "M")], "cik bigint, accession_number string")
    log = spark.createDataFrame([
        ("O", None, "HTTPError: HTTP Error 404: Not Found", t0, "network"),
        ("T", None, "HTTPError: HTTP Error 404: Not Found", t0, "network"),
        ("T", None, "HTTPError: HTTP Error 404: Not Found", t0 + dt.timedelta(days=1), "network"),
        ("M", None, MISSING_TAG_ERROR, t0, "network"),
    ], "accession_number string, acceptance_datetime timestamp_ntz, error string, retrieved_at timestamp, origin string")
    pending = sorted(r.accession_number for r in collection.pending_headers(targets, log).collect())
    assert pending == ["N", "O"]
    audit_pending = sorted(r.accession_number for r in collection.pending_headers(targets, log, audit=True).collect())
    assert audit_pending == ["N", "O", "T"]


def test_header_queue_url(spark):
    rows = spark.createDataFrame([(20, "0000000020-25-000001"), (3, "0000000020-25-000001"), (5, None)],
                                 "cik int, accessionNumber string")
    q = collection.header_queue(rows, base="https://archive.example.test/data").collect()
    assert [tuple(r) for r in q] == [(3, "0000000020-25-000001",
                                      "https://archive.example.test/data/3/000000002025000001/0000000020-25-000001.hdr.sgml")]


def test_blocks_and_pending_blocks(spark):
    release = spark.createDataFrame([
        ("CIK0000000001.json", "unresolved_raw_as_eastern", dt.datetime(2024, 5, 1, 12, tzinfo=UTC)),
        ("CIK0000000002.json", "unresolved_raw_as_eastern", dt.datetime(2023, 5, 1, 12, tzinfo=UTC)),
        ("CIK0000000003.json", "sgml", dt.datetime(2025, 5, 1, 12, tzinfo=UTC)),
    ], "source_file string, timestamp_provenance string, acceptanceDateTime timestamp")
    raw = spark.createDataFrame([(1, "A", "CIK0000000001.json", "t"), (7, "B", "CIK0000000001.json", "u"),
                                 (2, "C", "CIK0000000002.json", "v")],
                                "cik int, accessionNumber string, source_file string, acceptanceDateTime string")
    blocks = collection.unresolved_blocks(release, raw)
    assert [tuple(r) for r in blocks.collect()] == [("CIK0000000001.json", 1, 2)]
    targets = collection.block_targets(raw, blocks).collect()
    assert [(r.cik, r.accession_number) for r in targets] == [(1, "A")]
    reports = spark.createDataFrame([("CIK0000000001.json", 0, 2, "HTTPError: 503", 1, dt.datetime(2026, 8, 1, tzinfo=UTC))],
                                    "block_name string, matched long, missing long, error string, requests long, retrieved_at timestamp")
    assert [tuple(r) for r in collection.pending_blocks(blocks, reports).collect()] == [("CIK0000000001.json", 1, 1)]


def test_live_file_matching(spark):
    # Live JSON files made up for the test: own block, root file and two history files.
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    base = "https://data.example.test/submissions/"
    own = '{"accessionNumber": ["A", "B", "A"], "acceptanceDateTime": ["a1", "b1", "a2"]}'
    root = ('{"cik": "1", "filings": {"recent": {"accessionNumber": ["C", "B"], "acceptanceDateTime": ["c1", "b2"]}, '
            '"files": [{"name": "CIK0000000001-submissions-002.json"}, {"name": "CIK0000000001-submissions-003.json"}]}}')
    h2 = '{"accessionNumber": ["D", "E"], "acceptanceDateTime": ["d1"]}'
    h3 = '{"accessionNumber": ["D", "E", "E"], "acceptanceDateTime": ["d3", "e3", "e4"]}'
    block = "CIK0000000001-submissions-001.json"
    responses = spark.createDataFrame([
        (base + block, t0, 200, 1.0, own.encode(), None, block, 1),
        (base + "CIK0000000001.json", t0, 200, 1.0, root.encode(), None, block, 1),
        (base + "CIK0000000001-submissions-002.json", t0, 200, 1.0, h2.encode(), None, block, 1),
        (base + "CIK0000000001-submissions-003.json", t0, 200, 1.0, h3.encode(), None, block, 1),
    ], "source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, error string, "
       "source_file string, cik bigint")
    targets = spark.createDataFrame([(1, a, "z", block) for a in "ABCDEF"],
                                    "cik bigint, accession_number string, zip_text string, source_file string")
    obs, report = live_files.match_live_responses(targets, responses)
    got = {r.accession_number: (r.acceptance_datetime_text, r.source_url.rsplit("/", 1)[-1]) for r in obs.collect()}
    assert got == {"A": ("a2", block), "B": ("b1", block), "C": ("c1", "CIK0000000001.json"),
                   "D": ("d3", "CIK0000000001-submissions-003.json"), "E": ("e3", "CIK0000000001-submissions-003.json")}
    r = report.first()
    assert (r.block_name, r.matched, r.missing, r.error, r.requests) == (block, 5, 1, None, 4)


def test_failed_fetch_keeps_earlier_matches(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    base = "https://data.example.test/submissions/"
    own = '{"accessionNumber": ["A"], "acceptanceDateTime": ["a1"]}'
    block = "CIK0000000001-submissions-001.json"
    responses = spark.createDataFrame([
        (base + block, t0, 200, 1.0, own.encode(), None, block, 1),
        (base + "CIK0000000001.json", t0, None, 1.0, None, "HTTPError: HTTP Error 503", block, 1),
    ], "source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, error string, "
       "source_file string, cik bigint")
    targets = spark.createDataFrame([(1, "A", "z", block), (1, "B", "z", block)],
                                    "cik bigint, accession_number string, zip_text string, source_file string")
    obs, report = live_files.match_live_responses(targets, responses)
    assert [r.accession_number for r in obs.collect()] == ["A"]
    r = report.first()
    assert (r.matched, r.missing, r.error) == (1, 1, "HTTPError: HTTP Error 503")


def test_suspicious_clock_screen(spark):
    release = spark.createDataFrame([
        (1, "A", "10-K", "sgml", dt.datetime(2025, 7, 1, 4, tzinfo=UTC)),
        (1, "B", "EFFECT", "sgml", dt.datetime(2025, 7, 1, 4, tzinfo=UTC)),
        (1, "C", "10-K", "sgml", dt.datetime(2025, 7, 1, 14, tzinfo=UTC)),
        (1, "D", "10-K", "sgml", dt.datetime(2025, 7, 2, 3, tzinfo=UTC)),
    ], "cik int, accessionNumber string, form string, timestamp_provenance string, acceptanceDateTime timestamp")
    got = {r.accessionNumber: (r.outside_hours, r.midnight) for r in collection.suspicious_clock_screen(release, 6, 22).collect()}
    assert got == {"A": (True, True), "B": (False, True), "D": (True, False)}


def test_live_matching_without_history(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    base = "https://data.example.test/submissions/"
    block = "CIK0000000001-submissions-001.json"
    own = '{"accessionNumber": ["A"], "acceptanceDateTime": ["a1"]}'
    root = '{"cik": "1", "filings": {"recent": {"accessionNumber": ["B"], "acceptanceDateTime": ["b1"]}, "files": []}}'
    responses = spark.createDataFrame([
        (base + block, t0, 200, 1.0, own.encode(), None, block, 1),
        (base + "CIK0000000001.json", t0, 200, 1.0, root.encode(), None, block, 1),
    ], "source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, error string, "
       "source_file string, cik bigint")
    targets = spark.createDataFrame([(1, "A", "z", block), (1, "B", "z", block)],
                                    "cik bigint, accession_number string, zip_text string, source_file string")
    obs, _ = live_files.match_live_responses(targets, responses, follow_history=False)
    assert [r.accession_number for r in obs.collect()] == ["A"]


def test_unreadable_json_ends_the_search(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    base = "https://data.example.test/submissions/"
    block = "CIK0000000001-submissions-001.json"
    own = '{"accessionNumber": ["A"], "acceptanceDateTime": ["a1"]}'
    responses = spark.createDataFrame([
        (base + block, t0, 200, 1.0, own.encode(), None, block, 1),
        # A truncated body, made up for this test.
        (base + "CIK0000000001.json", t0, 200, 1.0, b'{"cik": "1", "filings": {"rec', None, block, 1),
    ], "source_url string, retrieved_at timestamp, http_status int, elapsed_ms double, body binary, error string, "
       "source_file string, cik bigint")
    targets = spark.createDataFrame([(1, "A", "z", block), (1, "B", "z", block)],
                                    "cik bigint, accession_number string, zip_text string, source_file string")
    obs, report = live_files.match_live_responses(targets, responses)
    assert [r.accession_number for r in obs.collect()] == ["A"]
    r = report.first()
    assert (r.matched, r.missing) == (1, 1) and r.error.startswith("JSONDecodeError")


def test_saved_reports_settle_blocks(spark, scratch):
    # Live JSON files made up for the test: one fetched, one failed.
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    body = b'{"filings": {"recent": {"accessionNumber": ["A"], "acceptanceDateTime": ["x"]}, "files": []}}'
    names = ["CIK0000000001.json", "CIK0000000002.json"]
    targets = spark.createDataFrame([(1, "A", "x", names[0]), (2, "B", "y", names[1])],
                                    "cik bigint, accession_number string, zip_text string, source_file string")
    responses = spark.createDataFrame([
        (f"https://data.example.test/{names[0]}", t0, body, None, names[0], 1),
        (f"https://data.example.test/{names[1]}", t0, None, "TimeoutError: late", names[1], 2)],
        "source_url string, retrieved_at timestamp, body binary, error string, source_file string, cik bigint")
    found = ingest_live_responses(spark, targets, responses, f"{scratch}/observations", f"{scratch}/reports")
    assert [r.accession_number for r in found.collect()] == ["A"]
    reports = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/reports")
    pending = collection.pending_blocks(targets.select("source_file", "cik"), reports).collect()
    assert [tuple(r) for r in pending] == [(names[1], 2, 1)]
