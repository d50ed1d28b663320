"""Snapshot changes, response consistency and ticker filings on built rows."""

import datetime as dt

from clockfix.operators import reviews
from clockfix.operators.pairs import clock_groups, parse_clocks

RAW = "cik int, accessionNumber string, source_file string, form string, acceptanceDateTime string"


def test_snapshot_changes(spark):
    def groups(*rows):
        return clock_groups(parse_clocks(spark.createDataFrame([(1, a, "f", "4", t) for a, t in rows], RAW)))

    one, two = "2025-07-01T12:00:00.000Z", "2025-07-01T16:00:00.000Z"
    old = groups(("same", one), ("same", one), ("changed", one), ("gone", two), (None, one), ("junk", "x"))
    new = groups(("same", one), ("changed", two), ("changed", one), ("new", None), ("junk", None))
    first, second = dt.datetime(2025, 7, 1, 12), dt.datetime(2025, 7, 1, 16)
    assert sorted(map(tuple, reviews.snapshot_changes(old, new).collect())) == [
        ("changed", "clocks_changed", [first], [first, second]), ("gone", "withdrawn", [second], []), ("new", "added", [], [])]


def test_response_consistency(spark):
    labels = [("mixed", 1, "a", "utc"), ("mixed", 1, "a", "utc"), ("mixed", 1, "b", "utc"), ("mixed", 1, "c", "eastern"),
              ("mixed", 1, "d", "utc"), ("mixed", 1, "d", "eastern"), ("pure", 1, "a", "eastern"), ("pure", 1, "b", "eastern"),
              ("single", 1, "a", "utc")]
    rows = reviews.response_consistency(spark.createDataFrame(
        labels, "source_url string, retrieved_at long, accession_number string, interpretation string")).collect()
    assert {r.source_url: tuple(r)[2:] for r in rows} == {
        "mixed": (2, 1, 1, 2 / 9), "pure": (0, 2, 0, 1.0), "single": (1, 0, 0, None)}


def test_ticker_filings(spark):
    release = spark.sql("""select 1L release_row, 7 cik, 'a' accessionNumber, '4' form,
        timestamp'2025-07-01 16:00:00Z' acceptanceDateTime, 'sgml' timestamp_provenance
        union all select 2L, 7, 'b', '4', null, 'raw_missing' union all select 3L, 8, 'c', '4', null, 'sgml'""")
    tickers = spark.createDataFrame([(7, "AA", "NYSE"), (7, "AA", "NYSE"), (7, "", "NYSE"), (7, "BB", None), (8, None, "X")],
                                    "cik int, ticker string, exchange string")
    noon = dt.datetime(2025, 7, 1, 12)
    assert sorted(tuple(r) for r in reviews.ticker_filings(release, tickers).collect()) == [
        (1, 7, "a", "4", "AA", "NYSE", noon, True), (1, 7, "a", "4", "BB", None, noon, True),
        (2, 7, "b", "4", "AA", "NYSE", None, False), (2, 7, "b", "4", "BB", None, None, False)]


def test_names_at_acceptance(spark):
    day = lambda d: dt.date(2020, 1, d)
    at = lambda d, hour=17: dt.datetime(2020, 1, d, hour, tzinfo=dt.timezone.utc)
    release = spark.createDataFrame(
        [(1, 1, "A", at(5)), (2, 1, "B", at(10)), (3, 1, "C", at(21, 4)), (4, 1, "D", at(21, 6)), (5, 2, "E", at(1)), (6, 3, "F", at(1)), (7, 1, "G", None)],
        "release_row long, cik int, accessionNumber string, acceptanceDateTime timestamp")
    companies = spark.createDataFrame([(1, "a", "Now"), (2, "b", "Only"), (2, "c", "Also")], "cik int, source_file string, name string")
    former = spark.createDataFrame([(1, "a", "Old", day(1), day(10)), (1, "a", "Old", day(1), day(10)), (1, "a", "Mid", day(10), day(20)), (1, "a", "Open", day(1), None)],
                                   "cik int, source_file string, name string, from date, to date")
    found = {r.release_row: (r.accepted_on, r.names) for r in reviews.names_at_acceptance(release, companies, former).collect()}
    # Four in the morning of the 21st in UTC is still the 20th in New York.
    assert found == {1: (day(5), ["Old"]), 2: (day(10), ["Mid", "Old"]), 3: (day(20), ["Mid"]), 4: (day(21), ["Now"]), 5: (day(1), ["Also", "Only"]), 7: (None, [])}


def test_scores_and_changes_by_headers(spark):
    noon, one = dt.datetime(2025, 7, 1, 16, tzinfo=dt.timezone.utc), dt.datetime(2025, 7, 1, 17, tzinfo=dt.timezone.utc)
    release = spark.createDataFrame([("A", "live_pair", noon), ("A", "live_pair", noon), ("B", "live_pair", one), ("C", "live_pair", noon), ("D", "raw_missing", None)],
                                    "accessionNumber string, timestamp_provenance string, acceptanceDateTime timestamp")
    clock, error = dt.datetime(2025, 7, 1, 12), "HTTP 503"
    sgml = spark.createDataFrame([("A", clock, None), ("A", clock, None), ("B", clock, None), ("C", clock, None), ("C", dt.datetime(2025, 7, 1, 13), None),
                                  ("D", clock, None), ("E", None, error)], "accession_number string, acceptance_datetime timestamp_ntz, error string")
    scores = reviews.scores_by_provenance(reviews.judged_by_headers(release, sgml)).collect()
    assert sorted(map(tuple, scores)) == [("live_pair", 2, 3, 2, 1), ("raw_missing", 1, 1, 0, 0)]
    old, new = (spark.createDataFrame(rows, "accession_number string, corrected_instant timestamp, provenance string") for rows in (
        [("A", noon, "sgml"), ("B", noon, "live_pair"), ("C", noon, "live_pair")], [("A", noon, "sgml"), ("B", noon, "sgml"), ("E", one, "sgml")]))
    assert sorted(map(tuple, reviews.resolution_changes(old, new, sgml).collect())) == [
        ("B", noon.astimezone().replace(tzinfo=None), "live_pair", noon.astimezone().replace(tzinfo=None), "sgml", True),
        ("C", noon.astimezone().replace(tzinfo=None), "live_pair", None, None, True), ("E", None, None, one.astimezone().replace(tzinfo=None), "sgml", False)]
