"""Scores of the pair method against a known release, on built rows."""

import datetime as dt

import pytest

from clockfix.operators import scoring
from clockfix.operators.pairs import parse_clocks

NOON = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
FOUR = dt.datetime(2025, 7, 1, 16, tzinfo=dt.timezone.utc)  # noon in New York


@pytest.fixture()
def tables(spark):
    clock = "2025-07-01T12:00:00.000Z"
    rows = parse_clocks(spark.createDataFrame(
        [(1, "right", "f", "4", clock), (1, "wrong", "f", "4", clock), (1, "eastern", "f", "8-K", clock),
         (1, "utc", "f", "8-K", clock), (1, None, "f", "4", clock)],
        "cik int, accessionNumber string, source_file string, form string, acceptanceDateTime string"))
    pairs = spark.createDataFrame([("right", FOUR, "snapshot_pair"), ("wrong", NOON, "snapshot_pair"), ("utc", None, None)],
                                  "accession string, pair_instant timestamp, pair_evidence string")
    known = spark.createDataFrame(
        [("f", "right", FOUR, "sgml"), ("f", "wrong", FOUR, "sgml"), ("f", "eastern", FOUR, "raw"), ("f", "utc", NOON, "live_pair")],
        "source_file string, accessionNumber string, acceptanceDateTime timestamp, timestamp_provenance string")
    return rows, pairs, known


def test_reports(tables):
    rows, pairs, known = tables
    scoring.check_keys(rows, known)
    compared = scoring.comparison_rows(rows, pairs, known).cache()

    def values(df):
        return sorted(tuple(r) for r in df.collect())

    assert compared.count() == 4
    assert values(scoring.coverage_by_evidence(compared)) == [("snapshot_pair", 2, 2, 1, 1), ("unresolved", 2, 2, 0, 0)]
    assert values(scoring.unresolved_zone_matches(compared)) == [("live_pair", 1, 0, 1), ("raw", 1, 1, 0)]
    assert values(scoring.top_disagreements(compared)) == [("sgml", "4", 1)]
    assert values(scoring.fallback_agreement(compared)) == [(4, 2)]


def test_refusals(tables):
    rows, _, known = tables
    with pytest.raises(ValueError, match="repeats 4"):
        scoring.check_keys(rows, known.unionAll(known))
    with pytest.raises(ValueError, match="1 current rows have no row"):
        scoring.check_keys(rows, known.where("accessionNumber <> 'utc'"))
