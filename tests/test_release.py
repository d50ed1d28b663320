import datetime as dt

import pytest
from pyspark.sql import functions as F

from clockfix.operators import checks, release

UTC = dt.timezone.utc
REL = "cik int, accessionNumber string, source_file string, acceptanceDateTime timestamp, timestamp_provenance string"


def rel_rows(spark, rows):
    return spark.createDataFrame(rows, REL)


def test_fingerprint_properties(spark):
    base = [(1, "A", "f", None, "sgml"), (2, "B", "f", dt.datetime(2025, 1, 1, tzinfo=UTC), "raw_missing")]
    a = release.table_fingerprint(rel_rows(spark, base)).first()
    b = release.table_fingerprint(rel_rows(spark, list(reversed(base))).repartition(3)).first()
    assert tuple(a) == tuple(b) and a.row_count == 2
    doubled = release.table_fingerprint(rel_rows(spark, base + base)).first()
    assert doubled.row_hash != 0 and doubled.row_hash != a.row_hash
    swapped = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    one = spark.createDataFrame([(None, "a")], "x string, y string")
    other = spark.createDataFrame([("a", None)], "x string, y string")
    assert release.table_fingerprint(one).first().row_hash != release.table_fingerprint(other).first().row_hash
    assert release.table_fingerprint(swapped.limit(0)).first().row_hash == 0


def test_population_counts_and_null_provenance(spark):
    rows = [(1, "A", "f", None, "unresolved_raw_as_eastern"), (1, "B", "f", None, "raw_missing"),
            (1, "C", "f", None, "special_form_unresolved_raw_as_eastern")]
    assert tuple(release.release_population(rel_rows(spark, rows)).first()) == (3, 2, 1)
    with pytest.raises(Exception):
        release.release_population(rel_rows(spark, rows + [(1, "D", "f", None, None)])).collect()


def test_validate_candidate(spark):
    cand = rel_rows(spark, [(1, "A", "f", None, "sgml")])
    assert tuple(release.validate_candidate(cand).first()) == (1, True)
    current = cand.withColumn("extra", F.lit(1))
    assert release.validate_candidate(cand, current).first().valid is False
    assert release.validate_candidate(cand.limit(0)).first().valid is False


def test_release_changes_and_header_checks(spark):
    old = rel_rows(spark, [(1, "A", "f", dt.datetime(2025, 7, 1, 16, tzinfo=UTC), "trusted_snapshot_eastern"),
                           (1, "B", "f", dt.datetime(2025, 7, 1, 16, tzinfo=UTC), "sgml")])
    new = rel_rows(spark, [(1, "A", "f", dt.datetime(2025, 7, 1, 16, tzinfo=UTC), "live_pair"),
                           (1, "B", "f", dt.datetime(2025, 7, 1, 16, tzinfo=UTC), "sgml")])
    assert [r.accessionNumber for r in checks.release_changes(new, old).collect()] == ["A"]
    sgml = spark.createDataFrame([("A", dt.datetime(2025, 7, 1, 12), None, dt.datetime(2026, 1, 1, tzinfo=UTC)),
                                  ("B", dt.datetime(2025, 7, 1, 13), None, dt.datetime(2026, 1, 1, tzinfo=UTC))],
                                 "accession_number string, acceptance_datetime timestamp_ntz, error string, retrieved_at timestamp")
    verified = {r.timestamp_provenance: (r.agree, r.disagree) for r in checks.verify_release_against_headers(old, sgml).collect()}
    assert verified == {"trusted_snapshot_eastern": (1, 0), "sgml": (0, 1)}
    prior = old.withColumn("timestamp_interpretation", F.lit("eastern"))
    assert [r.accession_number for r in checks.header_clock_conflicts(sgml, prior).collect()] == ["B"]
