import datetime as dt
import glob

import pytest

from clockfix.functions.stats import binomial_upper_bound
from clockfix.functions.vocabulary import MISSING_TAG_ERROR
from clockfix.operators import audit
from clockfix.plans.audit_job import audit_release, extend_log, freeze_sample

UTC = dt.timezone.utc
LOG = ("accession_number string, cik bigint, acceptance_datetime timestamp_ntz, source_url string, retrieved_at timestamp, "
       "error string, origin string")


@pytest.mark.parametrize("n,e,bound", [(9230, 0, 0.00032451), (2, 1, 0.974679), (2, 2, 1.0), (0, 0, None)])
def test_bound(n, e, bound):
    got = binomial_upper_bound(n, e)
    assert (got is None and bound is None) or round(got, 8 if bound < 0.01 else 6) == bound


def _release(spark, folder):
    rows = [(1, "A", "CIK0000000001.json", "10-K", dt.datetime(2025, 7, 1, 12, tzinfo=UTC), "sgml"),
            (1, "B", "CIK0000000001.json", "10-K", dt.datetime(2025, 7, 1, 12, tzinfo=UTC), "live_pair")]
    spark.createDataFrame(rows, "cik int, accessionNumber string, source_file string, form string, "
                                "acceptanceDateTime timestamp, timestamp_provenance string"
                          ).coalesce(1).write.parquet(f"{folder}/release")
    return f"{folder}/release"


def test_audit_counts_and_bound(spark, scratch):
    path = _release(spark, scratch)
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    log = spark.createDataFrame([("A", 1, dt.datetime(2025, 7, 1, 8), "u", t0, None, "network"),
                                 ("B", 1, dt.datetime(2025, 7, 1, 9), "u", t0, None, "network")], LOG)
    summary = audit_release(spark, path, log, f"{scratch}/audit", n=2, seed=7).first()
    assert (summary.sampled_rows, summary.verified_rows, summary.errors, summary.unavailable_rows) == (2, 2, 1, 0)
    assert round(summary.error_upper_95_among_verifiable, 6) == 0.974679
    csv_lines = sum(len(open(f).read().splitlines()) for f in glob.glob(f"{scratch}/audit/frozen/sample_csv/*.csv"))
    assert csv_lines == 3


def test_frozen_sample_is_repeatable_and_guarded(spark, scratch):
    path = _release(spark, scratch)
    first = sorted(r.sample_row for r in freeze_sample(spark, path, f"{scratch}/a", n=1, seed=3).collect())
    again = sorted(r.sample_row for r in freeze_sample(spark, path, f"{scratch}/a", n=1, seed=3).collect())
    other = sorted(r.sample_row for r in freeze_sample(spark, path, f"{scratch}/b", n=1, seed=3).collect())
    assert first == again == other
    with pytest.raises(ValueError):
        freeze_sample(spark, path, f"{scratch}/a", n=1, seed=4)
    with pytest.raises(ValueError):
        freeze_sample(spark, path, f"{scratch}/c", n=3, seed=4)


def test_sample_rows_match_positions(spark, scratch):
    rows = [(i, f"A{i}", "f", "4", None, "raw_missing") for i in range(50)]
    spark.createDataFrame(rows, "cik int, accessionNumber string, source_file string, form string, "
                                "acceptanceDateTime timestamp, timestamp_provenance string").repartition(3).write.parquet(
        f"{scratch}/r")
    stored = spark.read.parquet(f"{scratch}/r")
    files = sorted(glob.glob(f"{scratch}/r/*.parquet"))
    import pyarrow.parquet as pq
    ordered = [c for f in files for c in pq.read_table(f).column("cik").to_pylist()]
    sample = freeze_sample(spark, f"{scratch}/r", f"{scratch}/s", n=20, seed=11).collect()
    assert len({r.sample_row for r in sample}) == 20
    assert all(ordered[r.sample_row] == r.cik for r in sample)
    assert stored.count() == 50


def test_hash_threshold_equals_full_ordering(spark):
    from pyspark.sql import functions as F

    from clockfix.functions.sampling import smallest_by_hash

    df = spark.range(5000).withColumnRenamed("id", "row")
    key = F.xxhash64(F.lit(5), F.col("row"))
    expected = [r.row for r in df.orderBy(key, "row").limit(37).collect()]
    got = [r.row for r in smallest_by_hash(df, key, "row", 37, 5000).orderBy(key, "row").collect()]
    assert got == expected
    small = [r.row for r in smallest_by_hash(df, key, "row", 37, 10).collect()]
    assert sorted(small) == sorted(expected)


def test_log_takes_each_header_once(spark, scratch):
    path = f"{scratch}/release"
    rows = [(1, a, "f", "4", dt.datetime(2025, 7, 1, 12, tzinfo=UTC), "sgml" if a < "C" else "live_pair") for a in "ABCDE"]
    spark.createDataFrame(rows, "cik int, accessionNumber string, source_file string, form string, "
                                "acceptanceDateTime timestamp, timestamp_provenance string").write.parquet(path)
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    cache = spark.createDataFrame([("A", 1, dt.datetime(2025, 7, 1, 8), "u", t0, None, "network"),
                                   ("Z", 1, dt.datetime(2025, 7, 1, 8), "u", t0, None, "network")], LOG)
    # Header bodies made up for the test.
    body = b"<ACCEPTANCE-DATETIME>20250701090000"
    fetches = [("A", 0, body, None), ("B", 0, None, "TimeoutError: late"), ("B", 1, body, None), ("B", 2, body, None),
               ("C", 0, b"none", None), ("C", 1, body, None), ("D", 0, None, "TimeoutError: late"), ("Z", 0, body, None)]

    def responses(some):
        return spark.createDataFrame(
            [(a, 1, "u", t0 + dt.timedelta(days=day), 200, 1.0, b, e) for a, day, b, e in some],
            "accession_number string, cik bigint, source_url string, retrieved_at timestamp, http_status int, "
            "elapsed_ms double, body binary, error string")

    expected = [("A", "existing_cache"), ("B", "audit_fetch"), ("B", "audit_retry"), ("C", "audit_fetch"), ("D", "audit_fetch")]
    for _ in range(2):
        log = extend_log(spark, path, cache, responses(fetches), f"{scratch}/audit", n=5, seed=1)
        assert sorted((r.accession_number, r.origin) for r in log.collect()) == expected
    log = extend_log(spark, path, cache, responses([("D", 5, body, None)]), f"{scratch}/audit", n=5, seed=1)
    assert sorted((r.accession_number, r.origin) for r in log.collect()) == expected + [("D", "audit_retry")]
    outcomes = audit.audit_outcomes(freeze_sample(spark, path, f"{scratch}/audit", n=5, seed=1), log)
    assert {tuple(r) for r in audit.audit_by_provenance(outcomes).collect()} == {("sgml", 2, 2, 1), ("live_pair", 3, 1, 1)}
    assert {tuple(r) for r in audit.audit_unavailable(outcomes).collect()} == {(MISSING_TAG_ERROR, 1), (None, 1)}
