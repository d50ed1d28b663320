"""Correction cases on literal rows: one accession per case, times on 2025-07-01 (New York is
UTC-4) unless stated. Expected values are UTC clocks of the released instants. All filings,
releases and observations here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from clockfix.functions.clocks import utc_clock
from clockfix.operators.pairs import with_merged_pairs
from clockfix.operators.seed import seed_release
from clockfix.plans.reconcile import Reconciliation

RAW = "cik int, accessionNumber string, source_file string, form string, acceptanceDateTime string"
PRIOR = ("accessionNumber string, acceptanceDateTime timestamp, timestamp_provenance string, "
         "timestamp_interpretation string")
LIVE = "source_url string, accession_number string, acceptance_datetime_text string, retrieved_at timestamp"
SGML = "accession_number string, acceptance_datetime timestamp_ntz, error string"
UTC = dt.timezone.utc
V1 = dt.datetime(2026, 8, 1, tzinfo=UTC)
V2 = dt.datetime(2026, 9, 1, tzinfo=UTC)
URL = "https://data.example.test/submissions/CIK0000000001.json"


def t(hhmm: str, day: str = "2025-07-01") -> str:
    return f"{day}T{hhmm}:00.000Z"


def z(hhmm: str, day: str = "2025-07-01") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00").replace(tzinfo=UTC)


def clock(hhmm: str, day: str = "2025-07-01") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00")


def raw_row(acc, text, cik=1, form="10-K"):
    return (cik, acc, f"CIK{cik:010d}.json", form, text)


def run(spark, raw, prior=(), live=(), sgml=(), prior_df=None):
    r = Reconciliation(
        spark.createDataFrame(list(raw), RAW),
        prior_df if prior_df is not None else spark.createDataFrame(list(prior), PRIOR),
        spark.createDataFrame(list(live), LIVE),
        spark.createDataFrame(list(sgml), SGML))
    rows = r.release().select("cik", "accessionNumber", utc_clock("acceptanceDateTime").alias("instant"),
                              "timestamp_provenance", "timestamp_interpretation").collect()
    return r, sorted((x.accessionNumber or "", x.cik, x.instant, x.timestamp_provenance, x.timestamp_interpretation)
                     for x in rows)


def test_cross_cik_pair_in_winter(spark):
    _, rows = run(spark, [raw_row("A", t("08:01:07"[:5], "2025-12-01").replace(":00.000", ":07.000"), 1),
                          raw_row("A", "2025-12-01T13:01:07.000Z", 2)])
    instant = dt.datetime(2025, 12, 1, 13, 1, 7)
    assert rows == [("A", 1, instant, "cross_cik_pair", "eastern"), ("A", 2, instant, "cross_cik_pair", "utc")]


def test_cross_cik_pair_over_midnight(spark):
    _, rows = run(spark, [raw_row("A", t("22:00"), 1), raw_row("A", t("02:00", "2025-07-02"), 2)])
    assert {r[2] for r in rows} == {clock("02:00", "2025-07-02")}
    assert {r[3] for r in rows} == {"cross_cik_pair"}


def test_five_hours_in_summer_is_no_pair(spark):
    _, rows = run(spark, [raw_row("A", t("12:00"), 1), raw_row("A", t("17:00"), 2)])
    assert {r[3] for r in rows} == {"unresolved_raw_as_eastern"}
    assert [r[2] for r in rows] == [clock("16:00"), clock("21:00")]


def test_one_filer_or_third_clock_is_no_pair(spark):
    _, rows = run(spark, [raw_row("A", t("12:00")), raw_row("A", t("16:00")),
                          raw_row("B", t("12:00"), 1), raw_row("B", t("16:00"), 2), raw_row("B", "junk", 3)])
    assert {r[3] for r in rows} == {"unresolved_raw_as_eastern"}


def test_prior_fallback_gives_snapshot_pair(spark):
    _, rows = run(spark, [raw_row("A", t("16:00"))], prior=[("A", z("16:00"), "unresolved_raw_as_eastern", "unresolved")])
    assert rows == [("A", 1, clock("16:00"), "snapshot_pair", "utc")]


def test_conflicting_priors_fall_back(spark):
    r, rows = run(spark, [raw_row("A", t("12:00"))], prior=[("A", z("16:00"), "sgml", None), ("A", z("17:00"), "live_pair", None)])
    assert rows == [("A", 1, clock("16:00"), "unresolved_raw_as_eastern", "unresolved")]
    assert [tuple(x) for x in r.carry_rejections().collect()] == [("A", "conflicting_prior_instants")]


def test_clock_matching_neither_zone_is_rejected(spark):
    r, rows = run(spark, [raw_row("A", t("12:07"))], prior=[("A", z("16:00"), "trusted_snapshot_eastern", "eastern")])
    assert rows[0][3] == "unresolved_raw_as_eastern"
    reasons = {x.reason for x in r.carry_rejections().collect()}
    assert "current_clock_matches_neither_timezone" in reasons


def test_prior_against_snapshot_pair(spark):
    r, _ = run(spark, [raw_row("A", t("12:00"))], prior=[("A", z("20:00"), "trusted_snapshot_eastern", "eastern")])
    assert {x.reason for x in r.carry_rejections().collect()} == {
        "current_clock_matches_neither_timezone", "prior_conflicts_with_snapshot_pair"}


def test_prior_against_duplicate_pair(spark):
    r, _ = run(spark, [raw_row("A", t("12:00"), 1), raw_row("A", t("16:00"), 2)],
               prior=[("A", z("12:00"), "sgml", None)])
    assert {x.reason for x in r.carry_rejections().collect()} == {
        "current_clock_matches_neither_timezone", "prior_conflicts_with_duplicate_pair"}


def test_live_pair(spark):
    _, rows = run(spark, [raw_row("A", t("12:00"))], live=[(URL, "A", t("16:00"), V1)])
    assert rows == [("A", 1, clock("16:00"), "live_pair", "eastern")]


def case_11(extra_raw=(), extra_live=(), b_version=V1):
    raw = [raw_row("A", t("12:00")), raw_row("B", t("18:00"))] + list(extra_raw)
    live = [(URL, "A", t("16:00"), V1), (URL, "B", t("18:00"), b_version)] + list(extra_live)
    return raw, live


def test_rule_reads_other_clocks_of_the_version(spark):
    raw, live = case_11()
    _, rows = run(spark, raw, live=live)
    assert rows[1] == ("B", 1, clock("18:00"), "live_file_inferred", "utc")


def test_mixed_version_gives_no_rule(spark):
    raw, live = case_11([raw_row("C", t("17:00"))], [(URL, "C", t("13:00"), V1)])
    _, rows = run(spark, raw, live=live)
    assert rows[1] == ("B", 1, clock("22:00"), "unresolved_raw_as_eastern", "unresolved")
    assert rows[2] == ("C", 1, clock("17:00"), "live_pair", "utc")


def test_rule_does_not_cross_versions(spark):
    raw, live = case_11(b_version=V2)
    _, rows = run(spark, raw, live=live)
    assert rows[1][3] == "unresolved_raw_as_eastern"


def test_header_anchor_rules_in_second_pass(spark):
    raw = [raw_row("A", t("16:00")), raw_row("B", t("18:00"))]
    live = [(URL, "A", t("16:00"), V1), (URL, "B", t("18:00"), V1)]
    r, rows = run(spark, raw, live=live, sgml=[("A", clock("12:00"), None)])
    assert rows == [("A", 1, clock("16:00"), "sgml", "utc"), ("B", 1, clock("18:00"), "live_file_inferred", "utc")]
    assert r.first_rules.count() == 0 and r.second_rules.count() == 1


def test_header_rejects_inferred_instant(spark):
    raw, live = case_11()
    r, rows = run(spark, raw, live=live, sgml=[("B", clock("18:00"), None)])
    assert rows[1] == ("B", 1, clock("22:00"), "sgml", "eastern")
    assert [x.accession_number for x in r.second_rejections().collect()] == ["B"]


def test_top_tier_tie_stays_unresolved(spark):
    r, rows = run(spark, [raw_row("A", t("12:00"))], live=[(URL, "A", t("16:00"), V1)],
                  sgml=[("A", clock("12:00"), None), ("A", clock("13:00"), None)])
    assert rows[0][3] == "unresolved_raw_as_eastern"
    assert [tuple(x) for x in r.evidence_disagreements().collect()] == [("A", 2)]


def test_header_with_odd_raw_clock_is_anomalous(spark):
    _, rows = run(spark, [raw_row("A", t("12:07"))], sgml=[("A", clock("12:00"), None)])
    assert rows == [("A", 1, clock("16:00"), "sgml", "anomalous")]


def test_missing_and_unparsable_text(spark):
    _, rows = run(spark, [raw_row("A", ""), raw_row("B", "junk"), raw_row("C", None)])
    assert rows == [("A", 1, None, "raw_missing", "unresolved"), ("B", 1, None, "unresolved_raw_as_eastern", "unresolved"),
                    ("C", 1, None, "raw_missing", "unresolved")]


def test_seed_and_inheritance(spark):
    old = spark.createDataFrame([raw_row("A", t("12:00")), raw_row("M", t("00:00"))], RAW)
    seeded = seed_release(old)
    labels = {x.accessionNumber: (x.c, x.timestamp_provenance) for x in
              seeded.select("accessionNumber", utc_clock("acceptanceDateTime").alias("c"), "timestamp_provenance").collect()}
    assert labels == {"A": (clock("16:00"), "trusted_snapshot_eastern"), "M": (clock("04:00"), "historical_midnight_unverified")}
    _, rows = run(spark, [raw_row("A", t("16:00")), raw_row("M", t("04:00"))], prior_df=seeded)
    assert rows[0] == ("A", 1, clock("16:00"), "trusted_snapshot_eastern", "utc")
    assert rows[1][3] == "unresolved_raw_as_eastern"


def test_cross_cik_rows_from_the_reference_case(spark):
    _, rows = run(spark, [raw_row("X", t("12:00"), 2), raw_row("X", t("16:00"), 3)])
    assert [(r[1], r[2], r[3]) for r in rows] == [(2, clock("16:00"), "cross_cik_pair"), (3, clock("16:00"), "cross_cik_pair")]


def test_header_resolves_new_row(spark):
    _, rows = run(spark, [raw_row("H", t("16:00", "2025-07-02"))], sgml=[("H", clock("12:00", "2025-07-02"), None)])
    assert rows == [("H", 1, clock("16:00", "2025-07-02"), "sgml", "utc")]


def test_row_count_and_repeats_are_kept(spark):
    raw = [raw_row("A", t("12:00"), 1), raw_row("A", t("12:00"), 1), raw_row("A", t("16:00"), 2), raw_row(None, t("12:00"))]
    r, rows = run(spark, raw)
    assert len(rows) == 4
    assert r.release().where(F.col("timestamp_provenance") == "cross_cik_pair").count() == 3


def test_seed_refuses_text_less_input_and_existing_output(spark, scratch):
    import pytest

    from clockfix.operators.seed import write_seed_release

    raw = spark.createDataFrame([raw_row("A", t("12:00"))], RAW)
    write_seed_release(raw, f"{scratch}/seed")
    with pytest.raises(Exception):
        write_seed_release(raw, f"{scratch}/seed")
    with pytest.raises(TypeError):
        seed_release(raw.withColumn("acceptanceDateTime", F.current_timestamp()))


def test_tiers_and_supported_set_are_parameters(spark):
    raw = spark.createDataFrame([raw_row("A", t("12:00"))], RAW)
    live = spark.createDataFrame([(URL, "A", t("16:00"), V1)], LIVE)
    sgml = spark.createDataFrame([("A", clock("12:00"), None), ("A", clock("13:00"), None)], SGML)
    prior = spark.createDataFrame([], PRIOR)
    headers_below_pairs = Reconciliation(raw, prior, live, sgml, tiers=(20, 30, 10))
    got = headers_below_pairs.release().select(utc_clock("acceptanceDateTime"), "timestamp_provenance").first()
    assert tuple(got) == (clock("16:00"), "live_pair")
    seeded = seed_release(spark.createDataFrame([raw_row("S", t("12:00"))], RAW))
    strict = Reconciliation(spark.createDataFrame([raw_row("S", t("16:00"))], RAW), seeded,
                            supported=("sgml", "live_pair"))
    assert strict.release().first().timestamp_provenance == "unresolved_raw_as_eastern"


def test_differing_pair_proposals_conflict(spark):
    rows = [("same", z("16:00"), z("16:00")), ("differ", z("16:00"), z("17:00")), ("one", z("16:00"), None), ("none", None, None)]
    proposals = spark.createDataFrame(rows, "accession string, snapshot_instant timestamp, cross_instant timestamp")
    found = {r.accession: (r.pair_conflict, r.pair_instant is not None, r.pair_evidence)
             for r in with_merged_pairs(proposals).collect()}
    assert found == {"same": (False, True, "both"), "differ": (True, False, None), "one": (False, True, "snapshot_only"),
                     "none": (False, False, None)}
