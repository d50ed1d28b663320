"""Reference SQL (DuckDB dialect) stating what the correction jobs return.

Each statement runs over views named after the input tables (filings, old_filings,
prior_release, live_obs, sgml_obs) and is written independently of the Spark plans: it follows
the definitions literally with sorted distinct lists, window functions and set operations. The
test-suite compares every job with its statement.
"""

from __future__ import annotations

CLOCK_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z?"
SUPPORTED = ("('sgml', 'submission_override', 'snapshot_pair', 'cross_cik_pair', "
             "'duplicate_accession_override', 'live_pair', 'live_file_inferred', 'trusted_snapshot_eastern')")
FALLBACK = "('unresolved_raw_as_eastern', 'special_form_unresolved_raw_as_eastern')"


def clock(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({text}), '{CLOCK_PATTERN}') "
            f"THEN TRY_CAST(trim({text}) AS TIMESTAMP) END)")


def ny(c: str) -> str:
    return f"({c} AT TIME ZONE 'America/New_York')"


def utc(c: str) -> str:
    return f"({c} AT TIME ZONE 'UTC')"


def distinct_clocks(c: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL))), []::TIMESTAMP[])"


def exact_pair(cl: str, inv: str) -> str:
    return f"({inv} = 0 AND len({cl}) = 2 AND {ny(cl + '[1]')} = {utc(cl + '[2]')})"


RANK = ("CASE timestamp_provenance WHEN 'sgml' THEN 0 WHEN 'submission_override' THEN 1 "
        "WHEN 'snapshot_pair' THEN 2 WHEN 'cross_cik_pair' THEN 3 WHEN 'duplicate_accession_override' THEN 4 "
        "WHEN 'live_pair' THEN 5 WHEN 'trusted_snapshot_eastern' THEN 7 ELSE 6 END")

CTES: dict[str, str] = {
    "cur_rows": f"SELECT cik, accessionNumber, source_file, form, acceptanceDateTime AS txt, "
                f"{clock('acceptanceDateTime')} AS c FROM filings",
    "old_rows": f"SELECT cik, accessionNumber, {clock('acceptanceDateTime')} AS c FROM old_filings",
    "cur_acc": "SELECT DISTINCT accessionNumber AS a FROM filings WHERE accessionNumber IS NOT NULL",
    "cur_groups": f"SELECT accessionNumber AS a, count(DISTINCT cik) AS ciks, "
                  f"count(*) FILTER (WHERE c IS NULL) AS inv, {distinct_clocks('c')} AS cl, count(*) AS n "
                  f"FROM cur_rows WHERE accessionNumber IS NOT NULL GROUP BY 1",
    "old_groups": f"SELECT accessionNumber AS a, count(*) FILTER (WHERE c IS NULL) AS inv, "
                  f"{distinct_clocks('c')} AS cl FROM old_rows WHERE accessionNumber IS NOT NULL GROUP BY 1",
    "cross_p": f"SELECT a, cl[1] AS e, cl[2] AS u, {ny('cl[1]')} AS inst FROM cur_groups "
               f"WHERE ciks > 1 AND {exact_pair('cl', 'inv')}",
    "snap_u": "SELECT g.a, list_sort(list_distinct(list_concat(g.cl, o.cl))) AS cl, g.inv + o.inv AS inv "
              "FROM cur_groups g JOIN old_groups o ON g.a = o.a",
    "snap_p": f"SELECT a, cl[1] AS e, cl[2] AS u, {ny('cl[1]')} AS inst FROM snap_u WHERE {exact_pair('cl', 'inv')}",
    "conflicts": "SELECT x.a FROM cross_p x JOIN snap_p s ON x.a = s.a WHERE x.inst <> s.inst",
    "merged": "SELECT coalesce(s.a, x.a) AS a, coalesce(s.inst, x.inst) AS inst, "
              "CASE WHEN s.a IS NOT NULL AND x.a IS NOT NULL THEN 'both' WHEN s.a IS NOT NULL THEN 'snapshot_only' "
              "ELSE 'duplicates_only' END AS ev FROM snap_p s FULL JOIN cross_p x ON s.a = x.a "
              "WHERE coalesce(s.a, x.a) NOT IN (SELECT a FROM conflicts)",
    "prior_cur": f"SELECT *, coalesce(timestamp_provenance IN {SUPPORTED}, false) AS sup FROM prior_release "
                 f"WHERE accessionNumber IN (SELECT a FROM cur_acc)",
    "consensus": f"SELECT accessionNumber AS a, min(acceptanceDateTime) AS inst, "
                 f"count(DISTINCT acceptanceDateTime) AS cnt, count(*) FILTER (WHERE acceptanceDateTime IS NULL) AS inv, "
                 f"list_sort(list_distinct(list(timestamp_provenance))) AS provs, "
                 f"coalesce(list_sort(list_distinct(list(timestamp_reference_id) FILTER (WHERE timestamp_reference_id IS NOT NULL))), []::VARCHAR[]) AS refs, "
                 f"(list(timestamp_provenance ORDER BY {RANK}, timestamp_provenance))[1] AS best "
                 f"FROM prior_cur WHERE sup GROUP BY 1",
    "unanimous": "SELECT * FROM consensus WHERE cnt = 1 AND inv = 0",
    "checks": f"SELECT r.*, u.inst AS p, coalesce({utc('r.c')} = u.inst, false) AS um, "
              f"coalesce({ny('r.c')} = u.inst, false) AS em FROM cur_rows r JOIN unanimous u ON r.accessionNumber = u.a",
    "rejections": "SELECT a, 'conflicting_prior_instants' AS reason FROM consensus WHERE NOT (cnt = 1 AND inv = 0) "
                  "UNION SELECT accessionNumber, 'current_clock_matches_neither_timezone' FROM checks WHERE NOT um AND NOT em "
                  "UNION SELECT a, 'conflicting_current_pair_proposals' FROM conflicts "
                  "UNION SELECT u.a, 'prior_conflicts_with_snapshot_pair' FROM unanimous u JOIN snap_p s ON u.a = s.a WHERE s.inst <> u.inst "
                  "UNION SELECT u.a, 'prior_conflicts_with_duplicate_pair' FROM unanimous u JOIN cross_p x ON u.a = x.a WHERE x.inst <> u.inst",
    "inherited": "SELECT a, inst, best AS prov, provs FROM unanimous WHERE a NOT IN (SELECT a FROM rejections)",
    "carry": "SELECT coalesce(i.a, m.a) AS a, coalesce(i.inst, m.inst) AS inst, "
             "CASE WHEN i.a IS NOT NULL AND m.a IS NOT NULL THEN 'prior_and_pair' WHEN i.a IS NOT NULL THEN 'prior_only' "
             "WHEN m.ev = 'snapshot_only' THEN 'snapshot_pair' WHEN m.ev = 'duplicates_only' THEN 'cross_cik_pair' "
             "ELSE 'snapshot_and_cross_cik_pair' END AS ev, "
             "CASE WHEN i.a IS NOT NULL THEN i.prov WHEN m.ev IN ('snapshot_only', 'both') THEN 'snapshot_pair' "
             "ELSE 'cross_cik_pair' END AS prov "
             "FROM inherited i FULL JOIN merged m ON i.a = m.a WHERE coalesce(i.a, m.a) NOT IN (SELECT a FROM rejections)",
    "prior_ref": "SELECT accessionNumber AS a, CASE WHEN count(*) FILTER (WHERE acceptanceDateTime IS NULL) = 0 "
                 "AND min(acceptanceDateTime) = max(acceptanceDateTime) THEN min(acceptanceDateTime) END AS ref_inst, "
                 "array_to_string(list_sort(list_distinct(list(timestamp_provenance))), ', ') AS ref_provs "
                 "FROM prior_cur GROUP BY 1",
    "live_rows": f"SELECT source_url, accession_number, retrieved_at, {clock('acceptance_datetime_text')} AS lc FROM live_obs",
    "live_pool": "SELECT accessionNumber AS a, c FROM cur_rows WHERE accessionNumber IS NOT NULL "
                 "UNION ALL SELECT accession_number, lc FROM live_rows WHERE accession_number IN (SELECT a FROM cur_acc)",
    "live_p": f"SELECT a, {utc('cl[2]')} AS inst FROM (SELECT a, {distinct_clocks('c')} AS cl, "
              f"count(*) FILTER (WHERE c IS NULL) AS inv FROM live_pool "
              f"WHERE a IN (SELECT accession_number FROM live_rows WHERE accession_number IS NOT NULL) GROUP BY a) "
              f"WHERE {exact_pair('cl', 'inv')}",
    "anchors": "SELECT a, min(inst) AS inst FROM (SELECT a, inst FROM carry UNION ALL SELECT a, inst FROM live_p) "
               "GROUP BY a HAVING count(DISTINCT inst) = 1",
    "sgml_valid": f"SELECT accession_number AS a, acceptance_datetime AS hc, {ny('acceptance_datetime')} AS inst "
                  f"FROM sgml_obs WHERE acceptance_datetime IS NOT NULL AND error IS NULL",
    "validation": "SELECT DISTINCT a, inst FROM (SELECT a, inst FROM carry UNION ALL SELECT a, inst FROM live_p "
                  "UNION ALL SELECT a, inst FROM sgml_valid UNION ALL SELECT accessionNumber, acceptanceDateTime "
                  "FROM prior_cur WHERE sup AND acceptanceDateTime IS NOT NULL)",
    "labels1": f"SELECT l.source_url, l.accession_number, l.retrieved_at, CASE WHEN {utc('l.lc')} = an.inst THEN 'utc' "
               f"WHEN {ny('l.lc')} = an.inst THEN 'eastern' ELSE 'contradiction' END AS lab "
               f"FROM live_rows l JOIN anchors an ON l.accession_number = an.a",
    "rules1": "SELECT source_url, retrieved_at AS observation_version, min(lab) AS interpretation, "
              "count(DISTINCT accession_number) AS evidence_count, min(retrieved_at) AS first_observed, "
              "max(retrieved_at) AS last_observed FROM labels1 GROUP BY 1, 2 "
              "HAVING count(DISTINCT lab) = 1 AND min(lab) <> 'contradiction'",
    "hanchors": "SELECT l.source_url, l.accession_number, l.retrieved_at, l.lc, s.inst FROM live_rows l "
                "JOIN sgml_valid s ON l.accession_number = s.a WHERE NOT EXISTS (SELECT 1 FROM rules1 r "
                "WHERE r.source_url = l.source_url AND r.observation_version = l.retrieved_at)",
    "labels2": f"SELECT * FROM labels1 UNION ALL SELECT source_url, accession_number, retrieved_at, "
               f"CASE WHEN {utc('lc')} = inst THEN 'utc' WHEN {ny('lc')} = inst THEN 'eastern' ELSE 'contradiction' END "
               f"FROM hanchors",
    "rules2": "SELECT source_url, retrieved_at AS observation_version, min(lab) AS interpretation, "
              "count(DISTINCT accession_number) AS evidence_count, min(retrieved_at) AS first_observed, "
              "max(retrieved_at) AS last_observed FROM labels2 GROUP BY 1, 2 "
              "HAVING count(DISTINCT lab) = 1 AND min(lab) <> 'contradiction'",
}


def _candidates(rules: str) -> str:
    return (f"SELECT l.source_url, l.accession_number, CASE WHEN r.interpretation = 'utc' THEN {utc('l.lc')} "
            f"ELSE {ny('l.lc')} END AS inst FROM live_rows l JOIN {rules} r "
            f"ON l.source_url = r.source_url AND l.retrieved_at = r.observation_version")


def _rejections(cand: str) -> str:
    return (f"SELECT accession_number FROM {cand} WHERE accession_number IS NOT NULL GROUP BY 1 "
            f"HAVING count(DISTINCT inst) > 1 OR count(*) FILTER (WHERE inst IS NULL) > 0 "
            f"UNION SELECT c.accession_number FROM {cand} c JOIN validation v ON c.accession_number = v.a "
            f"WHERE c.inst IS DISTINCT FROM v.inst")


def _inferred(cand: str, rej: str) -> str:
    return (f"SELECT accession_number, min(inst) AS instant, min(source_url) AS source_url FROM {cand} c "
            f"WHERE accession_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {rej} r "
            f"WHERE r.accession_number = c.accession_number) GROUP BY 1")


CTES.update({
    "cand1": _candidates("rules1"),
    "rej1": _rejections("cand1"),
    "inf1": _inferred("cand1", "rej1"),
    "cand2": _candidates("rules2"),
    "rej2": _rejections("cand2"),
    "inf2": _inferred("cand2", "rej2"),
    "ranked": "SELECT a AS accession_number, inst AS corrected_instant, prov AS provenance, "
              "CASE WHEN prov = 'sgml' THEN 40 ELSE 30 END AS priority FROM carry "
              "UNION ALL SELECT a, inst, 'live_pair', 30 FROM live_p "
              "UNION ALL SELECT accession_number, instant, 'live_file_inferred', 10 FROM inf2 "
              "UNION ALL SELECT a, inst, 'sgml', 40 FROM sgml_valid",
    "resolved": "SELECT accession_number, min(corrected_instant) AS corrected_instant, min(provenance) AS provenance "
                "FROM (SELECT *, max(priority) OVER (PARTITION BY accession_number) AS top FROM ranked) "
                "WHERE priority = top GROUP BY 1 HAVING count(DISTINCT corrected_instant) = 1 "
                "AND count(*) FILTER (WHERE corrected_instant IS NULL) = 0",
    "released": f"SELECT f.*, r.accession_number IS NOT NULL AS res, r.corrected_instant AS ri, r.provenance AS rp, "
                f"{clock('f.acceptanceDateTime')} AS c FROM filings f LEFT JOIN resolved r ON f.accessionNumber = r.accession_number",
})

_ORDER = list(CTES)


def _needed(names: list[str]) -> list[str]:
    import re

    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        for other in _ORDER:
            if other != n and re.search(rf"\b{other}\b", CTES[n]):
                visit(other)
        seen.add(n)

    for n in names:
        visit(n)
    return [n for n in _ORDER if n in seen]


def compose(select: str, *uses: str) -> str:
    names = _needed(list(uses))
    body = ",\n".join(f"{n} AS ({CTES[n]})" for n in names)
    return f"WITH {body}\n{select}" if names else select


CLOCK_C = clock("acceptanceDateTime")

STATEMENTS: dict[str, str] = {
    "parse_clocks": f"SELECT cik, accessionNumber, source_file, form, {CLOCK_C} AS raw_clock FROM filings",
    "clock_groups": compose("SELECT a AS accessionNumber, cl AS clocks, inv AS invalid, ciks, n AS rows_n FROM cur_groups",
                            "cur_groups"),
    "interpret_clocks": compose(
        f"SELECT r.accessionNumber, r.cik, r.c AS raw_clock, {utc('r.c')} AS utc_instant, {ny('r.c')} AS ny_instant, "
        f"k.inst AS known_instant, CASE WHEN {utc('r.c')} = k.inst THEN 'utc' WHEN {ny('r.c')} = k.inst THEN 'eastern' "
        f"ELSE 'anomalous' END AS label FROM cur_rows r JOIN (SELECT accessionNumber AS a, min(acceptanceDateTime) AS inst "
        f"FROM prior_release WHERE accessionNumber IS NOT NULL GROUP BY 1 HAVING count(DISTINCT acceptanceDateTime) = 1 "
        f"AND count(*) FILTER (WHERE acceptanceDateTime IS NULL) = 0) k ON r.accessionNumber = k.a", "cur_rows"),
    "cross_cik_pairs": compose("SELECT a AS accessionNumber, e AS eastern_clock, u AS utc_clock, inst AS corrected_instant "
                               "FROM cross_p", "cross_p"),
    "snapshot_pairs": compose("SELECT a AS accessionNumber, e AS eastern_clock, u AS utc_clock, inst AS corrected_instant "
                              "FROM snap_p", "snap_p"),
    "pair_conflicts": compose("SELECT a AS accessionNumber FROM conflicts", "conflicts"),
    "merge_pairs": compose("SELECT a AS accessionNumber, inst AS corrected_instant, ev AS evidence FROM merged", "merged"),
    "seed_prior_release": f"SELECT cik, accessionNumber, source_file, form, {ny(CLOCK_C)} AS acceptanceDateTime, "
                          f"CASE WHEN {CLOCK_C} IS NULL THEN 'raw_missing' WHEN CAST({CLOCK_C} AS TIME) = TIME '00:00:00' "
                          f"THEN 'historical_midnight_unverified' ELSE 'trusted_snapshot_eastern' END AS timestamp_provenance, "
                          f"accessionNumber AS timestamp_reference_id FROM filings",
    "prior_source_clocks": compose(
        f"SELECT accessionNumber, {distinct_clocks('r')} AS clocks, count(*) FILTER (WHERE r IS NULL) AS invalid FROM "
        f"(SELECT accessionNumber, CASE WHEN timestamp_interpretation = 'utc' THEN acceptanceDateTime AT TIME ZONE 'UTC' "
        f"ELSE acceptanceDateTime AT TIME ZONE 'America/New_York' END AS r FROM prior_cur WHERE "
        f"(sup AND timestamp_interpretation IN ('utc', 'eastern')) OR (timestamp_provenance IN {FALLBACK} "
        f"AND timestamp_interpretation = 'unresolved')) GROUP BY 1", "prior_cur"),
    "prior_evidence": compose("SELECT accessionNumber, acceptanceDateTime AS corrected_instant, timestamp_provenance AS provenance, "
                              "timestamp_reference_id AS reference_id, sup AS supported FROM prior_cur", "prior_cur"),
    "prior_consensus": compose("SELECT a AS accessionNumber, inst AS corrected_instant, cnt AS instant_count, inv AS invalid, "
                               "provs AS inherited_provenances, refs AS inherited_reference_ids, best AS provenance FROM consensus",
                               "consensus"),
    "prior_clock_checks": compose("SELECT cik, accessionNumber, source_file, form, c AS raw_clock, p AS prior_instant, "
                                  "um AS utc_matches, em AS eastern_matches FROM checks", "checks"),
    "carry_rejections": compose("SELECT a AS accessionNumber, reason FROM rejections", "rejections"),
    "inherited_instants": compose("SELECT a AS accessionNumber, inst AS corrected_instant, prov AS provenance, "
                                  "provs AS inherited_provenances FROM inherited", "inherited"),
    "carry_forward": compose("SELECT a AS accessionNumber, inst AS corrected_instant, ev AS evidence, prov AS provenance "
                             "FROM carry", "carry"),
    "prior_reference": compose("SELECT a AS accessionNumber, ref_inst AS reference_instant, ref_provs AS reference_provenances "
                               "FROM prior_ref", "prior_ref"),
    "release_comparison": compose(
        f"SELECT r.cik, r.accessionNumber, r.source_file, r.form, r.c AS raw_clock, k.inst AS corrected_instant, "
        f"k.ev AS evidence, p.ref_inst AS reference_instant, p.ref_provs AS reference_provenances, "
        f"p.a IS NOT NULL AS reference_found, coalesce(k.inst, {ny('r.c')}) AS prospective_instant "
        f"FROM cur_rows r LEFT JOIN carry k ON r.accessionNumber = k.a LEFT JOIN prior_ref p ON r.accessionNumber = p.a",
        "cur_rows", "carry", "prior_ref"),
    "rejected_prior_evidence": compose(
        "SELECT a AS accessionNumber, inst AS corrected_instant, cnt AS instant_count, inv AS invalid, best AS provenance "
        "FROM consensus WHERE a IN (SELECT a FROM rejections)", "consensus", "rejections"),
    "live_pairs": compose("SELECT a AS accession_number, inst AS instant FROM live_p", "live_p"),
    "anchors": compose("SELECT a AS accession, inst AS instant FROM anchors", "anchors"),
    "validation_instants": compose("SELECT a AS accession, inst AS instant FROM validation", "validation"),
    "response_evidence": compose("SELECT source_url, accession_number, retrieved_at, lab AS interpretation FROM labels1",
                                 "labels1"),
    "response_rules": compose("SELECT * FROM rules1", "rules1"),
    "header_anchors": compose("SELECT source_url, accession_number, retrieved_at, inst AS instant FROM hanchors", "hanchors"),
    "apply_rules": compose("SELECT source_url, accession_number, inst AS instant FROM cand1", "cand1"),
    "inference_rejections": compose(
        "SELECT DISTINCT accession_number FROM rej1 WHERE accession_number IS NOT NULL UNION ALL "
        "SELECT NULL FROM cand1 WHERE accession_number IS NULL "
        "HAVING COUNT(DISTINCT inst) > 1 OR COUNT(*) > COUNT(inst)", "cand1", "rej1"),
    "inferred_instants": compose("SELECT * FROM inf1", "inf1"),
    "infer_two_pass": compose("SELECT * FROM inf2", "inf2"),
    "rank_evidence": compose("SELECT * FROM ranked", "ranked"),
    "evidence_disagreements": compose(
        "SELECT accession_number, count(DISTINCT corrected_instant) AS instant_count FROM ranked GROUP BY 1 "
        "HAVING count(DISTINCT corrected_instant) > 1", "ranked"),
    "resolve_evidence": compose("SELECT * FROM resolved", "resolved"),
    "materialize": compose(
        f"SELECT cik, accessionNumber, source_file, form, CASE WHEN res THEN ri ELSE {ny('c')} END AS acceptanceDateTime, "
        f"CASE WHEN res THEN rp WHEN acceptanceDateTime IS NULL OR acceptanceDateTime = '' THEN 'raw_missing' "
        f"ELSE 'unresolved_raw_as_eastern' END AS timestamp_provenance, "
        f"CASE WHEN res THEN accessionNumber END AS timestamp_reference_id, "
        f"CASE WHEN NOT res THEN 'unresolved' WHEN {utc('c')} = ri THEN 'utc' WHEN {ny('c')} = ri THEN 'eastern' "
        f"ELSE 'anomalous' END AS timestamp_interpretation FROM released", "released"),
    "unresolved_gate": compose(
        "SELECT count(*) AS unresolved_rows FROM filings f WHERE acceptanceDateTime IS NOT NULL AND acceptanceDateTime <> '' "
        "AND (accessionNumber IS NULL OR NOT EXISTS (SELECT 1 FROM resolved r WHERE r.accession_number = f.accessionNumber))",
        "resolved"),
    "coverage_summary": compose(
        "SELECT 'before_inference' AS stage, count(*) AS rows_n, count(k.a) AS supported_rows, count(*) - count(k.a) AS unresolved_rows "
        "FROM filings f LEFT JOIN carry k ON f.accessionNumber = k.a "
        "UNION ALL SELECT 'final', count(*), count(r.corrected_instant), count(*) - count(r.corrected_instant) "
        "FROM filings f LEFT JOIN resolved r ON f.accessionNumber = r.accession_number", "carry", "resolved"),
    "diagnostic_counts": compose(
        f"SELECT 'evidence' AS kind, ev AS label, count(*) AS n FROM carry GROUP BY ev "
        f"UNION ALL SELECT 'rejection', reason, count(*) FROM rejections GROUP BY reason "
        f"UNION ALL SELECT 'prior_provenance', timestamp_provenance || CASE WHEN sup THEN ':supported' ELSE ':unsupported' END, "
        f"count(*) FROM prior_cur GROUP BY 2 "
        f"UNION ALL SELECT 'seed_provenance', CASE WHEN {CLOCK_C} IS NULL THEN 'raw_missing' "
        f"WHEN CAST({CLOCK_C} AS TIME) = TIME '00:00:00' THEN 'historical_midnight_unverified' "
        f"ELSE 'trusted_snapshot_eastern' END, count(*) FROM filings GROUP BY 2", "carry", "rejections", "prior_cur"),
    "read_live_observations": "SELECT source_url, accession_number, acceptance_datetime_text, retrieved_at FROM live_obs",
    "read_header_observations": "SELECT accession_number, acceptance_datetime, error FROM sgml_obs",
}


def ny_wall(i: str) -> str:
    return f"({i} AT TIME ZONE 'America/New_York')"


HEADER_BASE = "https://www.sec.gov/Archives/edgar/data"

CTES.update({
    "blocks": f"SELECT f.source_file, min(f.cik)::BIGINT AS cik, count(*) AS rows_n FROM filings f "
              f"WHERE f.source_file IN (SELECT source_file FROM prior_release WHERE timestamp_provenance IN {FALLBACK} "
              f"AND source_file IS NOT NULL AND {ny_wall('acceptanceDateTime')} >= TIMESTAMP '2024-01-01 00:00:00') "
              f"GROUP BY 1",
    "compared": "SELECT r.cik, r.accessionNumber, r.source_file, r.form, r.c AS raw_clock, m.ev AS evidence, "
                "m.inst AS corrected_instant, k.acceptanceDateTime AS reference_instant, "
                "k.timestamp_provenance AS reference_provenance, k.timestamp_interpretation AS reference_interpretation "
                "FROM cur_rows r LEFT JOIN merged m ON r.accessionNumber = m.a LEFT JOIN later_release k "
                "ON r.source_file = k.source_file AND r.accessionNumber = k.accessionNumber WHERE r.accessionNumber IS NOT NULL",
})
_ORDER[:] = list(CTES)

STATEMENTS.update({
    "scan_archive": "SELECT member, body AS json, (starts_with(member, 'CIK') AND ends_with(member, '.json') "
                    "AND NOT contains(member, '-submissions-')) AS is_primary FROM archive_members",
    "unresolved_blocks": compose("SELECT * FROM blocks", "blocks"),
    "block_targets": compose("SELECT f.cik::BIGINT AS cik, f.accessionNumber AS accession_number, "
                             "f.acceptanceDateTime AS zip_text, f.source_file FROM filings f JOIN blocks b "
                             "ON f.source_file = b.source_file AND f.cik = b.cik", "blocks"),
    "header_queue": f"SELECT cik, accession_number, '{HEADER_BASE}/' || cik || '/' || replace(accession_number, '-', '') "
                    f"|| '/' || accession_number || '.hdr.sgml' AS source_url FROM (SELECT accessionNumber AS accession_number, "
                    f"min(TRY_CAST(cik AS BIGINT)) AS cik FROM filings WHERE accessionNumber IS NOT NULL GROUP BY 1)",
    "suspicious_clock_screen": f"SELECT cik, accessionNumber, form, timestamp_provenance, t AS ny_clock, outside_hours, "
                               f"midnight FROM (SELECT *, {ny_wall('acceptanceDateTime')} AS t, "
                               f"(hour(t) < 6 OR hour(t) >= 22) AND coalesce(form <> 'EFFECT', true) AS outside_hours, "
                               f"CAST(t AS TIME) = TIME '00:00:00' AS midnight FROM prior_release "
                               f"WHERE acceptanceDateTime IS NOT NULL) WHERE outside_hours OR midnight",
    "release_population": "SELECT count(*) AS rows_n, count(*) - count(*) FILTER (WHERE starts_with(timestamp_provenance, "
                          "'unresolved')) AS supported_rows, count(*) FILTER (WHERE starts_with(timestamp_provenance, "
                          "'unresolved')) AS unresolved_rows FROM prior_release",
    "validate_candidate": "SELECT count(*) AS rows_n, count(*) > 0 AS valid FROM prior_release",
    "merge_header_evidence": "SELECT DISTINCT accession_number, acceptance_datetime, error, source_url, retrieved_at FROM sgml_obs",
    "merge_live_evidence": "SELECT DISTINCT source_url, accession_number, acceptance_datetime_text, retrieved_at FROM live_obs",
    "release_provenance_profile": "SELECT timestamp_provenance, timestamp_interpretation, year(filingDate)::INTEGER AS filing_year, "
                                  "count(*) AS rows_n, count(DISTINCT accessionNumber) AS accessions, "
                                  "count(*) FILTER (WHERE acceptanceDateTime IS NULL) AS null_instants "
                                  "FROM prior_release GROUP BY ALL",
    "header_clock_conflicts": f"SELECT h.a AS accession_number, h.hcs AS header_clocks, "
                              f"coalesce(p.ps, []::TIMESTAMPTZ[]) AS prior_instants FROM "
                              f"(SELECT accession_number AS a, list_sort(list_distinct(list(acceptance_datetime))) AS hcs "
                              f"FROM sgml_obs WHERE acceptance_datetime IS NOT NULL AND error IS NULL GROUP BY 1) h "
                              f"LEFT JOIN (SELECT accessionNumber AS a, list_sort(list_distinct(list(acceptanceDateTime))) AS ps "
                              f"FROM prior_release WHERE timestamp_provenance IN {SUPPORTED} AND acceptanceDateTime IS NOT NULL "
                              f"GROUP BY 1) p ON h.a = p.a WHERE len(h.hcs) > 1 OR EXISTS (SELECT 1 FROM prior_release r "
                              f"WHERE r.accessionNumber = h.a AND r.timestamp_provenance IN {SUPPORTED} "
                              f"AND r.acceptanceDateTime IS NOT NULL AND r.acceptanceDateTime <> {ny('h.hcs[1]')})",
    "pair_step_counts": compose("SELECT 'snapshot' AS method, count(*) AS accessions, coalesce(sum(g.n), 0)::BIGINT AS rows_n "
                                "FROM snap_p s JOIN cur_groups g ON s.a = g.a UNION ALL SELECT 'duplicates', count(*), "
                                "coalesce(sum(g.n), 0)::BIGINT FROM cross_p x JOIN cur_groups g ON x.a = g.a",
                                "snap_p", "cross_p", "cur_groups"),
    "release_changes": compose(
        f"SELECT o.cik, o.accessionNumber, o.source_file, o.i AS old_instant, n.i AS new_instant, o.p AS old_provenance, "
        f"n.p AS new_provenance FROM (SELECT DISTINCT cik, accessionNumber, source_file, acceptanceDateTime AS i, "
        f"timestamp_provenance AS p FROM prior_release WHERE accessionNumber IS NOT NULL) o JOIN "
        f"(SELECT DISTINCT cik, accessionNumber, source_file, CASE WHEN res THEN ri ELSE {ny('c')} END AS i, "
        f"CASE WHEN res THEN rp WHEN acceptanceDateTime IS NULL OR acceptanceDateTime = '' THEN 'raw_missing' "
        f"ELSE 'unresolved_raw_as_eastern' END AS p FROM released WHERE accessionNumber IS NOT NULL) n "
        f"ON o.cik = n.cik AND o.accessionNumber = n.accessionNumber AND o.source_file = n.source_file "
        f"WHERE o.i IS DISTINCT FROM n.i OR o.p IS DISTINCT FROM n.p", "released"),
    "anchor_probe_queue": compose(
        "SELECT DISTINCT source_url, retrieved_at, accession_number FROM (SELECT source_url, retrieved_at, "
        "unnest([min(accession_number), max(accession_number)]) AS accession_number FROM live_obs l "
        "WHERE NOT EXISTS (SELECT 1 FROM rules2 r WHERE r.source_url = l.source_url AND r.observation_version = l.retrieved_at) "
        "AND NOT EXISTS (SELECT 1 FROM filings f WHERE f.accessionNumber = l.accession_number "
        "AND f.form IN ('CORRESP', 'UPLOAD', 'DRSLTR')) GROUP BY 1, 2) WHERE accession_number IS NOT NULL", "rules2"),
})

STATEMENTS["score_pair_method"] = compose("SELECT * FROM compared", "compared")
STATEMENTS["coverage_by_evidence"] = compose(
    "SELECT coalesce(evidence, 'unresolved') AS evidence, count(DISTINCT accessionNumber) AS accessions, count(*) AS rows_n, "
    "count(*) FILTER (WHERE corrected_instant = reference_instant) AS agreements, count(*) FILTER (WHERE corrected_instant "
    "IS NOT NULL AND corrected_instant IS DISTINCT FROM reference_instant) AS disagreements FROM compared GROUP BY 1", "compared")
STATEMENTS["fallback_agreement"] = compose(
    f"SELECT count(*) AS rows_n, count(*) FILTER (WHERE coalesce(corrected_instant, {ny('raw_clock')}) = reference_instant) "
    f"AS agreements FROM compared", "compared")
STATEMENTS["top_disagreements"] = compose(
    "SELECT reference_provenance, form, count(*) AS rows_n FROM compared WHERE corrected_instant IS NOT NULL "
    "AND corrected_instant IS DISTINCT FROM reference_instant GROUP BY 1, 2 "
    "ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 20", "compared")
STATEMENTS["unresolved_zone_matches"] = compose(
    f"SELECT reference_provenance, count(*) AS rows_n, count(*) FILTER (WHERE {ny('raw_clock')} = reference_instant) "
    f"AS eastern_matches, count(*) FILTER (WHERE {utc('raw_clock')} = reference_instant) AS utc_matches "
    f"FROM compared WHERE corrected_instant IS NULL GROUP BY 1", "compared")

STATEMENTS["release_evidence_coverage"] = (
    "SELECT r.timestamp_provenance, year(r.filingDate)::INTEGER AS filing_year, count(*) AS rows_n, "
    "count(*) FILTER (WHERE h.a IS NOT NULL) AS with_header, count(*) FILTER (WHERE l.a IS NOT NULL) AS with_live, "
    "count(*) FILTER (WHERE h.a IS NOT NULL OR l.a IS NOT NULL) AS with_any FROM prior_release r "
    "LEFT JOIN (SELECT DISTINCT accession_number AS a FROM sgml_obs WHERE acceptance_datetime IS NOT NULL "
    "AND error IS NULL) h ON r.accessionNumber = h.a "
    "LEFT JOIN (SELECT DISTINCT accession_number AS a FROM live_obs WHERE accession_number IS NOT NULL) l "
    "ON r.accessionNumber = l.a GROUP BY ALL"
)

MISSING_TAG = "ValueError: ACCEPTANCE-DATETIME tag not found"
PRIMARY = "(starts_with(member, 'CIK') AND ends_with(member, '.json') AND NOT contains(member, '-submissions-'))"

STATEMENTS.update({
    "latest_attempts": "SELECT accession_number, cik, acceptance_datetime, retrieved_at, error, origin FROM "
                       "(SELECT DISTINCT accession_number, cik, acceptance_datetime, retrieved_at, error, origin FROM sgml_obs) "
                       "QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY retrieved_at DESC) = 1",
    "pending_blocks": compose(
        "SELECT b.source_file, b.cik, coalesce(s.attempts, 0) AS attempts FROM blocks b LEFT JOIN "
        "(SELECT block_name, count(*) AS attempts, (list(error ORDER BY retrieved_at DESC))[1] AS latest_error "
        "FROM block_reports GROUP BY 1) s ON b.source_file = s.block_name "
        "WHERE s.block_name IS NULL OR (s.latest_error IS NOT NULL AND s.attempts < 2)", "blocks"),
    "plan_header_collection": f"SELECT t.cik, t.a AS accession_number, '{HEADER_BASE}/' || t.cik || '/' || "
                              f"replace(t.a, '-', '') || '/' || t.a || '.hdr.sgml' AS source_url FROM "
                              f"(SELECT accessionNumber AS a, min(cik)::BIGINT AS cik FROM prior_release "
                              f"WHERE timestamp_provenance IN {FALLBACK} AND accessionNumber IS NOT NULL GROUP BY 1) t "
                              f"LEFT JOIN (SELECT accession_number, count(*) AS attempts, "
                              f"(list(error ORDER BY retrieved_at DESC))[1] AS latest_error FROM sgml_obs GROUP BY 1) s "
                              f"ON t.a = s.accession_number WHERE s.accession_number IS NULL OR (s.latest_error IS NOT NULL "
                              f"AND s.latest_error <> '' AND NOT starts_with(s.latest_error, '{MISSING_TAG}') AND s.attempts < 2)",
    "verify_release_against_headers": f"SELECT r.timestamp_provenance, count(*) AS rows_n, count(*) FILTER (WHERE "
                                      f"r.acceptanceDateTime = {ny('h.hc')}) AS agree, count(*) - count(*) FILTER (WHERE "
                                      f"r.acceptanceDateTime = {ny('h.hc')}) AS disagree FROM prior_release r JOIN "
                                      f"(SELECT accession_number, arg_max(acceptance_datetime, retrieved_at) AS hc FROM sgml_obs "
                                      f"WHERE acceptance_datetime IS NOT NULL AND error IS NULL GROUP BY 1) h "
                                      f"ON r.accessionNumber = h.accession_number GROUP BY 1",
    "compact_observations": "SELECT accession_number, cik, acceptance_datetime, source_url, retrieved_at, error, origin "
                            "FROM sgml_obs",
    "extract_tickers": f"SELECT TRY_CAST(json_extract_string(body, '$.cik') AS INTEGER) AS cik, member AS source_file, "
                       f"json_extract_string(body, '$.tickers[' || i || ']') AS ticker, "
                       f"json_extract_string(body, '$.exchanges[' || i || ']') AS exchange FROM archive_members, "
                       f"range(greatest(coalesce(json_array_length(body, '$.tickers'), 0), "
                       f"coalesce(json_array_length(body, '$.exchanges'), 0))::BIGINT) AS p(i) WHERE {PRIMARY}",
    "extract_former_names": f"SELECT TRY_CAST(json_extract_string(body, '$.cik') AS INTEGER) AS cik, member AS source_file, "
                            f"json_extract_string(body, '$.formerNames[' || i || '].name') AS name, "
                            f"CASE WHEN regexp_full_match(substr(json_extract_string(body, '$.formerNames[' || i || '].from'), 1, 10), "
                            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(substr(json_extract_string(body, '$.formerNames[' || i || "
                            f"'].from'), 1, 10) AS DATE) END AS \"from\", "
                            f"CASE WHEN regexp_full_match(substr(json_extract_string(body, '$.formerNames[' || i || '].to'), 1, 10), "
                            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(substr(json_extract_string(body, '$.formerNames[' || i || "
                            f"'].to'), 1, 10) AS DATE) END AS \"to\" FROM archive_members, "
                            f"range(coalesce(json_array_length(body, '$.formerNames'), 0)::BIGINT) AS p(i) WHERE {PRIMARY}",
})


def _json_date(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({head}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({head} AS DATE) END)"


def _json_flag(expr: str) -> str:
    v = f"lower(trim({expr}))"
    return f"(CASE WHEN {v} IN ('1', 'true') THEN true WHEN {v} IN ('0', 'false') THEN false END)"


def _text(path: str) -> str:
    """A member's JSON value at ``path`` (an SQL expression yielding the path) as text."""
    return f"json_extract_string(body, {path})"


def _at(prefix: str, key: str) -> str:
    """Path of element i of an array inside the member, e.g. $.filings.recent.form[i]."""
    return f"'{prefix}[' || i || ']{key}'"


def _key(name: str) -> str:
    """A top-level key of the member as text."""
    return _text(f"'$.{name}'")


_CIK = f"TRY_CAST(trim({_key('cik')}) AS INTEGER)"
_LONGEST_RECENT = ("list_max(list_transform(map_values(CAST(json_extract(body, '$.filings.recent') "
                   "AS MAP(VARCHAR, JSON))), lambda v: coalesce(json_array_length(v), 0)))")


def _recent(key: str) -> str:
    return _text(_at(f"$.filings.recent.{key}", ""))


def _address(k: str, field: str) -> str:
    return _text(f"'$.addresses.' || {k} || '.{field}'")


STATEMENTS.update({
    "explode_filings": f"SELECT {_CIK} AS cik, member AS source_file, "
                       f"{_recent('accessionNumber')} AS accessionNumber, {_json_date(_recent('filingDate'))} AS filingDate, "
                       f"{_recent('acceptanceDateTime')} AS acceptanceDateTime, {_recent('form')} AS form, "
                       f"TRY_CAST(trim({_recent('size')}) AS BIGINT) AS size, {_json_flag(_recent('isXBRL'))} AS isXBRL "
                       f"FROM archive_members, range(coalesce({_LONGEST_RECENT}, 0)::BIGINT) AS p(i) WHERE {PRIMARY}",
    "extract_companies": f"SELECT {_CIK} AS cik, member AS source_file, {_key('name')} AS name, "
                         f"TRY_CAST(trim({_key('sic')}) AS INTEGER) AS sic, "
                         f"{_json_flag(_key('insiderTransactionForOwnerExists'))} AS insiderTransactionForOwnerExists, "
                         f"{_json_flag(_key('insiderTransactionForIssuerExists'))} AS insiderTransactionForIssuerExists "
                         f"FROM archive_members WHERE {PRIMARY}",
    "extract_addresses": f"SELECT {_CIK} AS cik, member AS source_file, k AS address_type, {_address('k', 'city')} AS city, "
                         f"{_address('k', 'stateOrCountry')} AS stateOrCountry, "
                         f"{_json_flag(_address('k', 'isForeignLocation'))} AS isForeignLocation FROM archive_members, "
                         f"unnest(coalesce(json_keys(json_extract(body, '$.addresses')), []::VARCHAR[])) AS u(k) "
                         f"WHERE {PRIMARY}",
    "extract_file_refs": f"SELECT {_CIK} AS cik, member AS source_file, {_text(_at('$.filings.files', '.name'))} AS name, "
                         f"TRY_CAST(trim({_text(_at('$.filings.files', '.filingCount'))}) AS BIGINT) AS filingCount, "
                         f"{_json_date(_text(_at('$.filings.files', '.filingFrom')))} AS filingFrom, "
                         f"{_json_date(_text(_at('$.filings.files', '.filingTo')))} AS filingTo, "
                         f"{_text(_at('$.filings.files', '.name'))} IN (SELECT member FROM archive_members) AS available "
                         f"FROM archive_members, range(coalesce(json_array_length(body, '$.filings.files'), 0)::BIGINT) "
                         f"AS p(i) WHERE {PRIMARY}",
})

STATEMENTS["block_collection_yield"] = """
WITH rounds AS (SELECT source_file, retrieved_at FROM live_obs
                UNION SELECT block_name, retrieved_at FROM block_reports WHERE matched = 0),
held AS (SELECT DISTINCT source_file, accessionNumber AS a FROM filings WHERE accessionNumber IS NOT NULL),
sizes AS (SELECT source_file, count(*) AS n FROM held GROUP BY source_file),
unresolved AS (SELECT DISTINCT accessionNumber AS a FROM prior_release WHERE timestamp_provenance IN
               ('unresolved_raw_as_eastern', 'special_form_unresolved_raw_as_eastern')),
resolved AS (SELECT DISTINCT accessionNumber AS a FROM later_release WHERE timestamp_reference_id IS NOT NULL),
hits AS (SELECT DISTINCT l.source_file, l.retrieved_at, h.a, u.a AS u, r.a AS r FROM live_obs l
         JOIN held h ON h.source_file = l.source_file AND h.a = l.accession_number
         LEFT JOIN unresolved u ON u.a = h.a LEFT JOIN resolved r ON r.a = u.a)
SELECT rounds.source_file, rounds.retrieved_at, coalesce(any_value(sizes.n), 0)::BIGINT AS targets,
       count(hits.a) AS matched, count(hits.u) AS unresolved_before, count(hits.r) AS resolved_after
FROM rounds LEFT JOIN sizes ON sizes.source_file = rounds.source_file
LEFT JOIN hits ON hits.source_file = rounds.source_file AND hits.retrieved_at IS NOT DISTINCT FROM rounds.retrieved_at
GROUP BY rounds.source_file, rounds.retrieved_at"""
