"""Shape of the correction plan: no Python in the row path, no nested-loop or cartesian joins."""

import os

from clockfix.plans import jobs, reconcile


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_release_plan_stays_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    r = jobs.reconciliation(spark, folder)
    for df in (r.release(), r.coverage_summary(), r.infer_two_pass()):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan


def test_scan_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.cross_cik_pairs(spark, folder))
    assert "primaryDocDescription" not in plan


def test_saved_stages_stay_in_place(spark, data_dir):
    r = jobs.reconciliation(spark, os.path.join(data_dir, "sf0.001"))
    r.persist_stages()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = [line for line in _plan(r.release()).splitlines() if "Exchange" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(moved) == 1  # the raw rows


def test_buckets_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "ROWS_PER_BUCKET", 100, raising=False)
    raw = spark.range(1001).selectExpr("'2025-07-01T12:00:00.000Z' as acceptanceDateTime", "1 as cik",
                                       "string(id) as accessionNumber", "'f' as source_file", "'4' as form")
    prior = raw.selectExpr("accessionNumber", "timestamp'2025-07-01 16:00:00Z' as acceptanceDateTime",
                           "'sgml' as timestamp_provenance", "string(null) as timestamp_reference_id")
    stage = reconcile.Reconciliation(raw, prior).first_pass
    assert len(stage.inputFiles()) == 11 and stage.count() == 1001
