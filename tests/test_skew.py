"""Hot keys: one accession and the NULL accession each hold a large share of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from clockfix.plans import jobs
from clockfix.plans.check_sql import STATEMENTS
from tests.oracle import diff, duck

UTC = dt.timezone.utc


def test_hot_accession_and_null_accession(spark, scratch):
    n = 30000
    base = spark.range(n).select(
        (F.col("id") % 3 + 1).cast("int").alias("cik"),
        F.when(F.col("id") < n // 3, F.lit("HOT"))
         .when(F.col("id") < 2 * n // 3, F.lit(None).cast("string"))
         .otherwise(F.format_string("A%05d", F.col("id"))).alias("accessionNumber"),
        F.format_string("CIK%010d.json", F.col("id") % 3 + 1).alias("source_file"),
        F.lit("424B2").alias("form"),
        F.when(F.col("id") % 2 == 0, F.lit("2025-07-01T12:00:00.000Z"))
         .otherwise(F.lit("2025-07-01T16:00:00.000Z")).alias("acceptanceDateTime"))
    base.write.parquet(f"{scratch}/filings.parquet")
    base.write.parquet(f"{scratch}/old_filings.parquet")
    prior = base.select("cik", "accessionNumber", "source_file", "form",
                        F.lit(dt.datetime(2025, 7, 1, 16, tzinfo=UTC)).alias("acceptanceDateTime"),
                        F.lit("trusted_snapshot_eastern").alias("timestamp_provenance"),
                        F.col("accessionNumber").alias("timestamp_reference_id"),
                        F.lit("eastern").alias("timestamp_interpretation"))
    prior.write.parquet(f"{scratch}/prior_release.parquet")
    spark.createDataFrame([("u", "HOT", "2025-07-01T16:00:00.000Z", dt.datetime(2026, 8, 1, tzinfo=UTC))],
                          "source_url string, accession_number string, acceptance_datetime_text string, retrieved_at timestamp"
                          ).write.parquet(f"{scratch}/live_obs.parquet")
    spark.createDataFrame([("A29999", dt.datetime(2025, 7, 1, 12), None)],
                          "accession_number string, acceptance_datetime timestamp_ntz, error string"
                          ).write.parquet(f"{scratch}/sgml_obs.parquet")
    con = duck(scratch)
    for name in ("materialize", "coverage_summary", "carry_rejections", "resolve_evidence"):
        assert diff(getattr(jobs, name)(spark, scratch), con, STATEMENTS[name]) is None, name
    hot = jobs.materialize(spark, scratch).where("accessionNumber = 'HOT'").select("timestamp_provenance").distinct()
    # The carried instant and the live pair agree at the same tier; the alphabetically first
    # provenance names the result.
    assert [r[0] for r in hot.collect()] == ["live_pair"]
