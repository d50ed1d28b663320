"""Auditing a release against filing headers on a frozen random sample of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant
from clockfix.functions.sampling import smallest_by_hash
from clockfix.functions.stats import binomial_upper_bound
from clockfix.functions.vocabulary import MISSING_TAG_ERROR
from clockfix.operators.collection import latest_attempts, parse_headers

SAMPLE_COLUMNS = ["sample_row", "cik", "accessionNumber", "source_file", "form", "predicted",
                  "timestamp_provenance"]
LOG_COLUMNS = ["accession_number", "cik", "acceptance_datetime", "source_url", "retrieved_at", "error", "origin"]


def draw_sample(release: DataFrame, n: int, seed: int, population: int) -> DataFrame:
    """``n`` distinct rows of a stored release with ``sample_row``, each row's 0-based position in it
    (files in path order, rows in file order).

    The rows are those with the smallest seeded 64-bit hash of their file name and place in the file,
    so the same files, size and seed give the same sample. The hash is taken as the files are read:
    only rows of the sample ever leave their task, and one count per file gives the positions.
    """
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    located = release.select(at.alias("_at"), F.xxhash64(F.lit(int(seed)), "_metadata.file_name", "_metadata.row_index").alias("_hash"),
                             *SAMPLE_COLUMNS[1:5], F.col("acceptanceDateTime").alias("predicted"), "timestamp_provenance")
    chosen = smallest_by_hash(located, F.col("_hash"), "_at", n, population)
    rows = release.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    first = rows.select("_file", F.coalesce(before, F.lit(0)).alias("_first"))
    return chosen.join(first, F.col("_at.file") == F.col("_file")).select(
        (F.col("_first") + F.col("_at.row")).cast("bigint").alias("sample_row"), *SAMPLE_COLUMNS[1:])


def sampled_log(sample: DataFrame, log: DataFrame) -> DataFrame:
    """Log rows of sampled accessions."""
    accs = sample.where(F.col("accessionNumber").isNotNull()).select(
        F.col("accessionNumber").alias("accession_number")).distinct()
    return log.join(accs, "accession_number", "left_semi")


def audit_targets(sample: DataFrame) -> DataFrame:
    return sample.where(F.col("accessionNumber").isNotNull()).groupBy(
        F.col("accessionNumber").alias("accession_number")).agg(F.min("cik").cast("bigint").alias("cik"))


def reuse_cached_headers(sample: DataFrame, cache: DataFrame, audit_log: DataFrame | None = None) -> DataFrame:
    """One reusable cached header row per sampled accession, relabelled 'existing_cache'.

    Reusable rows are valid or record a missing tag. Accessions already settled in the audit's
    own log (latest row valid or a missing tag) are skipped.
    """
    usable = sampled_log(sample, cache).where(
        (F.col("acceptance_datetime").isNotNull() & F.col("error").isNull())
        | F.col("error").contains("ACCEPTANCE-DATETIME tag not found"))
    cols = [c for c in usable.columns if c != "accession_number"]
    one = usable.groupBy("accession_number").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), "retrieved_at").alias("r"))
    rows = one.select("accession_number", *[F.col(f"r.{c}").alias(c) for c in cols]).withColumn(
        "origin", F.lit("existing_cache"))
    if audit_log is not None:
        latest = latest_attempts(audit_log)
        settled = latest.where((F.col("acceptance_datetime").isNotNull() & F.col("error").isNull())
                               | F.col("error").startswith(MISSING_TAG_ERROR)).select("accession_number")
        rows = rows.join(settled, "accession_number", "left_anti")
    return rows


def new_attempts(sample: DataFrame, log: DataFrame, responses: DataFrame) -> DataFrame:
    """Fetched headers that the audit's log still lacks, for sampled accessions without a reused row.

    An accession's first response counts as 'audit_fetch'. Only if that failed, other than by a
    missing tag, does the next one count, as 'audit_retry'. Later responses are left out.
    """
    reused = log.where(F.col("origin") == "existing_cache").select("accession_number")
    fetched = parse_headers(sampled_log(sample, responses.distinct())).select(*LOG_COLUMNS)
    logged = log.where(F.col("origin") != "existing_cache")
    fresh = fetched.join(reused, "accession_number", "left_anti").join(
        logged.select("accession_number", "retrieved_at"), ["accession_number", "retrieved_at"], "left_anti")
    attempts = logged.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
    in_order = Window.partitionBy("accession_number").orderBy("fresh", "retrieved_at")
    failed = F.col("error").isNotNull() & ~F.col("error").startswith(MISSING_TAG_ERROR)
    ranked = attempts.withColumn("nth", F.row_number().over(in_order)).withColumn("retry", F.lag(failed).over(in_order))
    return ranked.where("fresh and (nth = 1 or (nth = 2 and retry))").withColumn(
        "origin", F.when(F.col("nth") == 1, "audit_fetch").otherwise("audit_retry")).select(*LOG_COLUMNS)


def audit_outcomes(sample: DataFrame, log: DataFrame) -> DataFrame:
    """Each sampled row against the latest header attempt of its accession."""
    latest = latest_attempts(sampled_log(sample, log)).select(
        F.col("accession_number").alias("accessionNumber"), F.col("acceptance_datetime").alias("_hc"),
        "error", F.lit(True).alias("_seen"))
    joined = sample.join(latest, "accessionNumber", "left")
    verifiable = F.coalesce(F.col("_seen") & F.col("_hc").isNotNull() & F.col("error").isNull(), F.lit(False))
    sgml_instant = ny_instant("_hc")
    is_error = F.when(verifiable, F.coalesce(F.col("predicted") != sgml_instant, F.lit(True)))
    return joined.select("sample_row", "accessionNumber", "predicted", "timestamp_provenance",
                         sgml_instant.alias("sgml_instant"), "error", verifiable.alias("verifiable"),
                         is_error.alias("is_error"))


def audit_summary(outcomes: DataFrame) -> DataFrame:
    """Counts and the one-sided 95% upper bound on the error rate among verifiable rows.

    The counts are one aggregate row; the bound is solved on that row in the driver.
    """
    r = outcomes.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count_if(F.col("verifiable")).alias("verified_rows"),
        F.count_if(F.col("is_error")).alias("errors")).first()
    sampled, verified, errors = int(r["sampled_rows"]), int(r["verified_rows"]), int(r["errors"])
    return outcomes.sparkSession.createDataFrame(
        [(sampled, verified, errors, sampled - verified, binomial_upper_bound(verified, errors))],
        "sampled_rows bigint, verified_rows bigint, errors bigint, unavailable_rows bigint, "
        "error_upper_95_among_verifiable double")


def audit_by_provenance(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("timestamp_provenance").agg(
        F.count(F.lit(1)).alias("rows_n"), F.count_if(F.col("verifiable")).alias("verifiable_rows"),
        F.count_if(F.col("is_error")).alias("errors"))


def audit_unavailable(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~F.col("verifiable")).groupBy("error").agg(F.count(F.lit(1)).alias("rows_n"))
