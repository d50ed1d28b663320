"""Planning evidence collection and turning fetched responses into observations.

No network calls happen here. The planning jobs produce work queues (blocks of live JSON to
fetch, filing headers to fetch) that honour earlier attempts; the ingest jobs turn tables of
already-fetched responses into observation rows and fetch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_clock
from clockfix.functions.sampling import smallest_by_hash
from clockfix.functions.vocabulary import (
    FALLBACK_PROVENANCES,
    HEADER_ARCHIVE,
    MISSING_TAG_ERROR,
    NON_ANCHOR_FORMS,
)

# Blanks that may sit between the header tag and its digits (those Python's str patterns
# treat as white space within Latin-1).
_HEADER_BLANKS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}]*"
HEADER_CLOCK_PATTERN = "<ACCEPTANCE-DATETIME>" + _HEADER_BLANKS + r"(\d{14})"


# ----------------------------------------------------------------------- live JSON blocks
def unresolved_blocks(release: DataFrame, raw: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Blocks (source files) holding a fallback row whose New York time is on or after
    ``since``, with the smallest raw filer and the raw row count of each block.

    The fallback files are few compared with the raw rows; the semi join lets adaptive
    execution broadcast them once measured, and the block aggregation combines map-side, so a
    hot filer's block never lands whole on one task.
    """
    cutoff = F.lit(f"{since} 00:00:00").cast("timestamp_ntz")
    files = release.where(F.col("timestamp_provenance").isin(*FALLBACK_PROVENANCES)
                          & F.col("source_file").isNotNull()
                          & (ny_clock("acceptanceDateTime") >= cutoff)).select("source_file")
    return raw.join(files, "source_file", "left_semi").groupBy("source_file").agg(
        F.min("cik").cast("bigint").alias("cik"), F.count(F.lit(1)).alias("rows_n"))


def sample_blocks(blocks: DataFrame, n: int | None = None, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of ``min(n, blocks)`` blocks; all blocks without ``n``.

    Blocks are ranked by a seeded hash of their name and the first ``n`` kept.
    """
    if n is None:
        return blocks
    if n <= 0:
        raise ValueError("the sample size must be positive")
    key = F.xxhash64(F.lit(int(seed)), F.col("source_file"))
    return smallest_by_hash(blocks, key, "source_file", n, blocks.count())


def block_targets(raw: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every raw row of each block under the block's filer, resolved rows included."""
    b = blocks.select("source_file", F.col("cik").alias("block_cik"))
    joined = raw.join(b, "source_file").where(F.col("cik").cast("bigint") == F.col("block_cik"))
    return joined.select(F.col("cik").cast("bigint").alias("cik"),
                         F.col("accessionNumber").alias("accession_number"),
                         F.col("acceptanceDateTime").alias("zip_text"), "source_file")


def report_state(reports: DataFrame) -> DataFrame:
    """Per block: attempts and the error of its latest report."""
    return reports.groupBy(F.col("block_name").alias("source_file")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("error", "retrieved_at").alias("latest_error"))


def pending_blocks(blocks: DataFrame, reports: DataFrame, max_attempts: int = 2) -> DataFrame:
    """Blocks never tried, or whose latest attempt failed with attempts left."""
    joined = blocks.join(report_state(reports), "source_file", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    pending = (F.col("attempts").isNull()
               | (F.col("latest_error").isNotNull() & (F.col("attempts") < max_attempts)))
    return joined.where(pending).select("source_file", "cik", attempts.alias("attempts"))


# ------------------------------------------------------------------------- filing headers
def header_url(cik, accession, base: str = HEADER_ARCHIVE):
    """BASE/cik/accession-without-dashes/accession.hdr.sgml"""
    return F.concat(F.lit(base.rstrip("/") + "/"), cik.cast("string"), F.lit("/"),
                    F.regexp_replace(accession, "-", ""), F.lit("/"), accession, F.lit(".hdr.sgml"))


def header_queue(rows: DataFrame, base: str = HEADER_ARCHIVE) -> DataFrame:
    """One entry per non-NULL accession: its smallest filer and header address.

    Accepts ``accessionNumber`` or ``accession_number``; filer values that are not integers
    are ignored.
    """
    acc = "accessionNumber" if "accessionNumber" in rows.columns else "accession_number"
    per = rows.where(F.col(acc).isNotNull()).groupBy(F.col(acc).alias("accession_number")).agg(
        F.min(F.col("cik").cast("string").try_cast("bigint")).alias("cik"))
    return per.select("cik", "accession_number",
                      header_url(F.col("cik"), F.col("accession_number"), base).alias("source_url"))


def retryable(error) -> "F.Column":
    """Every non-empty error except a missing tag may be retried."""
    return error.isNotNull() & (error != "") & ~error.startswith(MISSING_TAG_ERROR)


def latest_attempts(log: DataFrame) -> DataFrame:
    """The newest attempt per accession (identical repeats collapse)."""
    cols = ["accession_number", "cik", "acceptance_datetime", "retrieved_at", "error", "origin"]
    latest = log.groupBy("accession_number").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), "retrieved_at").alias("r"))
    return latest.select("accession_number", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def pending_headers(targets: DataFrame, log: DataFrame, max_attempts: int = 2,
                    audit: bool = False) -> DataFrame:
    """Targets never tried, or whose latest error is retryable with attempts left.

    In audit mode only attempts whose origin starts with 'audit_' count toward the limit.
    """
    counted = F.col("origin").startswith("audit_") if audit else F.lit(True)
    state = log.groupBy("accession_number").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(counted).alias("attempts"),
        F.max_by("error", "retrieved_at").alias("latest_error"))
    joined = targets.join(state, "accession_number", "left")
    pending = F.col("log_rows").isNull() | (retryable(F.col("latest_error")) & (F.col("attempts") < max_attempts))
    return joined.where(pending).drop("log_rows", "attempts", "latest_error")


def unresolved_header_targets(release: DataFrame) -> DataFrame:
    """One header target per accession of a fallback release row, under its smallest filer."""
    rows = release.where(F.col("timestamp_provenance").isin(*FALLBACK_PROVENANCES)
                         & F.col("accessionNumber").isNotNull())
    return rows.groupBy(F.col("accessionNumber").alias("accession_number")).agg(
        F.min("cik").cast("bigint").alias("cik"))


def plan_header_collection(release: DataFrame, log: DataFrame, max_attempts: int = 2,
                           base: str = HEADER_ARCHIVE) -> DataFrame:
    pending = pending_headers(unresolved_header_targets(release), log, max_attempts)
    return pending.select("cik", "accession_number",
                          header_url(F.col("cik"), F.col("accession_number"), base).alias("source_url"))


def parse_headers(responses: DataFrame, origin: str = "network") -> DataFrame:
    """Header observations from fetched bodies; failures and missing tags stay as error rows.

    The body is Latin-1; the clock is the first 14 digits after the first acceptance tag that
    is followed by optional blanks and 14 digits, read as a zone-less YYYYMMDDHHMMSS clock.
    """
    text = F.decode(F.col("body"), "ISO-8859-1")
    digits = F.regexp_extract(text, HEADER_CLOCK_PATTERN, 1)

    def part(start: int, length: int):
        return F.substring(digits, start, length).cast("int")

    # Second 60 would be taken for the next minute.
    clock = F.when(part(13, 2) < 60, F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)")))
    has_body = F.col("body").isNotNull()
    error = (F.when(~has_body, F.col("error"))
             .when(digits == "", F.lit(MISSING_TAG_ERROR))
             .when(clock.isNull(), F.concat(F.lit("ValueError: invalid ACCEPTANCE-DATETIME value "), digits)))
    return responses.select(
        "accession_number", F.col("cik").cast("bigint").alias("cik"),
        F.when(error.isNull(), clock).alias("acceptance_datetime"),
        "source_url", "retrieved_at", F.col("elapsed_ms").cast("double").alias("elapsed_ms"),
        F.col("http_status").cast("int").alias("http_status"),
        F.when(has_body, F.sha2(F.col("body"), 256)).alias("content_sha256"),
        F.when(has_body, text).alias("sgml_header"),
        error.alias("error"), F.lit(origin).alias("origin"))


# -------------------------------------------------------------------------- anchor probes
def anchor_probe_queue(live: DataFrame, rules: DataFrame, raw: DataFrame) -> DataFrame:
    """The smallest and largest eligible accession of every live version without a rule.

    Accessions filed as correspondence or uploads are not eligible.
    """
    ruled = rules.select("source_url", F.col("observation_version").alias("retrieved_at"))
    unruled = live.join(ruled, ["source_url", "retrieved_at"], "left_anti")
    excluded = raw.where(F.col("form").isin(*NON_ANCHOR_FORMS)).select(
        F.col("accessionNumber").alias("accession_number"))
    eligible = unruled.join(excluded, "accession_number", "left_anti")
    ends = eligible.groupBy("source_url", "retrieved_at").agg(
        F.min("accession_number").alias("lo"), F.max("accession_number").alias("hi"))
    return ends.where(F.col("lo").isNotNull()).select(
        "source_url", "retrieved_at", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("accession_number"))


def suspicious_clock_screen(release: DataFrame, open_hour: int, close_hour: int) -> DataFrame:
    """Release rows whose New York time is outside [open_hour, close_hour) (form EFFECT
    excepted) or exactly midnight. Instants are not changed."""
    t = ny_clock("acceptanceDateTime")
    h = F.hour(t)
    effect = F.coalesce(F.col("form") == "EFFECT", F.lit(False))
    outside = ((h < open_hour) | (h >= close_hour)) & ~effect
    midnight = t == F.to_date(t).cast("timestamp_ntz")
    rows = release.where(F.col("acceptanceDateTime").isNotNull()).select(
        "cik", "accessionNumber", "form", "timestamp_provenance", t.alias("ny_clock"),
        outside.alias("outside_hours"), midnight.alias("midnight"))
    return rows.where(F.col("outside_hours") | F.col("midnight"))
