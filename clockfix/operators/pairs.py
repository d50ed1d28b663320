"""Raw clocks, per-accession clock summaries and exact zone pairs.

An *exact pair* is a group of clocks holding exactly two distinct values ``c1 < c2``, no
unparsable clock, and ``NY(c1) = UTC(c2)``: the same moment written once in New York time and
once in UTC. Its instant is ``UTC(c2)``.

The summaries are two-level aggregations: rows are first reduced to distinct
``(accession, clock)`` groups with map-side combining, then to one row per accession. A hot
accession therefore never gathers its raw rows in one task, and no clock list is built unless a
caller asks for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, parse_clock, utc_instant

CURRENT, OLD, LIVE = "current", "old", "live"


def parse_clocks(raw: DataFrame) -> DataFrame:
    """Identifying columns of each raw row with its parsed, zone-less ``raw_clock``."""
    return raw.select("cik", "accessionNumber", "source_file", "form",
                      parse_clock("acceptanceDateTime").alias("raw_clock"))


def clock_groups(rows: DataFrame) -> DataFrame:
    """Per non-NULL accession: sorted distinct clocks, NULL-clock count, distinct filers, rows."""
    per_clock = (rows.where(F.col("accessionNumber").isNotNull())
                 .groupBy("accessionNumber", "raw_clock", "cik").agg(F.count(F.lit(1)).alias("n")))
    return per_clock.groupBy("accessionNumber").agg(
        F.sort_array(F.collect_set("raw_clock")).alias("clocks"),
        F.sum(F.when(F.col("raw_clock").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("invalid"),
        F.count_distinct("cik").alias("ciks"),
        F.sum("n").cast("bigint").alias("rows_n"),
    )


def clock_rows(rows: DataFrame, side: str, accession: str = "accessionNumber",
               clock: str = "raw_clock", cik: str | None = "cik") -> DataFrame:
    """Uniform (accession, clock, cik, side) rows from one source of clocks."""
    return rows.where(F.col(accession).isNotNull()).select(
        F.col(accession).alias("accession"),
        F.col(clock).alias("clock"),
        (F.col(cik).cast("bigint") if cik else F.lit(None).cast("bigint")).alias("cik"),
        F.lit(side).alias("side"),
    )


def distinct_clocks(sources: list[DataFrame]) -> DataFrame:
    """First aggregation level: one row per (accession, clock) with row counts per side and
    the filer range of current rows."""
    united = sources[0]
    for s in sources[1:]:
        united = united.unionByName(s)
    side = F.col("side")
    return united.groupBy("accession", "clock").agg(
        F.count_if(side == CURRENT).alias("cur_n"),
        F.count_if(side == OLD).alias("old_n"),
        F.count_if(side == LIVE).alias("live_n"),
        F.min(F.when(side == CURRENT, F.col("cik"))).alias("cik_min"),
        F.max(F.when(side == CURRENT, F.col("cik"))).alias("cik_max"),
    )


def _group_stats(prefix: str, member: Column) -> list[Column]:
    """Distinct non-NULL clock count, smallest and largest clock and NULL-clock rows of the
    clock groups selected by ``member`` (a predicate on the per-clock counts)."""
    clock = F.col("clock")
    present = member & clock.isNotNull()
    return [
        F.count_if(present).alias(f"{prefix}_clocks"),
        F.min(F.when(present, clock)).alias(f"{prefix}_min"),
        F.max(F.when(present, clock)).alias(f"{prefix}_max"),
    ]


def exact_pair_instant(prefix: str) -> Column:
    """UTC(c2) when the clock group ``prefix`` (its ``_clocks``, ``_invalid``, ``_min`` and
    ``_max`` columns) is an exact pair, else NULL."""
    c1, c2 = f"{prefix}_min", f"{prefix}_max"
    return F.when((F.col(f"{prefix}_clocks") == 2) & (F.col(f"{prefix}_invalid") == 0)
                  & (ny_instant(c1) == utc_instant(c2)), utc_instant(c2))


def summarize_accessions(per_clock: DataFrame, prior_instant: DataFrame | None = None) -> DataFrame:
    """Second aggregation level: one row per accession seen in any source.

    ``prior_instant`` (accession, prior_instant) adds ``neither_rows``: current rows whose clock
    is NULL or matches the prior instant in neither zone.
    """
    clock = F.col("clock")
    if prior_instant is not None:
        per_clock = per_clock.join(prior_instant, "accession", "left")
        p = F.col("prior_instant")
        miss = clock.isNull() | ((utc_instant("clock") != p) & (ny_instant("clock") != p))
        neither = [F.sum(F.when(p.isNotNull() & miss, F.col("cur_n")).otherwise(0)).alias("neither_rows")]
    else:
        neither = [F.lit(0).cast("bigint").alias("neither_rows")]
    cur, old, live = F.col("cur_n") > 0, F.col("old_n") > 0, F.col("live_n") > 0

    def null_rows(counts: Column) -> Column:
        return F.sum(F.when(clock.isNull(), counts).otherwise(0))

    return per_clock.groupBy("accession").agg(
        F.sum("cur_n").alias("rows_n"),
        F.sum("old_n").alias("old_rows"),
        F.sum("live_n").alias("live_rows"),
        F.min("cik_min").alias("cik_min"),
        F.max("cik_max").alias("cik_max"),
        *_group_stats("cur", cur),
        null_rows(F.col("cur_n")).alias("cur_invalid"),
        *_group_stats("snap", cur | old),
        null_rows(F.col("cur_n") + F.col("old_n")).alias("snap_invalid"),
        *_group_stats("lp", cur | live),
        null_rows(F.col("cur_n") + F.col("live_n")).alias("lp_invalid"),
        *neither,
    )


def with_pairs(summary: DataFrame) -> DataFrame:
    """Adds the three pair instants of a current accession.

    ``cross_instant``: rows under more than one filer form an exact pair.
    ``snapshot_instant``: the accession is in both snapshots and their clocks together form one.
    ``live_pair_instant``: the accession was seen live and current plus live clocks form one.
    """
    current = F.col("rows_n") > 0
    cross = F.when(current & (F.col("cik_min") != F.col("cik_max")), exact_pair_instant("cur"))
    snap = F.when(current & (F.col("old_rows") > 0), exact_pair_instant("snap"))
    live = F.when(current & (F.col("live_rows") > 0), exact_pair_instant("lp"))
    return summary.withColumns({
        "cross_instant": cross,
        "cross_eastern": F.when(cross.isNotNull(), F.col("cur_min")),
        "cross_utc": F.when(cross.isNotNull(), F.col("cur_max")),
        "snapshot_instant": snap,
        "snapshot_eastern": F.when(snap.isNotNull(), F.col("snap_min")),
        "snapshot_utc": F.when(snap.isNotNull(), F.col("snap_max")),
        "live_pair_instant": live,
    })


def with_merged_pairs(df: DataFrame) -> DataFrame:
    """One pair instant per accession unless the two pair methods disagree.

    ``pair_conflict`` marks disagreement; ``pair_evidence`` is 'both', 'snapshot_only' or
    'duplicates_only'.
    """
    s, x = F.col("snapshot_instant"), F.col("cross_instant")
    conflict = s.isNotNull() & x.isNotNull() & (s != x)
    evidence = (F.when(conflict, None)
                .when(s.isNotNull() & x.isNotNull(), F.lit("both"))
                .when(s.isNotNull(), F.lit("snapshot_only"))
                .when(x.isNotNull(), F.lit("duplicates_only")))
    return df.withColumns({
        "pair_conflict": F.coalesce(conflict, F.lit(False)),
        "pair_instant": F.when(~conflict, F.coalesce(s, x)),
        "pair_evidence": evidence,
    })
