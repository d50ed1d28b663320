"""Shards that each hold the same mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked. A row's fractional rank, its rank
by the size of its source, says how far through the source it lies. Sorted by that fraction, all
sources run through the table at an even pace, so any stretch of it has the mixture of the whole.
The shards are such stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockfix.llm.ranks import ranked
from clockfix.llm.shared import saved

SEED = 20260110
# Rows that one window sorts. Fractions are spread evenly, so every window has about as many.
_STRETCH_ROWS = 10_000
_GOLDEN = (5 ** 0.5 - 1) / 2


def _content(docs: DataFrame, *first) -> F.Column:
    """A hash of whole rows in which NULL differs from every value; maps have no hash and are left out."""
    named = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(*first, *[part for c in named for part in (c.isNull(), c)])


def _starts(rows: DataFrame) -> DataFrame:
    """The fraction of a row at which each source starts.

    If all started at once, all sources of one row would meet at one point of the table. Steps of the
    golden ratio spread sources of like size evenly.
    """
    sources = rows.select(F.col("source").alias("name"), F.col("size").alias("rows")).distinct().withColumn("all", F.lit(0))
    starts = ranked(sources, "all", ["rows", "name"]).select("name", (F.col("place") * _GOLDEN % 1).alias("start"))
    return saved(starts, "source-starts")


def interleave(docs: DataFrame, shards: int = 8, source: str = "source", seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its ``shard`` (from 0) and its ``slot`` there (from 0, no gaps).

    Shards differ by one row at most, and each takes its share of every source to within a few rows.
    The same rows, seed and number of shards give the same result, in whatever order the rows come;
    rows equal in all columns may swap places. Rows without a source count as one source. An empty
    table gives an empty result. With fewer rows than shards some shards stay empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{source}`").cast("string").alias("source"), _content(docs, F.lit(seed)).alias("mix"),
                       _content(docs).alias("rest"))
    rows = ranked(rows, "source", ["mix", "rest"])
    total = rows.select(F.count("*")).first()[0]
    stretches = total // _STRETCH_ROWS + 1
    rows = rows.join(_starts(rows), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("fraction", (F.col("place") + F.col("start")) / F.col("size"))
    rows = rows.withColumn("stretch", F.least(F.floor(F.col("fraction") * stretches), F.lit(stretches - 1)))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col("stretch").alias("of")).agg(F.count("*").alias("rows"))
    counts = saved(counts.select("of", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")), "stretches")
    within = F.row_number().over(Window.partitionBy("stretch").orderBy("fraction", "source", "place")) - 1
    placed = rows.join(counts, F.col("stretch") == F.col("of")).repartitionByRange("stretch")
    placed = placed.select("row", (F.col("before") + within).alias("at"))
    placed = placed.withColumn("shard", F.expr(f"int(((at + 1) * {shards} - 1) div {max(total, 1)})"))
    return placed.select("row", "shard", F.expr(f"at - shard * {total}L div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, source: str = "source", seed: int = SEED) -> DataFrame:
    """Writes one folder ``shard=N`` of Parquet files for each shard and returns them as a table.

    Every file holds a run of slots in order, so that a reader streams a shard file by file.
    """
    found = interleave(docs, shards, source, seed)
    found.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    schema = found.select("row", "slot", "shard").schema
    return docs.sparkSession.read.schema(schema).parquet(path)
