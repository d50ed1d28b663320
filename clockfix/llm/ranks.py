"""Exact positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockfix.llm.shared import saved


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place (from 0) in their group, in ascending ``order``, and the group's size.

    NULL is a group of its own and sorts first. Rows that tie are placed in any order. The rows are
    sorted over all tasks at once, so a group may hold most of them: each task numbers its own part,
    and the parts' row counts, at most one for each group and task, give every part its first place.
    ``place`` and ``size`` must not be columns of ``rows``.
    """
    keys = [F.col(group), *[F.col(c) for c in order]]
    # The last key parts equal rows, so that no task has to take all of them.
    single = rows.withColumn("_row", F.monotonically_increasing_id())
    in_order = single.repartitionByRange(*keys, "_row").sortWithinPartitions(*keys, "_row").drop("_row")
    numbered = saved(in_order.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    task = F.shiftright("_at", 33)
    parts = numbered.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_group", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(whole).alias("size"))
    # Saved, so that Spark knows its size before it plans the join: a small one then moves no row of the other side.
    parts = saved(parts, "rank-parts")
    found = numbered.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_at") + F.col("_shift")).alias("place"), "size")
