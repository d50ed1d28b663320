"""A Merkle manifest of a table: one digest that stands for every row, and a proof for each of them.

Rows are the leaves of one tree for each group, and the trees' tops are the leaves of a last tree, whose
top is the root. Nodes of a level stand in runs of ``fanout``; the digest of a run's digests is their
parent. A node finds the others of its run by joining the level with itself on their computed places,
and the first node of every run makes the parent. A row's proof lists, level by level, the digests
before and after its own, so anyone who holds the row, the proof and the root can check the row alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.ranks import ranked
from clockfix.llm.shared import saved

_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts) -> F.Column:
    """SHA-256 of the joined texts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values) -> F.Column:
    """Digest of a row's values (columns or their names); each is written with its length, so that no two rows read alike, and NULL as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(start: F.Column, proof: F.Column) -> F.Column:
    """The root that a leaf digest leads to by its proof."""
    return F.aggregate(proof, start, lambda at, step: digest(step["before"], at, step["after"]))


def siblings(proof: F.Column) -> F.Column:
    """All digests of a proof, joined from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _with_run(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (group, place, digest, ..) with the digests ``before`` and ``after`` each in its run."""
    slot = F.col("place") % fanout
    found = nodes
    for shift in range(1, fanout):
        if fanout == 2:
            other = F.col("place").bitwiseXOR(F.lit(1).cast("long"))
        else:
            other = F.col("place") - slot + (slot + shift) % fanout
        level = nodes.select(F.col("group").alias("_group"), F.col("place").alias("_place"), F.col("digest").alias(f"_{shift}"))
        found = found.join(level, F.col("group").eqNullSafe(F.col("_group")) & (other == F.col("_place")), "left")
        found = found.drop("_group", "_place")
    beside = [(shift >= fanout - slot, F.coalesce(F.col(f"_{shift}"), F.lit(""))) for shift in range(1, fanout)]
    before = F.concat(*[F.when(left, other).otherwise("") for left, other in beside])
    after = F.concat(*[F.when(left, "").otherwise(other) for left, other in beside])
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _tree(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (group, place, size, digest, ..) with the ``proof`` of each up to its group's top, and the tops."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = [saved(_with_run(nodes, fanout), "merkle-level")]
    tops = levels[0].filter("size = 1").select("group", "digest")
    while largest > fanout:
        largest = -(-largest // fanout)
        parents = _parents(levels[-1], fanout)
        tops = tops.unionAll(parents.filter("size = 1").select("group", "digest"))
        levels.append(saved(_with_run(parents.filter("size > 1"), fanout), "merkle-level"))
    tops = tops.unionAll(_parents(levels[-1], fanout).filter("size = 1").select("group", "digest"))
    step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array()).cast(_STEPS)
    above = None
    for level in reversed(levels):
        proof = step
        if above is not None:
            above = above.select(F.col("group").alias("_group"), F.col("place").alias("_place"), F.col("proof").alias("_above"))
            parent = F.expr(f"place div {fanout}")
            level = level.join(above, F.col("group").eqNullSafe(F.col("_group")) & (parent == F.col("_place")), "left")
            proof = F.concat(step, F.coalesce("_above", F.array().cast(_STEPS)))
        above = level.withColumn("proof", proof)
    return above.select(*nodes.columns, "proof"), saved(tops, "merkle-tops")


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """One node for each run of a level, made by the run's first node. Single nodes have no parent."""
    first = level.filter((F.col("size") > 1) & (F.col("place") % fanout == 0))
    return first.select("group", F.expr(f"place div {fanout}").alias("place"),
                        F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), digest("digest", "after").alias("digest"))


def prove(leaves: DataFrame, group: str, order: str, digest_column: str = "leaf", fanout: int = 2) -> DataFrame:
    """Every row of ``leaves`` as struct ``row`` with its group's top ``subroot``, the ``root`` and its ``proof``.

    A group's leaves stand in ascending ``order``, groups by name, NULL first in both. Rows that share
    their place in the order follow by digest, so equal rows count each time and the root does not depend
    on how the table is stored. A group of one row is its own top, and a single group's top is the root.
    An empty table gives an empty result. Give narrow rows: a digest stands for all that it was made of.
    """
    if fanout < 2:
        raise ValueError("a run must hold at least two nodes")
    rows = leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"), F.col(f"`{group}`").alias("group"),
                         F.col(f"`{order}`").alias("order"), F.col(f"`{digest_column}`").alias("digest"))
    rows, tops = _tree(ranked(saved(rows, "leaves"), "group", ["order", "digest"]), fanout)
    named = tops.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest")
    named, root = _tree(ranked(named, "group", ["name"]), fanout)
    tops = named.select("name", F.col("digest").alias("subroot"), F.col("proof").alias("rest"))
    top = root.first()
    root = F.lit(top["digest"] if top else None).cast("string").alias("root")
    found = rows.join(tops, F.col("group").eqNullSafe(F.col("name")))
    return found.select("row", "subroot", root, F.concat("proof", "rest").alias("proof"))
