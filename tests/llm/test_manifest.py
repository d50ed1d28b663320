import hashlib

import pytest
from pyspark.sql import functions as F

from clockfix.llm import manifest

LEAVES = "doc_id long, lang string, leaf string, root string, proof int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes, fanout):
    """The top of plain nodes and each one's siblings, from the leaf up."""
    beside = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for slot in range(len(run)):
                for leaf in owners[at + slot]:
                    beside[leaf] += run[:slot] + run[slot + 1:]
            parents.append(sha(*run))
            above.append([leaf for slot in range(len(run)) for leaf in owners[at + slot]])
        nodes, owners = parents, above
    return nodes[0], beside


def expected(rows, fanout):
    groups = sorted({lang for _, lang, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((members, *top([m[2] for m in members], fanout)))
    root, beside = top([t[1] for t in trees], fanout)
    return sorted((m[2], t[1], root, "".join(own + rest)) for t, rest in zip(trees, beside) for m, own in zip(t[0], t[2]))


@pytest.mark.parametrize("fanout", [2, 3, 4])
def test_matches_a_plain_tree(spark, fanout):
    rows = [(i * 7 % 41, "en", sha(str(i))) for i in range(41)] + [(i, "de", sha(f"d{i}")) for i in range(8)]
    rows += [(1, "fr", sha("f")), (None, None, sha("n")), (None, None, sha("n")), (3, None, sha("m")), (3, "é", sha("o")), (3, "é", sha("o"))]
    leaves = spark.createDataFrame([(*r, "clash", 0) for r in rows], LEAVES).repartition(3)
    found = manifest.prove(leaves, "lang", "doc_id", fanout=fanout)
    found = found.select("row.leaf", "subroot", "root", manifest.siblings(F.col("proof")).alias("beside"),
                         manifest.fold(F.col("row.leaf"), F.col("proof")).alias("folded"),
                         manifest.fold(F.lit(sha("other")), F.col("proof")).alias("forged")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.beside) for r in found) == expected(rows, fanout)
    assert all(r.folded == r.root != r.forged for r in found)


def test_one_group_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", sha("a"), "", 0)], LEAVES)
    row = manifest.prove(one, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.proof) == (sha("a"), sha("a"), [])
    assert manifest.prove(one.limit(0), "lang", "doc_id").count() == 0


def test_leaf_tells_rows_apart(spark):
    rows = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (1, "-", "é"), (1, "", None)], "n int, a string, b string")
    found = [r[0] for r in rows.select(manifest.leaf("n", "a", "b")).collect()]
    assert found == [sha("1:1", "2:ab", "1:c"), sha("1:1", "1:a", "2:bc"), sha("1:1", "-", "2:é"), sha("1:1", "1:-", "2:é"), sha("1:1", "0:", "-")]
