"""SimHash groups against a comparison of every pair."""

import random

import numpy as np
import xxhash

from clockfix.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def _print(text, shingle=4):
    words = (text or "").split()
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    left, out = set(prints), {}
    while left:
        stack, seen = [min(left)], set()
        left.discard(stack[0])
        while stack:
            a = stack.pop()
            seen.add(a)
            near = {b for b in left if (prints[a] ^ prints[b]).bit_count() <= distance}
            left -= near
            stack += near
        out |= dict.fromkeys(seen, min(seen))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 60, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed"
            texts.append("  ".join(changed) + "\n")
    texts += ["", None, " \t", "same text", "same text", "x " * 50_000]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    got = {r.id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: _print(t) for i, t, _ in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component for i, r in got.items()} == _groups(prints, 4)


def test_index_finds_all_links_in_large_and_dense_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 3)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 9), replace=False))
              for c in centre for _ in range(150)}
    prints |= {int(x) for x in rng.integers(-(1 << 62), 1 << 62, 300)}
    rows = list(enumerate(prints))
    monkeypatch.setattr(simhash, "PART", 40)
    found = simhash.components(simhash.links(spark.createDataFrame(rows, "node long, fingerprint long"), 4))
    got = {i: i for i, _ in rows} | {r.node: r.component for r in found.collect()}
    assert got == _groups({i: p % (1 << 64) for i, p in rows}, 4)


def test_empty_table_and_rows_without_id(spark):
    empty = simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
    rows = [(None, "one two three four five"), (7, "one two three four five"), (7, "other words here now"), (None, "alone it is")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted([str(r.component) for r in got]) == ["7", "7", "7", "None"]


def test_index_keys_are_not_broadcast(spark):
    nodes = spark.range(100).selectExpr("id as node", "xxhash64(id) as fingerprint")
    plan = simhash.links(nodes, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
