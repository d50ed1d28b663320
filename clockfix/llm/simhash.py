"""SimHash near-duplicate detection with a Gray-order hierarchical index.

Documents whose 64-bit fingerprints differ in few bits are linked. Two fingerprints within
``distance`` bits agree on at least three of ``distance + 3`` bit blocks, so every choice of three
blocks gives an upper index node: the masked bit pattern that a group of fingerprints shares.
Below it the fingerprints are sorted by Gray rank, which puts similar ones side by side; runs of
them form lower nodes, again with the bits that all members share. A search adds up the
differences on shared bits and skips whole runs once these exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.shared import components, joined_roots, saved

BITS = 64
SHINGLE_SEED = 42
# Fingerprints of one upper node that a task compares at once; larger nodes are split into
# pairs of parts, each a task's work of its own.
PART = 2000
_RUN = 16
_SHINGLES_AT_ONCE = 1 << 18
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, ::-1].astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word runs of a text, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with fewer words is
    one run; without any word the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    size = min(shingle, len(words))
    starts, stops = starts[:len(words) - size + 1], stops[size - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    places = np.arange(8) * 256
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        some = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(data[a:b], SHINGLE_SEED) for a, b in zip(starts[some].tolist(), stops[some].tolist())],
                          dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts = np.bincount((hashes + places).ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"], prints], names=["id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(id, fingerprint) of every row."""
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        partial(_fingerprints, shingle), "id long, fingerprint long")


def _masks(distance: int) -> list[int]:
    """One mask for each choice of three out of ``distance + 3`` bit blocks."""
    cuts = np.linspace(0, BITS, distance + 4).astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    signed = [sum(some) for some in combinations(blocks, 3)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in signed]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def linked_roots(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first row of its linked set within its group.

    Rows must be sorted by group and Gray rank.
    """
    n = len(group)
    root = np.arange(n)
    if not n:
        return root
    new = np.r_[True, group[1:] != group[:-1]]
    begins = np.flatnonzero(new)
    place = np.arange(n) - np.repeat(begins, np.diff(np.r_[begins, n]))
    runs = np.flatnonzero(place % _RUN == 0)
    sizes = np.diff(np.r_[runs, n])
    all_on, any_on = np.bitwise_and.reduceat(prints, runs), np.bitwise_or.reduceat(prints, runs)
    fixed, owner = ~(all_on ^ any_on), group[runs]
    inner = np.arange(_RUN)
    most = int(np.bincount(np.cumsum(new[runs]) - 1).max())
    for apart in range(most):
        a = np.arange(len(runs) - apart)
        a = a[owner[a] == owner[a + apart]]
        b = a + apart
        a, b = (x[np.bitwise_count((all_on[a] ^ all_on[b]) & fixed[a] & fixed[b]) <= distance] for x in (a, b))
        if apart:  # two runs that are one set already need no look
            low, high = np.minimum.reduceat(root, runs), np.maximum.reduceat(root, runs)
            open_ = (low[a] != low[b]) | (low[a] != high[a]) | (low[b] != high[b])
            a, b = a[open_], b[open_]
        for at in range(0, len(a), 4096):
            x, y = a[at:at + 4096], b[at:at + 4096]
            i, j = np.broadcast_arrays((runs[x][:, None] + inner)[:, :, None], (runs[y][:, None] + inner)[:, None, :])
            there = (inner < sizes[x][:, None])[:, :, None] & (inner < sizes[y][:, None])[:, None, :] & (i < j)
            i, j = i[there], j[there]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= distance
            root = joined_roots(root, i[near], j[near])
    return root


def _links(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Star-shaped links within each group; rows come sorted by group, which may span batches."""
    held = [np.empty(0, np.int64)] * 3

    def found(rows: list[np.ndarray]) -> pa.RecordBatch:
        group, prints, node = rows
        prints = prints.view(np.uint64)
        order = np.lexsort((gray_rank(prints), group))
        root = linked_roots(group[order], prints[order], distance)
        node = node[order]
        other = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[root[other]])], names=["a", "b"])

    for batch in batches:
        rows = [np.concatenate([old, batch[name].to_numpy(zero_copy_only=False)])
                for old, name in zip(held, ("group", "fingerprint", "node"))]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        held = [x[last:] for x in rows]
        if last:
            yield found([x[:last] for x in rows])
    if len(held[0]):
        yield found(held)


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, fingerprint) within ``distance`` bits.

    They join what is near, directly or through others, and are not all the near pairs.
    """
    shared = [F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(distance)]
    keys = nodes.select("node", "fingerprint", F.posexplode(F.array(*shared)).alias("choice", "pattern"))
    # Spark guesses that keys is as small as nodes, though it has a row for each mask, and may broadcast it unless told.
    sizes = keys.groupBy("choice", "pattern").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (keys.hint("merge").join(sizes, ["choice", "pattern"]).withColumn("parts", parts).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("choice", "pattern", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("group"), "fingerprint", "node"))
    return cells.repartition("group").sortWithinPartitions("group").mapInArrow(
        partial(_links, distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Groups documents whose fingerprints are at most ``distance`` bits apart.

    Returns one row (id, fingerprint, component) per input row; component is the smallest id
    reached through links. Equal texts share a fingerprint and so a component; NULL and empty
    texts have fingerprint zero. A row without an id takes its fingerprint's component, and NULL
    where no row of that fingerprint has an id. An empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle, text, key), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    found = components(saved(links(nodes.filter("node is not null"), distance), "fingerprint-links"))
    named = saved(nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")), "fingerprint-components")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
