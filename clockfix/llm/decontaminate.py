"""Benchmark decontamination with suffix arrays over the training text.

Each task builds suffix arrays over slices of its documents and looks up every window of the test
items in them by binary search, which gives each place where test text stands verbatim. Suffixes
that begin like no test window are left out of the array beforehand.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.hashes import mixed, windows, words
from clockfix.llm.shared import appended, row_slices, saved, utf8

WINDOW = 10
# Bytes of test items that are searched for in one pass over the documents. A larger benchmark
# takes several passes, so that no task ever holds more of it.
PASS_BYTES = 32 << 20
_HEAD = 3
_HEAD_BITS = 20

# Words consist of digits, ASCII letters and everything beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 256)]] = False


@dataclass(frozen=True)
class Windows:
    """Test windows of one length: sorted keys, the item of each, and a filter on their first words."""

    length: int
    keys: np.ndarray
    items: np.ndarray
    heads: np.ndarray


def _keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fixed-size strings that sort like the word runs at ``starts``."""
    runs = np.lib.stride_tricks.sliding_window_view(hashes, length)[starts].astype(">u8")
    return np.ascontiguousarray(runs).view(f"S{8 * length}").ravel()


def _heads(hashes: np.ndarray, length: int) -> np.ndarray:
    return (mixed(windows(hashes, min(_HEAD, length))) >> np.uint64(64 - _HEAD_BITS)).astype(np.int64)


def test_windows(texts: list[str | None], window: int) -> list[Windows]:
    """All distinct windows of the items; one with fewer words is a single window."""
    data, ends = utf8(pa.array(texts, pa.string()))
    hashes, _, _, bounds = words(data, ends, SEPARATORS, lower=True)
    sizes = np.diff(bounds)
    out = []
    for length in sorted(set(np.minimum(sizes[sizes > 0], window).tolist())):
        items = np.flatnonzero(sizes == length if length < window else sizes >= window)
        starts = np.concatenate([np.arange(bounds[i], bounds[i + 1] - length + 1) for i in items])
        owner = np.repeat(items, sizes[items] - length + 1)
        keys = _keys(hashes, starts, length)
        order = np.lexsort((owner, keys))
        heads = np.zeros(1 << _HEAD_BITS, bool)
        heads[_heads(hashes, length)[starts]] = True
        out.append(Windows(length, keys[order], owner[order], heads))
    return out


def _matches(hashes: np.ndarray, bounds: np.ndarray, tests: list[Windows]) -> tuple[np.ndarray, np.ndarray]:
    """Marks each word inside a match, and lists (row, item) pairs as row * 2^32 + item."""
    change = np.zeros(len(hashes) + 1, np.int64)
    pairs = []
    for test in tests:
        heads = _heads(hashes, test.length)[:max(0, len(hashes) - test.length + 1)]
        starts = np.flatnonzero(test.heads[heads])
        row = np.searchsorted(bounds, starts, "right") - 1
        inside = starts + test.length <= bounds[row + 1]
        starts, row = starts[inside], row[inside]
        if not len(starts):
            continue
        keys = _keys(hashes, starts, test.length)
        suffixes = np.argsort(keys, kind="stable")
        keys, starts, row = keys[suffixes], starts[suffixes], row[suffixes]
        low, high = np.searchsorted(keys, test.keys, "left"), np.searchsorted(keys, test.keys, "right")
        hit = np.flatnonzero(high > low)
        counts = high[hit] - low[hit]
        at = np.repeat(low[hit] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        once = np.unique(at)
        np.add.at(change, starts[once], 1)
        np.add.at(change, starts[once] + test.length, -1)
        pairs.append(np.unique((row[at] << 32) | np.repeat(test.items[hit], counts)))
    return np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)


def _search(tests: list[Windows], names: list[str | None], column: pa.Array) -> list[pa.Array]:
    data, ends = utf8(column)
    counts, spans, items = [], [], []
    for first, last in row_slices(ends):
        hashes, _, _, bounds = words(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], SEPARATORS, lower=True)
        marked, pairs = _matches(hashes, bounds, tests)
        counts.append(np.diff(bounds))
        here = [[] for _ in range(last - first)]
        edge = np.diff(np.r_[False, marked, False].astype(np.int8))
        cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(marked))]
        cut = np.unique(cut[marked[cut] & marked[cut - 1]])  # a match may end where the next row's begins
        begins, stops = np.sort(np.r_[np.flatnonzero(edge == 1), cut]), np.sort(np.r_[np.flatnonzero(edge == -1), cut])
        rows = np.searchsorted(bounds, begins, "right") - 1
        for r, a, b in zip(rows.tolist(), (begins - bounds[rows]).tolist(), (stops - bounds[rows]).tolist()):
            here[r].append({"from": a, "to": b})
        spans += here
        named = [[] for _ in range(last - first)]
        for pair in pairs.tolist():
            named[pair >> 32].append(names[pair & 0xFFFFFFFF])
        items += named
    n = np.concatenate(counts) if counts else np.empty(0, np.int64)
    return [pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            pa.array(items, pa.list_(pa.string()))]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Places where documents repeat ``window`` consecutive words of a test item.

    Returns per document ``row`` (the input row), ``n_words``, ``spans`` (word ranges inside
    matches, end exclusive, in order) and ``items`` (ids of the items found, as text, each once).
    An item of fewer words matches as a whole; one without words never does. A NULL text has no
    words. An item without an id marks words but is not listed.
    """
    tests = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    found, path = docs, (text,)
    for k in range(passes):
        some = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).orderBy("item", "text").collect()
        search = partial(_search, test_windows([r.text for r in some], window), [r.item for r in some])
        here = appended(found, "n_words long, spans array<struct<from: long, to: long>>, items array<string>", search, *path)
        if k == 0:
            found, path = here.select("row", "found.*"), ("row", text)
        else:
            found = here.select("row.row", "found.n_words", F.concat("row.spans", "found.spans").alias("spans"),
                                F.concat("row.items", "found.items").alias("items"))
        if passes > 1:
            found = saved(found, "benchmark-pass")
    ordered = F.array_sort("spans")
    united = F.aggregate(ordered, F.array().cast("array<struct<from: long, to: long>>"), _unite)
    return found.select("row", "n_words", (united if passes > 1 else F.col("spans")).alias("spans"),
                        F.array_distinct(F.filter("items", lambda i: i.isNotNull())).alias("items"))


def _unite(done, span):
    """Adds a span to the united ones before it, growing the last where they overlap."""
    last = F.try_element_at(done, F.lit(-1))
    grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))))
    return F.when((F.size(done) > 0) & (last["to"] > span["from"]), grown).otherwise(
        F.concat(done, F.array(span)))
