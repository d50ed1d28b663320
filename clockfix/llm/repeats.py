"""Runs of text that repeat an earlier place, found across a whole corpus.

A run of ``span`` symbols (bytes or words) is a window. Of the shorter grams in each window the one
with the smallest hash is its anchor, so equal windows have equal anchors wherever they stand, and
neighbouring windows share one. Only anchors that occur twice are looked at further, by their
surroundings, the text of all windows that they anchor:

* places with equal surroundings repeat the first of them entirely;
* where an anchor has several surroundings, the first place of each goes to ``extend``, which
  compares their windows one by one.

No step gathers all places of an anchor in one task: minima are combined before each shuffle, and
joins read saved tables, whose frequent keys adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.llm.hashes import mixed, ranges, windows
from clockfix.llm.shared import appended, dropped, row_slices, saved, utf8

# A place packs the first window and, in its low bits, the number of windows.
COUNT_BITS = 20
_COUNTS = (1 << COUNT_BITS) - 1
_LAST = (1 << 63) - 1
_SYMBOLS_AT_ONCE = 1 << 21
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Unit:
    """What a symbol is, how many make a window and an anchor, and whether a repeat within one text counts."""

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    span: int
    gram: int
    within: bool


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(unit: Unit, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of the texts symbols[bounds[i]:bounds[i+1]]: text, first window, number of windows, gram, surroundings."""
    width = unit.span - unit.gram + 1
    for at in range(0, len(symbols), _SYMBOLS_AT_ONCE):
        part = symbols[at:at + _SYMBOLS_AT_ONCE + unit.span - 1]
        if len(part) < unit.span:
            return
        grams = mixed(windows(part, unit.gram))
        chosen = _smallest((grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), width)
        low, high = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, at + len(chosen), "left")
        edges = np.clip(bounds[low:high + 1], at, at + len(chosen)) - at
        text = np.repeat(np.arange(low, high), np.diff(edges))
        starts = np.flatnonzero(bounds[text + 1] - np.arange(at, at + len(chosen)) >= unit.span)
        if not len(starts):
            continue
        anchor = (chosen[starts] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        first, count = starts[new], np.diff(np.r_[new, len(starts)])
        yield (text[first], first + at - bounds[text[first]], count, grams[anchor[new]],
               mixed(ranges(part, first, first + count - 1 + unit.span)))


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of packed places."""
    return place >> COUNT_BITS, place & _COUNTS


def _anchor_rows(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = utf8(batch["text"])
        doc, tag = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        for a, b in row_slices(ends):
            for text, first, count, gram, content in anchors(unit, *unit.read(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])):
                columns = {"gram": gram.view(np.int64), "content": content.view(np.int64), "doc": doc[a + text], "tag": tag[a + text],
                           "place": first << COUNT_BITS | count}
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Documents by id and, as ids may be missing or shared, by a hash of their text."""
    column = F.col(text).cast("string")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(column, F.lit("")).alias("text"),
                       F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(column).alias("tag"))


def _own(unit: Unit) -> Column:
    """What decides which of two places is earlier."""
    return F.struct("doc", "tag", F.shiftright("place", COUNT_BITS).alias("spot")) if unit.within else F.struct("doc")


def later_windows(rows: DataFrame, *order: str) -> DataFrame:
    """Which of the windows (key, content, offset, ..) have one with the same key that is earlier in ``order``.

    Returns (content, start, stop) ranges of offsets.
    """
    rows = saved(rows, "windows")
    own = F.struct(*order)
    first = saved(rows.groupBy("key").agg(F.min(own).alias("first"), F.max(own).alias("last")).filter("first < last")
                  .select("key", "first"), "first-windows")
    return rows.join(first, "key").filter(own > F.col("first")).select(
        "content", F.col("offset").alias("start"), (F.col("offset") + 1).alias("stop"))


def repeated(docs: DataFrame, unit: Unit, extend: Callable[[DataFrame, DataFrame], DataFrame], text: str = "text",
             key: str = "doc_id") -> DataFrame:
    """All windows that also start earlier: ``row``, ``text`` and ``windows``, unordered packed ranges.

    Earlier means under a smaller id, or before in the same text where the unit says so. Rows without
    an id come last; where a text may repeat itself, rows that share an id follow by a hash of their text. ``extend`` gets the keyed documents and the places (gram, surroundings, content,
    doc, tag, place) to compare, and returns ranges (content, start, stop) of repeated windows.
    """
    if unit.span - unit.gram > _COUNTS - 1:
        raise ValueError(f"a window may have {_COUNTS} symbols at most")
    keyed = _keyed(docs, text, key)
    made = saved(keyed.select("text", "doc", "tag").mapInArrow(
        partial(_anchor_rows, unit), "gram long, content long, doc long, tag long, place long"), "anchors")
    twice = saved(made.groupBy("gram").count().filter("count > 1").select("gram"), "repeated-anchors")
    places = saved(made.join(twice, "gram"), "anchor-places")
    dropped(made, twice)
    own = _own(unit)
    contents = saved(places.groupBy("gram", "content").agg(
        F.min(own).alias("first"), F.max(own).alias("last"), F.min(F.struct("doc", "tag", "place")).alias("at")), "anchor-contents")
    several = saved(contents.groupBy("gram").agg(F.count("*").alias("surroundings")).filter("surroundings > 1"), "mixed-anchors")
    compared = saved(contents.join(several, "gram").select("gram", "surroundings", "content", "at.*"), "compared-places")
    parts = extend(keyed, compared).groupBy("content").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    known = saved(contents.join(saved(parts, "repeated-parts"), "content", "left").filter("first < last or parts is not null")
                  .select("content", "first", "parts"), "repeated-contents")
    dropped(contents, several, compared)
    begin, count = F.shiftright("place", COUNT_BITS), F.col("place").bitwiseAND(F.lit(_COUNTS))
    whole = F.array(F.struct(F.lit(0).alias("start"), count.cast("int").alias("stop")))
    found = places.join(known, "content").select(
        "doc", "tag", begin.alias("begin"), F.explode(
            F.when(own > F.col("first"), whole).otherwise(F.col("parts"))).alias("part"))
    packed = F.shiftleft(F.col("begin") + F.col("part.start"), COUNT_BITS).bitwiseOR((F.col("part.stop") - F.col("part.start")).cast("long"))
    ranges_ = saved(found.groupBy("doc", "tag").agg(F.collect_set(packed).alias("windows")), "repeated-windows")
    dropped(places, known)
    found = keyed.drop("text").join(ranges_, ["doc", "tag"], "left")  # the text moves once, within row
    return found.select("row", F.coalesce(F.col(f"row.`{text}`").cast("string"), F.lit("")).alias("text"), "windows")


def fetched(keyed: DataFrame, compared: DataFrame, compute: Callable[[pa.StructArray], list[pa.Array]], found: str) -> DataFrame:
    """Runs ``compute`` over the texts that hold ``compared`` places, each with the list ``places``."""
    lists = compared.groupBy("doc", "tag").agg(F.collect_list(F.struct("gram", "surroundings", "content", "place")).alias("places"))
    texts = keyed.select("text", "doc", "tag").join(saved(lists, "compared-lists"), ["doc", "tag"])
    return appended(texts, found, compute).select("found.*", F.col("row.doc").alias("doc"), F.col("row.tag").alias("tag"))


def removal(unit: Unit, packed: np.ndarray, size: int) -> np.ndarray:
    """Marks the symbols of one text that its repeated windows cover."""
    change = np.zeros(size + 1, np.int64)
    first, count = unpacked(packed)
    np.add.at(change, first, 1)
    np.add.at(change, first + count - 1 + unit.span, -1)
    return np.cumsum(change[:-1]) > 0
