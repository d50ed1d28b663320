"""Removal of long byte strings that occur earlier, with longest-previous-factor arrays.

Candidates come from repeated anchors. Those whose surroundings differ are laid out in shards; each
shard sorts the suffixes of its text, and a suffix repeats an earlier place if the previous or next
smaller position in that order shares the least length with it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.hashes import byte_symbols, mixed, windows
from clockfix.llm.repeats import Unit, fetched, later_windows, removal, repeated, unpacked
from clockfix.llm.shared import appended, saved

LENGTH = 100
GRAM = 16
# Anchored texts that one shard sorts. Those of an anchor with more surroundings are spread over
# several shards, which are then compared with each other by window.
SHARD = 8000


def _bytes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(data), ends


def repeats_earlier(keys: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether each suffix, given by its first bytes, shares them all with one at a smaller position."""
    order = np.argsort(keys, kind="stable")
    keys, position = keys[order], position[order]
    run = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
    far = len(keys) + 1
    previous = np.minimum.accumulate(position - run * far) + run * far
    following = np.minimum.accumulate((position + run * far)[::-1])[::-1] - run * far
    out = np.empty(len(keys), bool)
    out[order] = np.minimum(previous, following) < position
    return out


def _segments(unit: Unit, rows: pa.StructArray) -> list[pa.Array]:
    out = []
    for text, places in zip(rows.field("text"), rows.field("places")):
        data = text.as_py().encode()
        out.append([p | {"bytes": data[first:first + count - 1 + unit.span]}
                    for p in places.as_py() for first, count in [unpacked(p["place"])]])
    kind = pa.struct([(n, pa.int64()) for n in ("gram", "surroundings", "content", "place")] + [("bytes", pa.binary())])
    return [pa.array(out, pa.list_(kind))]


def _sorted_shard(length: int, split: int, shard: pa.Table) -> pa.Table:
    """Repeated windows of one shard; of a split anchor also the rest, with the hash of each."""
    texts = shard["bytes"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    first, count = unpacked(shard["place"].to_numpy())
    doc, tag = shard["doc"].to_numpy(), shard["tag"].to_numpy()
    owner = np.repeat(np.arange(len(first)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = ends[owner] + offset
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[starts]).view(f"S{length}").ravel()
    spot = first[owner] + offset
    position = np.empty(len(owner), np.int64)
    position[np.lexsort((spot, tag[owner], doc[owner]))] = np.arange(len(owner))
    earlier = repeats_earlier(keys, position)
    kept = earlier | (shard["surroundings"].to_numpy() > split)[owner]
    names = mixed(windows(byte_symbols(data), length)[starts[kept]]).view(np.int64)
    return pa.table({"content": shard["content"].to_numpy()[owner[kept]], "offset": offset[kept].astype(np.int32),
                     "doc": doc[owner[kept]], "tag": tag[owner[kept]], "spot": spot[kept], "key": names, "earlier": earlier[kept]})


def _extend(unit: Unit, keyed: DataFrame, compared: DataFrame) -> DataFrame:
    kind = "array<struct<gram: long, surroundings: long, content: long, place: long, bytes: binary>>"
    segments = fetched(keyed, compared, partial(_segments, unit), f"segments {kind}")
    most = SHARD
    shards = int(compared.count() // most) + 1
    part = F.pmod(F.col("content"), F.ceil(F.col("surroundings") / most))
    segments = segments.select("doc", "tag", F.inline("segments")).withColumn(
        "shard", F.when(F.col("surroundings") > most, F.xxhash64("gram", part)).otherwise(F.pmod("gram", F.lit(shards))))
    found = saved(segments.groupBy("shard").applyInArrow(
        lambda shard: _sorted_shard(unit.span, most, shard), "content long, offset int, doc long, tag long, spot long, key long, earlier boolean"), "sorted-shards")
    across = later_windows(found.filter("not earlier").select("key", "content", "offset", "doc", "tag", "spot"), "doc", "tag", "spot")
    return found.filter("earlier").select("content", F.col("offset").alias("start"), (F.col("offset") + 1).alias("stop")).unionAll(across)


def _cut(unit: Unit, rows: pa.StructArray) -> list[pa.Array]:
    size, removed, spans, kept = [], [], [], []
    for text, found in zip(rows.field("text"), rows.field("windows")):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        size.append(len(data))
        if found.is_valid:
            gone = removal(unit, found.values.to_numpy(), len(data))
            edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
            spans.append([{"from": a, "to": b} for a, b in edge.reshape(-1, 2).tolist()])
            removed.append(int(gone.sum()))
            data = data[~gone]
        else:
            spans.append([])
            removed.append(0)
        kept.append(data.tobytes())
    return [pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), pa.array(kept, pa.binary())]


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts earlier.

    Earlier is under a smaller id or before in the same text; strings never cross texts and are
    judged on the input. Returns ``row`` (the input row), ``n_bytes``, ``n_removed``, ``spans`` (cut
    byte ranges) and ``kept``, the other bytes, which may end within a character. A NULL text is
    empty. Rows without an id come last. Rows that share an id, or have none, follow
    by a hash of their text; of equal texts under one id none is earlier.
    """
    unit = Unit(_bytes, length, min(GRAM, length), True)
    found = repeated(docs, unit, partial(_extend, unit), text, key)
    return appended(found, "n_bytes long, n_removed long, spans array<struct<from: long, to: long>>, kept binary",
                    partial(_cut, unit)).select("row.row", "found.*")
