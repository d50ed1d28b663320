"""Removal of passages that stand in an earlier document, by seed and extension.

Documents are joined on winnowed anchors of a few words. From each shared anchor the match is
extended to both sides by comparing every window around it; windows that follow each other grow
into maximal repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.hashes import SPACES, mixed, windows, words
from clockfix.llm.repeats import Unit, fetched, later_windows, removal, repeated, unpacked
from clockfix.llm.shared import appended

WORDS = 13
GRAM = 4


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, bounds = words(data, ends, SPACES)
    return hashes, bounds


def _extensions(unit: Unit, rows: pa.StructArray) -> list[pa.Array]:
    out = []
    for text, places in zip(rows.field("text"), rows.field("places")):
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        keys = mixed(windows(_words(data, np.array([0, len(data)]))[0], unit.span)).view(np.int64)
        here = []
        for p in places.as_py():
            first, count = unpacked(p["place"])
            here += [{"key": k, "content": p["content"], "offset": i} for i, k in enumerate(keys[first:first + count].tolist())]
        out.append(here)
    return [pa.array(out, pa.list_(pa.struct([("key", pa.int64()), ("content", pa.int64()), ("offset", pa.int32())])))]


def _extend(unit: Unit, keyed: DataFrame, compared: DataFrame) -> DataFrame:
    found = fetched(keyed, compared, partial(_extensions, unit), "rows array<struct<key: long, content: long, offset: int>>")
    return later_windows(found.select("doc", F.inline("rows")), "doc")


def _cut(unit: Unit, rows: pa.StructArray) -> list[pa.Array]:
    size, spans, kept = [], [], []
    for text, found in zip(rows.field("text"), rows.field("windows")):
        parts = text.as_py().encode().split()
        size.append(len(parts))
        gone = np.zeros(len(parts), bool)
        if found.is_valid:
            gone = removal(unit, found.values.to_numpy(), len(parts))
            parts = [w for w, g in zip(parts, gone.tolist()) if not g]
        edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
        spans.append([{"from": a, "to": b} for a, b in edge.reshape(-1, 2).tolist()])
        kept.append(b" ".join(parts).decode())
    return [pa.array(size, pa.int64()), pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
            pa.array(kept, pa.string())]


def remove_repeats(docs: DataFrame, span: int = WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cuts every word covered by ``span`` consecutive words that also stand in a document of smaller id.

    Returns ``row`` (the input row), ``n_words``, ``spans`` (cut word ranges, the maximal repeats) and
    ``kept``, the other words joined by one space. Words are separated by ASCII white space and
    compared as they are. A NULL text has none. Rows without an id come last; of rows that share an
    id none is earlier.
    """
    unit = Unit(_words, span, min(GRAM, span), False)
    found = repeated(docs, unit, partial(_extend, unit), text, key)
    return appended(found, "n_words long, spans array<struct<from: long, to: long>>, kept string",
                    partial(_cut, unit)).select("row.row", "found.*")
