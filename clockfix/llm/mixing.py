"""Mixing sources to target weights by iterative proportional fitting.

Token counts by source, language and topic are raked until their three marginals meet the targets.
The sample has a stated share of all tokens. Each document is drawn with its cell's chance, so that
the expected tokens stand in the target proportions; a cell too small for its part is taken whole,
and the other cells make up for it. Topics come from a k-means over all documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockfix.llm.hashes import SPACES, words
from clockfix.llm.shared import appended, dropped, row_slices, saved, utf8

TOPICS = 8
BUCKETS = 1024
MOST_ROUNDS = 15
# The centres have settled once none turns further than this (one less the cosine) in a round.
SETTLED = 1e-4
# Tokens of the sample as a share of the tokens that have targets.
SHARE = 0.2
# Default targets are the marginals of the present cells, each to this power: below 1 small groups
# gain weight. As one table has all three, they can be met together.
POWER = 0.7
# Raking ends once every marginal is within this share of its target.
TOLERANCE = 5e-3
MOST_SWEEPS = 30
# Sweeps in one Spark job; the gap is looked at after each job.
SWEEPS_AT_ONCE = 5
DIMENSIONS = ("source", "lang", "topic")
_ROWS_AT_ONCE = 2000
_ENTRY = np.dtype([("bucket", "<u2"), ("count", "<u4")])
_PART = np.dtype([("bucket", "<u2"), ("value", "<f4")])
# Sums of directions are added up as whole numbers of this size, so that their order does not matter.
_UNIT = 1 << 24


def _word_counts(column: pa.Array) -> list[pa.Array]:
    """Tokens of each text, and how often each hashed word occurs in it (packed entries)."""
    data, ends = utf8(column)
    tokens, sizes, packed = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty(0, _ENTRY)]
    for first, last in row_slices(ends):
        for at in range(first, last, _ROWS_AT_ONCE):
            to = min(at + _ROWS_AT_ONCE, last)
            hashes, _, _, bounds = words(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at], SPACES, lower=True)
            row = np.repeat(np.arange(to - at), np.diff(bounds))
            counts = np.bincount(row * BUCKETS + (hashes >> np.uint64(54)).astype(np.int64), minlength=(to - at) * BUCKETS)
            used = np.flatnonzero(counts)
            entries = np.empty(len(used), _ENTRY)
            entries["bucket"], entries["count"] = used % BUCKETS, counts[used]
            tokens.append(np.diff(bounds))
            sizes.append(np.bincount(used // BUCKETS, minlength=to - at))
            packed.append(entries)
    offsets = np.cumsum(np.concatenate(sizes)) * _ENTRY.itemsize
    found = pa.Array.from_buffers(pa.large_binary(), len(column), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.concatenate(packed).tobytes())])
    return [pa.array(np.concatenate(tokens), pa.int64()), found.cast(pa.binary())]


def _entries(column: pa.Array, kind: np.dtype = _ENTRY) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first entry of each row and the end, bucket, count or value) for slices of a column of packed entries."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    for first, last in row_slices(ends):
        size = int(ends[last] - ends[first])
        entries = np.frombuffer(column.buffers()[2], kind, size // kind.itemsize, int(ends[first])) if size else np.empty(0, kind)
        yield (ends[first:last + 1] - ends[first]) // kind.itemsize, entries["bucket"].astype(np.int64), entries[kind.names[1]]


def _directions(rarity: np.ndarray, starts: np.ndarray, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The part of each entry in its row's unit vector."""
    row, value = np.repeat(np.arange(len(starts) - 1), np.diff(starts)), np.log1p(count) * rarity[bucket]
    return (value / np.maximum(np.sqrt(np.bincount(row, value * value, len(starts) - 1)), 1e-9)[row]).astype(np.float32)


def _directed(rarity: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors of rows of word counts, as packed parts."""
    for batch in batches:
        for starts, bucket, count in _entries(batch["words"]):
            parts = np.empty(len(bucket), _PART)
            parts["bucket"], parts["value"] = bucket, _directions(rarity, starts, bucket, count)
            found = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [
                None, pa.py_buffer(starts * _PART.itemsize), pa.py_buffer(parts.tobytes())])
            yield pa.RecordBatch.from_arrays([found.cast(pa.binary())], names=["direction"])


def _closest(centres: np.ndarray, starts: np.ndarray, bucket: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The centre nearest to each unit vector; the first one for a row without words."""
    near, full = np.zeros((len(starts) - 1, len(centres))), np.diff(starts) > 0
    if full.any():
        near[full] = np.add.reduceat(centres.T[bucket] * value[:, None], starts[:-1][full], axis=0)
    return near.argmax(axis=1)


def _nearest(model: tuple[np.ndarray, np.ndarray], column: pa.Array) -> pa.Array:
    """The topic of each row of word counts."""
    topics = [_closest(model[1], starts, bucket, _directions(model[0], starts, bucket, count)) for starts, bucket, count in _entries(column)]
    return pa.array(np.concatenate([np.empty(0, np.int64), *topics]).astype(np.int32), pa.int32())


def _table(sums: np.ndarray) -> pa.RecordBatch:
    cell = np.flatnonzero(sums)
    return pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(sums.ravel()[cell])], names=["cell", "total"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many rows each bucket occurs."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, bucket, _ in _entries(batch["words"]):
            total += np.bincount(bucket, minlength=BUCKETS)
    yield _table(total)


def _sums(centres: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the directions nearest to each centre."""
    total = np.zeros(len(centres) * BUCKETS, np.int64)
    for batch in batches:
        for starts, bucket, value in _entries(batch["direction"], _PART):
            topic = np.repeat(_closest(centres, starts, bucket, value), np.diff(starts))
            # Whole numbers below 2^53 are exact in the doubles that bincount adds.
            total += np.bincount(topic * BUCKETS + bucket, np.rint(value * float(_UNIT)), len(total)).astype(np.int64)
    yield _table(total)


def _added(rows: DataFrame, compute, size: int) -> np.ndarray:
    """``size`` sums over all rows; each partition sends only its own."""
    found = rows.mapInArrow(compute, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(size)
    for r in found:
        total[r.cell] = r.total
    return total


def fit_topics(counted: DataFrame, topics: int = TOPICS, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and centres of a spherical k-means over all rows of ``counted`` (n_tokens, words)."""
    counted = counted.filter("n_tokens > 0")
    rarity = np.log((1 + counted.count()) / (1 + _added(counted.select("words"), _spread, BUCKETS)))
    # The first centres are different texts, however often each occurs.
    place = F.xxhash64("words", F.lit(seed))
    first = [r.place for r in counted.groupBy(F.pmod(place, F.lit(topics))).agg(F.min(place).alias("place")).collect()]
    starts = counted.filter(place.isin(first)).groupBy(place.alias("place")).agg(F.first("words").alias("words")).orderBy("place").collect()
    centres = np.zeros((max(1, len(starts)), BUCKETS))
    for centre, r in zip(centres, starts):
        for part in _entries(pa.array([bytes(r.words)], pa.binary())):
            centre[part[1]] = _directions(rarity, *part)
    directed = saved(counted.select("words").mapInArrow(partial(_directed, rarity), "direction binary"), "mix-directions")
    for _ in range(MOST_ROUNDS if len(starts) > 1 else 0):
        sums = _added(directed, partial(_sums, centres), centres.size).reshape(centres.shape)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres)
        if (1 - (before * centres).sum(axis=1)).max() < SETTLED:
            break
    dropped(directed)
    return rarity, centres


def _topic(model: tuple[np.ndarray, np.ndarray]):
    """A column function that tells topics from word counts."""
    def tell(words: pa.Array) -> pa.Array:
        return _nearest(model, words)
    return F.arrow_udf(tell, "int")


def _factor(wanted: Column, *by: str) -> Column:
    """The factor by which the weights of each group, none above its ``most``, add up to ``wanted``.

    With the cells in the order in which a growing factor fills them, the sum is the least over all
    k of: the first k whole, and the others multiplied. So the factor is the greatest over all k.
    """
    group = Window.partitionBy(*by)
    filled = group.orderBy(F.try_divide("most", "weight").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("most").over(group) - F.sum("most").over(filled)
    return F.try_divide(wanted - whole, F.sum("weight").over(filled))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = POWER,
         share: float = SHARE) -> DataFrame:
    """Adds ``weight`` to ``cells`` (source, lang, topic as text, tokens): its part of a sample whose marginals meet the targets.

    ``targets`` gives shares by dimension and value; a dimension without them gets the shares of the
    cells' tokens to the given power. Values without a target, or without tokens, get weight zero.
    The sample has ``share`` of the tokens of all other cells, and no cell gives more than it has. A
    value with fewer tokens than its target is taken whole, and the other values share the rest.
    """
    start = cells = saved(cells.filter("tokens > 0"), "mix-cells")
    for name in DIMENSIONS:
        if targets and name in targets:
            wanted = cells.sparkSession.createDataFrame(list(targets[name].items()), f"{name} string, {name}_wanted double")
        else:
            wanted = start.groupBy(name).agg(F.sum(F.pow("tokens", F.lit(power))).alias(f"{name}_wanted"))
        cells = cells.join(wanted, name, "left").fillna(0.0, f"{name}_wanted")
    has_target = F.least(*[F.col(f"{name}_wanted") for name in DIMENSIONS]) > 0
    cells = saved(cells.withColumn("live", F.when(has_target, F.col("tokens")).otherwise(0).cast("double")), "mix-targets")
    total = cells.agg(F.sum("live")).first()[0] or 1.0
    cells = cells.withColumn("weight", F.col("live") / total).withColumn("most", F.col("weight") / share)
    for name in DIMENSIONS:
        values = cells.filter("live > 0").groupBy(name).agg(F.max(f"{name}_wanted").alias("weight"), F.sum("most").alias("most"))
        values = values.withColumn("factor", _factor(F.lit(1.0)))
        factor = F.broadcast(values.agg(F.max("factor").alias("factor")))
        values = values.drop("factor").crossJoin(factor).select(name, F.least("most", F.col("weight") * F.col("factor")).alias(f"{name}_wanted"))
        cells = cells.drop(f"{name}_wanted").join(values, name, "left").fillna(0.0, f"{name}_wanted")
    for _ in range(0, MOST_SWEEPS, SWEEPS_AT_ONCE):
        for _ in range(SWEEPS_AT_ONCE):
            for name in DIMENSIONS:
                # The windows hold cells, not documents; Spark spills those of a value with very many.
                group, wanted = Window.partitionBy(name), F.col(f"{name}_wanted")
                cells = cells.withColumn("factor", _factor(wanted, name)).withColumn(
                    f"{name}_gap", F.abs(F.try_divide(F.sum(F.least("weight", "most")).over(group), wanted) - 1)).withColumn(
                    "weight", F.col("weight") * F.coalesce(F.max("factor").over(group), F.lit(0.0)))
        cells = saved(cells, "mix-sweeps")
        worst = cells.filter("live > 0").agg(F.max(F.greatest(*[F.col(f"{name}_gap") for name in DIMENSIONS]))).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    else:
        warnings.warn(f"after {MOST_SWEEPS} sweeps a marginal is still {worst:.1%} from its target", stacklevel=2)
    return cells.select(*start.columns, F.least("weight", "most").alias("weight"))


def _place(key: Column, text: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the document alone."""
    return F.pmod(F.xxhash64(key, text, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = POWER, text: str = "text",
        key: str = "doc_id", source: str = "source", language: str = "lang", seed: int = 1, share: float = SHARE) -> DataFrame:
    """Gives each document its chance in a sample of the target mixture.

    Returns ``row`` (the input row), ``topic``, ``n_tokens``, ``probability`` and ``sampled``. The
    sample has about ``share`` of the tokens that have targets. A NULL source or language counts
    as an empty one. Texts without words have no tokens to weigh and are not sampled.
    """
    counted = saved(appended(docs, "n_tokens long, words binary", _word_counts, text).select("row", "found.*"), "mix-words")
    model = fit_topics(counted, seed=seed)
    # The texts stay out of the workers that tell topics.
    group = [F.coalesce(F.col(f"row.`{column}`").cast("string"), F.lit("")).alias(name) for column, name in ((source, "source"), (language, "lang"))]
    known = appended(counted.select(*group, "n_tokens", "words"), "topic int", lambda column: [_nearest(model, column)], "words")
    cells = known.groupBy("row.source", "row.lang", F.col("found.topic").cast("string").alias("topic")).agg(F.sum("row.n_tokens").alias("tokens"))
    cells = saved(rake(cells, targets, power, share), "mix-chances")
    total = cells.filter("weight > 0").agg(F.sum("tokens")).first()[0] or 0
    chances = cells.select(*DIMENSIONS, F.least(F.lit(1.0), F.col("weight") * share * total / F.col("tokens")).alias("probability"))
    found = counted.select("row", *group, "n_tokens", _topic(model)("words").cast("string").alias("topic"))
    joined = found.join(chances, list(DIMENSIONS), "left")
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    place = _place(F.col(f"row.`{key}`"), F.col(f"row.`{text}`"), seed)
    return joined.select("row", F.col("topic").cast("int").alias("topic"), "n_tokens", probability.alias("probability"),
                         (place < probability).alias("sampled"))
