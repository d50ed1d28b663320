"""Near-duplicate vectors by product quantisation.

A coarse k-means splits unit vectors into inverted lists; what is left of each vector is coded in
subspaces. A query looks up its product with each code in small tables, and only vectors that may
lie within reach are compared exactly. The product may err by no more than the coding error allows,
which is known for each vector, so this cut loses no link. A list is searched if the query is near
enough to its border for a linked vector to lie beyond it, in whatever direction the two differ, so
this cut loses no link either.

Neighbouring lists share a block, and a task compares two blocks. A vector is thus copied once for
each block it may have links in, not for each list, and blocks are as large as a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.shared import components, dropped, joined_roots, saved

# Vectors that the lists and codes are fitted on at most, about.
SAMPLE_ROWS = 20_000
VECTORS_PER_LIST = 512
MOST_LISTS = 2048
SUBSPACES = 8
CODES = 256
# Blocks at least, so that small tables keep several tasks busy.
LEAST_BLOCKS = 6
# Numbers that the vectors of one block hold at most, about; a task holds two blocks.
BLOCK_VALUES = 1 << 23
_QUERIES_AT_ONCE = 256
_ROWS_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Index:
    """List centres, the first list of each group of neighbours, code words by subspace, and the least cosine of a link."""

    centres: np.ndarray
    groups: np.ndarray
    codes: list[np.ndarray]
    cosine: float

    @property
    def reach(self) -> float:
        return float(np.sqrt(max(0.0, 2 - 2 * self.cosine))) + 1e-6

    def within_reach(self, far: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which lists may hold a vector linked to each query, by its squared distances to the centres and its own list."""
        gaps = np.sqrt(np.maximum(0, _squares(self.centres[own], self.centres)))
        return far - far[np.arange(len(own)), own][:, None] <= 2 * self.reach * gaps + 1e-9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(points[order], first, axis=0)
        centres = centres.copy()
        centres[used] = sums / np.diff(np.r_[first, len(points)])[:, None]
    return centres


def _neighbours(centres: np.ndarray, weights: np.ndarray, some: np.ndarray, n: int) -> list[np.ndarray]:
    """The lists ``some`` in ``n`` groups of neighbours, at most, that hold about as many vectors each."""
    if n < 2 or len(some) < 2:
        return [some]
    apart = centres[some] - centres[some].mean(axis=0)
    some = some[np.argsort(apart @ np.linalg.svd(apart, full_matrices=False)[2][0], kind="stable")]
    share = np.cumsum(weights[some]) / weights[some].sum()
    cut = int(np.abs(share[:-1] - n // 2 / n).argmin()) + 1
    return _neighbours(centres, weights, some[:cut], n // 2) + _neighbours(centres, weights, some[cut:], n - n // 2)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit(points: DataFrame, size: int, blocks: int, cosine: float, seed: int = 1) -> Index | None:
    """Fits lists, in groups for ``blocks`` blocks, and codes on a bounded sample of the ``size`` points (name, vector)."""
    drawn = points.filter(F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30) < SAMPLE_ROWS / max(1, size))
    sample = drawn.select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = points.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return None
    vectors = _unit(_matrix(sample))
    vectors = vectors[np.lexsort(vectors.T)]
    rng = np.random.default_rng(seed)
    centres = _means(vectors, max(1, min(MOST_LISTS, size // VECTORS_PER_LIST, len(vectors) // 8)), rng)
    nearest = _squares(vectors, centres).argmin(axis=1)
    rest = vectors - centres[nearest]
    groups = _neighbours(centres, np.bincount(nearest, minlength=len(centres)) + 1, np.arange(len(centres)), blocks)
    return Index(centres[np.concatenate(groups)], np.cumsum([0] + [len(g) for g in groups[:-1]]),
                 [_means(part, CODES, rng) for part in np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)], cosine)


def _placed(index: Index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's list, the group of it, and all groups that may hold a vector within reach."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            some = batch.slice(at, _ROWS_AT_ONCE)
            far = _squares(_unit(_matrix(some["vector"])), index.centres)
            home = far.argmin(axis=1)
            near = np.logical_or.reduceat(index.within_reach(far, home), index.groups, axis=1)
            ends = np.cumsum(np.r_[0, near.sum(axis=1)])
            yield pa.RecordBatch.from_arrays([
                *some.columns, pa.array(home.astype(np.int32)),
                pa.array((np.searchsorted(index.groups, home, "right") - 1).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.nonzero(near)[1].astype(np.int32)))],
                names=[*some.schema.names, "home", "group", "near"])


def _coded(index: Index, vectors: np.ndarray, home: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The code of each vector in each subspace, and the least product with its coded form that a linked query has."""
    centre = index.centres[home]
    rest = _unit(vectors) - centre
    widths = np.cumsum([0] + [words.shape[1] for words in index.codes])
    codes = [_squares(rest[:, a:b], words).argmin(axis=1) for a, b, words in zip(widths, widths[1:], index.codes)]
    coded = np.concatenate([words[c] for words, c in zip(index.codes, codes)], axis=1)
    most = index.reach + np.linalg.norm(rest - coded, axis=1)
    # Products are added up in single precision, which errs by far less than the last term.
    return codes, ((1 + ((centre + coded) ** 2).sum(axis=1) - most ** 2) / 2 - 1e-5).astype(np.float32)


def _compare(index: Index, cell: pa.Table) -> pa.Table:
    """Links between two blocks, or within one: their numbers, and a root for each vector."""
    name, copies, home, block = (cell[c].to_numpy() for c in ("name", "copies", "home", "block"))
    vectors = _matrix(cell["vector"].combine_chunks())
    order = np.argsort(home, kind="stable")
    first, second = cell["a"][0].as_py(), cell["b"][0].as_py()
    asking, rows = order[block[order] == first], order[block[order] == second]
    links, root = np.zeros(len(name)), np.arange(len(name))
    found = [_coded(index, vectors[some], home[some]) for some in np.array_split(rows, len(rows) // _ROWS_AT_ONCE + 1)]
    codes, least = [np.concatenate(c) for c in zip(*(c for c, _ in found))], np.concatenate([x for _, x in found])
    widths = np.cumsum([0] + [words.shape[1] for words in index.codes])
    lengths = (index.centres ** 2).sum(axis=1)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(asking), _QUERIES_AT_ONCE):
        some = asking[at:at + _QUERIES_AT_ONCE]
        query = _unit(vectors[some])
        products = index.centres @ query.T
        lists = index.within_reach(1 + lengths - 2 * products.T, home[some]).any(axis=0)
        tables = [products.astype(np.float32)] + [
            (words @ query[:, a:b].T).astype(np.float32) for a, b, words in zip(widths, widths[1:], index.codes)]
        # Within a block each pair is met once, by the vector that comes first.
        start = at if first == second else 0
        left = np.flatnonzero(lists[home[rows[start:]]]) + start
        for begin in range(0, len(left), _ROWS_AT_ONCE):
            maybe = left[begin:begin + _ROWS_AT_ONCE]
            sums = tables[0][home[rows[maybe]]]
            for table, code in zip(tables[1:], codes):
                sums += table[code[maybe]]
            maybe = maybe[(sums >= least[maybe][:, None]).any(axis=1)]
            near = query @ _unit(vectors[rows[maybe]]).T >= index.cosine if len(maybe) else np.zeros((len(some), 0), bool)
            if first == second:
                near &= maybe > np.arange(at, at + len(some))[:, None]
            if not near.any():
                continue
            there = rows[maybe]
            links[some] += near @ copies[there].astype(float)
            links[there] += copies[some].astype(float) @ near
            i, j = np.nonzero(near & (root[some][:, None] != root[there]))
            ends.append((some[i], there[j]))
            if sum(len(x) for x, _ in ends) > _PAIRS_AT_ONCE:
                root, ends = joined_roots(root, *map(np.concatenate, zip(*ends))), []
    if ends:
        root = joined_roots(root, *map(np.concatenate, zip(*ends)))
    linked = links > 0
    return pa.table({"name": name[linked], "links": links[linked].astype(np.int64), "root": name[root[linked]]})


def near_duplicates(rows: DataFrame, cosine: float = 0.95, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Links vectors whose cosine is at least ``cosine``, in double precision.

    Returns one row (id, n_links, component) per input row: the number of other rows linked directly,
    and the smallest id reached through links, its own included. Vectors that are NULL, zero, or hold
    a NULL, NaN or infinite component link with nothing, and neither do rows without an id. Shorter
    vectors are read as if they ended in zeros.
    """
    kind = "array<float>" if dict(rows.dtypes)[vector] == "array<float>" else "array<double>"
    column = F.col(vector).cast(kind)
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.when(F.coalesce(sound, F.lit(False)), column).alias("vector"))
    name = F.when(F.col("id").isNotNull(), F.xxhash64("vector"))
    usable = rows.filter("id is not null and vector is not null")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")).cast(kind))
    points = saved(usable.groupBy(name.alias("name")).agg(
        F.first(padded).alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least")), "vectors")
    size, most = points.count(), max(1, BLOCK_VALUES // width)
    index = fit(points, size, max(LEAST_BLOCKS, -(-size // most)), cosine)
    if index is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    placed = saved(points.select("name", "copies", "least", "vector").mapInArrow(partial(_placed, index), (
        f"name long, copies long, least long, vector {kind}, home int, group int, near array<int>")), "vector-lists")
    dropped(points)
    # Blocks are numbered through; a group much larger than the others has several.
    most = min(most, -(-3 * size // (2 * len(index.groups))))
    sizes = dict(placed.groupBy("group").count().collect())
    ends = np.cumsum([0] + [max(1, -(-sizes.get(g, 0) // most)) for g in range(len(index.groups))]).tolist()
    first = lambda group: F.get(F.array(*map(F.lit, ends)), group)
    group = F.col("group")
    block = first(group) + F.pmod(F.xxhash64("name"), first(group + 1) - first(group)).cast("int")
    others = F.flatten(F.transform("near", lambda g: F.sequence(first(g), first(g + 1) - 1)))
    cells = placed.select("home", "name", "copies", "vector", block.alias("block"), F.explode(others).alias("other")).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "home", "name", "copies", "vector")
    found = saved(cells.repartitionByRange(ends[-1] * (ends[-1] + 1) // 2, "a", "b").groupBy("a", "b").applyInArrow(
        lambda cell: _compare(index, cell), "name long, links long, root long"), "vector-links")
    counts = found.groupBy("name").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("name").alias("a"), F.col("root").alias("b")))
    named = placed.select("name", "copies", "least").join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn(
        "component", F.coalesce("component", "name"))
    least = named.groupBy("component").agg(F.min("least").alias("smallest"))
    known = saved(named.join(saved(least, "vector-components"), "component").join(counts, "name", "left").select(
        "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "smallest"), "vector-results")
    return rows.select("id", F.when(F.col("vector").isNotNull(), name).alias("name")).join(known, "name", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component"))
