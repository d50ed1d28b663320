"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its byte n-grams, which are hashed to a fixed number of
buckets. The model is trained here by stochastic gradient descent on a bounded sample of labelled
rows; part of the sample calibrates the scores and the limit below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.llm.hashes import LOWER, byte_symbols, mixed, windows
from clockfix.llm.shared import appended, row_slices, utf8

BUCKETS = 4096
GRAMS = (2, 3, 4)
DIMENSIONS = 16
# Different labelled texts of each language that training reads at most, about; a text takes some 4 KB.
ROWS_PER_LANGUAGE = 500
# Share of right predictions on calibration rows that the rejection limit may lose.
LOST_SHARE = 0.001
_ROWS_AT_ONCE = 500
UNKNOWN = "und"

# Every byte that is no part of a letter counts as a gap between words.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 256)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS = _LETTERS[LOWER]


@dataclass(frozen=True)
class Model:
    """Bucket scores (buckets x languages), with the embeddings multiplied out."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.scores + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def subword_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Counts of hashed n-grams, one line per text; no n-gram crosses a text's end."""
    rows = len(ends) - 1
    counts = np.zeros(rows * BUCKETS, np.int64)
    symbols = byte_symbols(_LETTERS[data])
    row = np.repeat(np.arange(rows), np.diff(ends))
    for n in GRAMS:
        hashes = windows(symbols, n)
        whole = row[:len(hashes)] == row[n - 1:]
        buckets = (mixed(hashes[whole]) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount(row[:len(hashes)][whole] * BUCKETS + buckets, minlength=len(counts))
    return counts.reshape(rows, BUCKETS)


def _all_counts(column: pa.Array):
    """(rows, counts) for slices of a text column; a very long text is counted in pieces."""
    data, ends = utf8(column)
    for first, last in row_slices(ends):
        for at in range(first, last, _ROWS_AT_ONCE):
            to = min(at + _ROWS_AT_ONCE, last)
            if to - at > 1 or ends[to] - ends[at] <= 1 << 22:
                yield to - at, subword_counts(data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            else:
                cuts = np.r_[np.arange(ends[at], ends[to], 1 << 22), ends[to]]
                yield 1, sum(subword_counts(data[a:b], np.array([0, b - a])) for a, b in zip(cuts, cuts[1:]))


def _sample_shares(column: pa.Array) -> list[pa.Array]:
    """Buckets that occur in each text, and their shares in half precision."""
    where, share = [], []
    for _, counts in _all_counts(column):
        for line in _shares(counts) * BUCKETS:
            found = np.flatnonzero(line)
            where.append(found.astype("<u2").tobytes())
            share.append(line[found].astype("<f2").tobytes())
    return [pa.array(where, pa.binary()), pa.array(share, pa.binary())]


def train(labelled: DataFrame, text: str = "text", language: str = "lang", seed: int = 1) -> Model | None:
    """Fits the model on about ``ROWS_PER_LANGUAGE`` texts of every language, or all if there are fewer.

    Rows without a language or without a letter in the text are left out; returns None where no other
    row exists. Copies of a text count once, and which texts are drawn depends on their content alone.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not sizes:
        return None
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], ROWS_PER_LANGUAGE / max(1, r["texts"]))])
    drawn = rows.filter(place < share[F.col("lang")]).distinct()
    sample = appended(drawn, "where binary, share binary", _sample_shares, "text").select("row.lang", "found.*").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.where), bytes(r.share)))
    languages = tuple(sorted({r.lang for r in sample}))
    places = {name: i for i, name in enumerate(languages)}
    truth = np.array([places[r.lang] for r in sample])
    texts = [(np.frombuffer(r.where, "<u2"), np.frombuffer(r.share, "<f2")) for r in sample]
    return _fit(texts, truth, languages, seed) if languages else None


def _lines(texts: list[tuple[np.ndarray, np.ndarray]], some: np.ndarray) -> np.ndarray:
    """Shares of all buckets in some of the sampled texts."""
    out = np.zeros((len(some), BUCKETS), np.float32)
    for line, i in zip(out, some):
        where, share = texts[i]
        line[where] = share
    return out / BUCKETS


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) / np.maximum(1, counts.sum(axis=1, keepdims=True, dtype=np.float32))


def _fit(texts: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: tuple[str, ...], seed: int) -> Model:
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(truth))
    checks = order[:len(order) // 5]
    learn = order[len(order) // 5:]
    squares = sum((_lines(texts, order[at:at + _ROWS_AT_ONCE]) ** 2).sum(axis=0) for at in range(0, len(order), _ROWS_AT_ONCE))
    spread = np.sqrt(squares / len(texts)) + 1e-4  # frequent buckets would drown the others
    inner = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    outer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    epochs, size = 30, 32
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        rng.shuffle(learn)
        for at in range(0, len(learn), size):
            some = learn[at:at + size]
            x = _lines(texts, some) / spread / np.sqrt(BUCKETS)
            hidden = x @ inner
            miss = _softmax(hidden @ outer + bias)
            miss[np.arange(len(some)), truth[some]] -= 1
            miss /= len(some)
            back = miss @ outer.T
            outer -= rate * hidden.T @ miss
            bias -= rate * miss.sum(axis=0)
            inner -= rate * x.T @ back
    scores = (inner @ outer) / spread[:, None] / np.sqrt(BUCKETS)
    scores = scores.astype(np.float32)
    logits = [_lines(texts, checks[at:at + _ROWS_AT_ONCE]) @ scores + bias for at in range(0, len(checks), _ROWS_AT_ONCE)]
    model = Model(languages, scores, bias, 0.0)
    return _calibrated(model, np.concatenate(logits), truth[checks]) if logits else model


def _calibrated(model: Model, logits: np.ndarray, truth: np.ndarray) -> Model:
    """Scales the scores to the calibration rows' likelihood and sets the rejection limit."""
    loss = {s: -np.log(_softmax(s * logits)[np.arange(len(truth)), truth] + 1e-9).mean() for s in 2.0 ** np.arange(-3, 3.5, 0.5)}
    scale = min(loss, key=loss.get)
    chances = _softmax(scale * logits)
    right = chances.max(axis=1)[chances.argmax(axis=1) == truth]
    # Calibration rows are few, so the limit keeps half as much again below their lowest scores.
    least = float(np.quantile(right, LOST_SHARE)) / 2 if len(right) else 0.0
    return Model(model.languages, model.scores * np.float32(scale), model.bias * np.float32(scale), least)


def _predict(model: Model | None, column: pa.Array) -> list[pa.Array]:
    best, score = [], []
    if model is not None:
        for _, counts in _all_counts(column):
            chances = model.probabilities(_shares(counts))
            best += [model.languages[i] for i in chances.argmax(axis=1)]
            score += chances.max(axis=1).astype(float).tolist()
    else:
        best, score = [UNKNOWN] * len(column), [0.0] * len(column)
    return [pa.array(best, pa.string()), pa.array(score, pa.float64())]


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Predicts the language of each whole text: ``row`` (the input row), ``language``, ``score``, ``rejected``.

    A NULL text or one without any letter is "und" with score 0 and rejected, as is every text
    where nothing could be learned. Others get a learned language, and count as rejected where
    their calibrated score is below the model's limit.
    """
    found = appended(docs, "language string, score double", partial(_predict, model), text)
    known = F.coalesce(F.col(f"row.`{text}`").rlike("\\p{L}"), F.lit(False)) & (F.col("found.language") != UNKNOWN)
    least = model.least if model else 0.0
    return found.select("row", F.when(known, F.col("found.language")).otherwise(UNKNOWN).alias("language"),
                        F.when(known, F.col("found.score")).otherwise(0.0).alias("score"),
                        (~known | (F.col("found.score") < least)).alias("rejected"))
