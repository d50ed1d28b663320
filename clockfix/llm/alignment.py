"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Each text is encoded by both. Where tokens of both end at the same byte, they close a group: the same
bytes in two spellings. Two tokens are linked where their bytes overlap.

Counts of linked pairs are kept as an inverted index. Documents are numbered in blocks, and each pair
has, per block, a bitmap of the documents that hold it; further planes hold the binary digits of how
often it is linked there beyond the first time. The bitmap's bits count documents, the weighted planes
count links, and sums over blocks give the corpus. A bitmap with few bits is a list of their positions.
The index then carries every pair's count back to the documents that hold the pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockfix.llm.shared import row_slices, saved, utf8

# How byte-level vocabularies split text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster encoder's pattern search fails on very long runs of white space.
_LONG_GAP = re.compile(r"\s{10000}")

# A block ends at this many documents, or at this many postings (about 50 MB in a Python worker).
_SLOT_BITS, _TOKEN_BITS = 16, 20
_BLOCK_ROWS = 1 << _SLOT_BITS
_BLOCK_POSTINGS = 1 << 21
# From here on a bitmap of a whole block takes less room than a list of positions.
_DENSE = _BLOCK_ROWS // 16
_SLICE_BYTES = 1 << 21

_POSTING = pa.struct([("pair", pa.int64()), ("plane", pa.int32()), ("bits", pa.binary()), ("n", pa.int32())])


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def byte_level(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """An encoder with a byte-level vocabulary file (JSON), and the bytes of each token."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    special = {i for token, i in vocabulary.items() if token.startswith("<|")}
    quick = tiktoken.Encoding("byte_level", pat_str=WORDS, special_tokens={},
                              mergeable_ranks={piece: i for piece, i in ranks.items() if i not in special})
    thorough = tokenizers.Tokenizer.from_file(path)
    thorough.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [thorough.encode(text, add_special_tokens=False).ids if _LONG_GAP.search(text) else quick.encode_ordinary(text)
                for text in texts]
    return encode, pieces


@lru_cache(maxsize=1)
def word_pieces(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """An encoder with a word-piece model file, and the bytes of each token."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return partial(model.encode, num_threads=1), pieces


@lru_cache(maxsize=1)
def _labels(n_a: int, n_b: int) -> np.ndarray:
    """Ids as text, each with what follows it within and at the end of its side of a group."""
    texts = [f"{i}{end}" for i in range(n_a) for end in ",|"] + [f"{i}{end}" for i in range(n_b) for end in ",;"]
    return np.array(texts, object)


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def aligned(texts: list[str | None], first, second) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Counts (tokens of both kinds, groups, links) and groups of each text, and every link as (text, pair)."""
    (encode_a, bytes_a), (encode_b, bytes_b) = first, second
    spaced = [" " + text if text else "" for text in texts]
    a, b = encode_a(spaced), encode_b([text or "" for text in texts])
    for i, text in enumerate(spaced):
        whole = text.encode()
        if b"".join([bytes_a[t] for t in a[i]]) != whole or b"".join([bytes_b[t] for t in b[i]]) != whole:
            spaced[i], a[i], b[i] = "", [], []
    sizes = np.cumsum([0, *[len(text.encode()) for text in spaced]])
    n_a, n_b = np.array(list(map(len, a)), np.int64), np.array(list(map(len, b)), np.int64)
    a, b = _flat(a), _flat(b)
    end_a = np.cumsum(np.fromiter(map(len, bytes_a), np.int64, len(bytes_a))[a])
    end_b = np.cumsum(np.fromiter(map(len, bytes_b), np.int64, len(bytes_b))[b])
    at_a, at_b = np.zeros(sizes[-1] + 1, bool), np.zeros(sizes[-1] + 1, bool)
    at_a[end_a] = at_b[end_b] = True
    shared = at_a & at_b
    # Every piece between two neighbouring ends is where exactly one pair of tokens overlaps.
    ends = np.flatnonzero(at_a | at_b)
    links = a[np.cumsum(at_a)[ends - 1]] << _TOKEN_BITS | b[np.cumsum(at_b)[ends - 1]]
    n_links = np.diff(np.searchsorted(ends, sizes, "right"))
    text = np.repeat(np.arange(len(texts)), n_links)

    groups = np.cumsum(shared)
    group_a, group_b = groups[end_a - 1], groups[end_b - 1]
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = a * 2 + shared[end_a]
    order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = (b + len(bytes_a)) * 2 + shared[end_b]
    labels, upto = _labels(len(bytes_a), len(bytes_b))[order], np.cumsum(np.r_[0, n_a + n_b])
    written = ["".join(labels[upto[i]:upto[i + 1]])[:-1] for i in range(len(texts))]
    n_groups = groups[sizes[1:]] - groups[sizes[:-1]]
    return [n_a, n_b, n_groups, n_links], written, text, links


def _bitmaps(keys: np.ndarray, plane: int) -> Iterator[pa.StructArray]:
    """One bitmap for each pair of the ordered postings ``keys`` (pair, document)."""
    pair, slot = keys >> _SLOT_BITS, (keys & (_BLOCK_ROWS - 1)).astype("<u2")
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    n = np.diff(np.r_[starts, len(pair)])
    dense = n >= _DENSE
    listed, full = slot[np.repeat(~dense, n)], np.zeros(_BLOCK_ROWS, bool)
    ends = np.cumsum(np.r_[0, 2 * n[~dense]]).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(listed.tobytes())])
    maps = []
    for start, size in zip(starts[dense], n[dense]):
        full[:] = False
        full[slot[start:start + size]] = True
        maps.append(np.packbits(full).tobytes())
    for chosen, bits in ((~dense, lists), (dense, pa.array(maps, pa.binary()))):
        yield pa.StructArray.from_arrays([pa.array(pair[starts[chosen]]), pa.array(np.full(chosen.sum(), plane, np.int32)), bits,
                                          pa.array(n[chosen].astype(np.int32))], names=["pair", "plane", "bits", "n"])


def _planes(keys: np.ndarray, times: np.ndarray) -> Iterator[pa.StructArray]:
    """The bitmaps of a block: plane 0 has each pair's documents, plane i the binary digit i - 1 of its further links."""
    order = np.argsort(keys)
    keys, further = keys[order], times[order] - 1
    yield from _bitmaps(keys, 0)
    for digit in range(int(further.max()).bit_length()):
        held = keys[further >> digit & 1 == 1]
        if len(held):
            yield from _bitmaps(held, digit + 1)


def _indexed(first: str, second: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one task: ``doc`` for every text, and ``posting`` for every bitmap of every block."""
    encoders = byte_level(first), word_pieces(second)
    block, slot, held, doc = TaskContext.get().partitionId() << 32, 0, [], None

    def rows(docs: pa.Array | None, postings: pa.Array | None) -> pa.RecordBatch:
        size = len(docs if postings is None else postings)
        docs = pa.nulls(size, doc) if docs is None else docs
        return pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), docs, pa.nulls(size, _POSTING) if postings is None
                                           else postings], names=["block", "doc", "posting"])

    def closed() -> Iterator[pa.RecordBatch]:
        keys, times = (np.concatenate(part) for part in zip(*held))
        if len(keys):
            yield from (rows(None, part) for part in _planes(keys, times) if len(part))

    for batch in batches:
        for low, high in row_slices(utf8(batch["text"])[1], _SLICE_BYTES):
            if held and (slot + high - low > _BLOCK_ROWS or sum(len(keys) for keys, _ in held) >= _BLOCK_POSTINGS):
                yield from closed()
                block, slot, held = block + 1, 0, []
            counts, groups, text, links = aligned(batch["text"][low:high].to_pylist(), *encoders)
            held.append(np.unique(links << _SLOT_BITS | (slot + text), return_counts=True))
            found = pa.StructArray.from_arrays(
                [pa.array(np.arange(slot, slot + high - low, dtype=np.int32)), batch["id"][low:high], *map(pa.array, counts),
                 pa.array(groups, pa.large_string()).cast(pa.string())], names=["slot", "id", "n_a", "n_b", "n_groups", "n_links", "groups"])
            doc = found.type
            yield rows(found, None)
            slot += high - low
    if held:
        yield from closed()


def index(docs: DataFrame, first: str, second: str, text: str = "text", key: str = "doc_id",
          kept: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """The saved index of all links: a row with ``doc`` for each document, one with ``posting`` for each bitmap.

    ``first`` is a byte-level vocabulary file, ``second`` a word-piece model; every executor must find both.
    Groups are written as ``a1,a2|b1;a3|b2,b3``, about three times as long as their text; ``kept`` says what
    to save of them.
    """
    source = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    doc = f"slot int, id {source.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string"
    found = source.mapInArrow(partial(_indexed, first, second),
                              f"block long, doc struct<{doc}>, posting struct<pair long, plane int, bits binary, n int>")
    fields = [F.col(f"doc.{name}") for name in ("slot", "id", "n_a", "n_b", "n_groups", "n_links")]
    short = F.when(F.col("doc").isNotNull(), F.struct(*fields, kept(F.col("doc.groups")).alias("groups")))
    return saved(found.select("block", short.alias("doc"), "posting"), "token-links")


def _times() -> Column:
    """How many links a bit of a posting's plane stands for."""
    return F.expr("shiftleft(1L, greatest(posting.plane - 1, 0))")


def pairs(links: DataFrame) -> DataFrame:
    """Every linked pair of tokens (a, b): its ``documents``, its ``links``, and whether no other a has more links with b."""
    counts = links.filter("posting is not null").groupBy("posting.pair").agg(
        F.sum(F.when(F.col("posting.plane") == 0, F.col("posting.n")).otherwise(0)).alias("documents"),
        F.sum(F.col("posting.n") * _times()).alias("links"))
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("pair", F.shiftright("pair", _TOKEN_BITS).cast("int").alias("a"),
                         F.col("pair").bitwiseAND(F.lit((1 << _TOKEN_BITS) - 1)).cast("int").alias("b"), "documents", "links").withColumn(
        "best", F.col("links") == most)


def _scores(postings: pa.Table) -> pa.Table:
    """Sums of one block's pair counts for each of its documents."""
    n, score, times = (postings[name].to_numpy() for name in ("n", "links", "times"))
    best, bits = postings["best"].to_numpy() * times, postings["bits"].combine_chunks()
    dense = n >= _DENSE
    slots = np.frombuffer(b"".join(bits.filter(pa.array(~dense)).to_pylist()), "<u2")
    total, top = np.zeros(_BLOCK_ROWS, np.int64), np.zeros(_BLOCK_ROWS, np.int64)
    np.add.at(total, slots, np.repeat((score * times)[~dense], n[~dense]))
    np.add.at(top, slots, np.repeat(best[~dense], n[~dense]))
    for i in np.flatnonzero(dense):
        held = np.unpackbits(np.frombuffer(bits[i].as_py(), np.uint8)).astype(np.int64)
        total += held * (score[i] * times[i])
        top += held * best[i]
    slot = np.flatnonzero(total)
    return pa.table({"block": np.full(len(slot), postings["block"][0].as_py()), "slot": slot.astype(np.int32),
                     "n_best": top[slot], "count_sum": total[slot]})


def align(docs: DataFrame, first: str, second: str, text: str = "text", key: str = "doc_id",
          kept: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the whole corpus.

    Returns one row per row of ``docs``: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (see
    ``index``), ``n_best`` (links of a b-token with the a-token it is linked with most, ties included) and
    ``count_sum`` (the sum of its links' counts). A text that is NULL or empty, or that a tokenizer does not
    keep byte by byte, has no tokens, so its counts are zero and its groups empty. Ids may be missing or
    repeated. An empty table gives an empty result.
    """
    links = index(docs, first, second, text, key, kept)
    scored = links.filter("posting is not null").select("block", "posting.*", _times().alias("times")).join(
        pairs(links).select("pair", "links", "best"), "pair").select("block", "bits", "n", "times", "links", "best")
    sums = scored.groupBy("block").applyInArrow(_scores, "block long, slot int, n_best long, count_sum long")
    found = links.filter("doc is not null").select("block", "doc.*").join(sums, ["block", "slot"], "left")
    return found.drop("block", "slot").fillna(0, ["n_best", "count_sum"])
