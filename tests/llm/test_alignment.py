import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clockfix.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The quick brown fox's jumps over 12345 lazy dogs.", "", None, "  two  spaces\n\nand\ttabs ", "Überraschung für naïve Käufer 東京 🙂",
         "<|endoftext|> is plain text", "</s><s>", "a", " ", "x" * 3000, "ﬁ   ſ", "The quick brown fox", "The quick brown fox"]


@pytest.fixture(scope="module")
def plain():
    """Ids and their byte ranges, by the two libraries alone."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True

    def tokens(text):
        whole = " " + text
        a, places = first.encode(whole, add_special_tokens=False).ids, []
        sizes = [len(first.id_to_token(i)) for i in a]  # one letter for each byte
        b = second.encode(text)
        pieces = [second.id_to_piece(i) for i in b]
        parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(parts) != whole.encode():
            return [], []
        for ids, lengths in ((a, sizes), (b, list(map(len, parts)))):
            ends = np.cumsum(lengths).tolist()
            places.append(list(zip(ids, [0, *ends[:-1]], ends)))
        return places
    return tokens


def expected(texts, tokens):
    found, counts = [], Counter()
    for text in texts:
        a, b = tokens(text or "")
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts, groups = sorted({e for _, _, e in a} & {e for _, _, e in b}), []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)))
        found.append((len(a), len(b), ";".join(groups), links))
        counts.update(links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, groups.count("|"), len(links), groups, sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, groups, links in found], counts


def compare(spark, texts, tokens):
    rows = spark.createDataFrame([(i if i % 5 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = alignment.align(rows, *FILES).collect()
    wanted, _ = expected(texts, tokens)
    key = lambda r: (r[0] is not None, r)
    assert sorted(((r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found), key=key) == sorted(
        ((i if i % 5 else None, *w) for i, w in enumerate(wanted)), key=key)


def test_matches_all_overlaps_of_a_plain_version(spark, plain):
    compare(spark, TEXTS, plain)


def test_many_small_blocks(spark, plain):
    draw = random.Random(3)
    words = "the of and to in a is that for it as was with be by on not he his but".split()
    compare(spark, [" ".join(draw.choices(words, k=draw.randrange(40))) for _ in range(120)], plain)


def test_pair_counts(spark, plain):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {(r.a, r.b): (r.documents, r.links) for r in alignment.pairs(alignment.index(rows, *FILES, kept=F.length)).collect()}
    _, counts = expected(TEXTS, plain)
    assert {p: links for p, (_, links) in found.items()} == dict(counts)
    holding = Counter(p for t in TEXTS for p in {(i, j) for i, s, e in plain(t or "")[0] for j, u, f in plain(t or "")[1] if s < f and u < e})
    assert {p: documents for p, (documents, _) in found.items()} == dict(holding)


def test_bitmaps_of_rare_and_common_pairs():
    slots = np.arange(0, 60000, 7)
    keys = np.r_[(5 << 16) | slots, (9 << 16) | np.array([3, 65535])]
    times = np.r_[1 + slots % 4, 1, 1000]
    planes = [p for part in alignment._planes(keys, times) for p in part.to_pylist()]
    weight = lambda p: 1 << max(p["plane"] - 1, 0)
    assert sum(p["n"] * weight(p) for p in planes if p["pair"] == 5) == times[:-2].sum()
    assert sum(p["n"] * weight(p) for p in planes if p["pair"] == 9) == 1001
    assert {len(p["bits"]) for p in planes if p["pair"] == 5 and p["plane"] == 0} == {8192}


def test_long_gaps_and_an_empty_table(spark, plain):
    encode, _ = alignment.byte_level(FILES[0])
    text = "a" + " " * 2_000_000 + "b\n" * 5
    first = Tokenizer.from_file(FILES[0])
    assert encode([text]) == [first.encode(text).ids]
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
