"""Cut bytes and words against a search through every window."""

import random

import pytest

from clockfix.llm import passages, substrings

SCHEMA = "doc_id long, text string, spans string"


def _rows():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "été"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [text(n) for n in (14, 30, 60, 200)]
    texts = [text(rng.randrange(30)) + " " + rng.choice(shared) + rng.choice(["", "\n", " x"]) + text(rng.randrange(40)) for _ in range(60)]
    for _ in range(30):  # near copies
        words = texts[0].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, "short", "a" * 500, "a" * 300, "again and " * 40, shared[2], shared[2], shared[2] + shared[2]]
    rng.shuffle(texts)
    return [(i * 2 - 20, t, "clash") for i, t in enumerate(texts)]


def _covered(rows, span, within):
    """Marks by row; texts are lists of symbols."""
    seen, out = {}, {}
    for doc, symbols in sorted(rows.items()):
        gone, own = [False] * len(symbols), {}
        for i in range(len(symbols) - span + 1):
            window = tuple(symbols[i:i + span])
            if window in seen or within and window in own:
                gone[i:i + span] = [True] * span
            own[window] = 1
        seen |= own
        out[doc] = gone
    return out


@pytest.mark.parametrize("shard", [substrings.SHARD, 5])
def test_bytes_equal_a_search_through_all_windows(spark, monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD", shard)
    rows = _rows()
    wanted = _covered({i: (t or "").encode() for i, t, _ in rows}, 100, True)
    found = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        data, gone = (r.row.text or "").encode(), wanted[r.row.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(data), sum(gone))
        assert [i for s in r.spans for i in range(s["from"], s["to"])] == [i for i, g in enumerate(gone) if g]


def test_words_equal_a_search_through_all_windows(spark):
    rows = _rows()
    wanted = _covered({i: (t or "").split() for i, t, _ in rows}, 13, False)
    found = passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.kept == " ".join(w for w, g in zip((r.row.text or "").split(), wanted[r.row.doc_id]) if not g)


def test_empty_tables_repeated_rows_and_rows_without_id(spark):
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(5, long, ""), (5, long, ""), (None, long, ""), (5, "another text", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for module in (substrings, passages):
        assert module.remove_repeats(docs.limit(0)).count() == 0
        kept = {(r.row.doc_id, r.row.text): len(r.kept) for r in module.remove_repeats(docs).collect()}
        assert kept == {(5, long): len(long), (None, long): 0, (5, "another text"): 12}


@pytest.mark.parametrize("missing", [None, 7])
def test_many_rows_without_an_id_of_their_own(spark, missing):
    """Each text is compared on its own, however many rows have no id or the same one."""
    shared = "passage " + " ".join(f"word{i}" for i in range(30))
    rows = [(missing, f"<{i}> start of text {shared} end <{i}>", "") for i in range(3000)] + [(3, shared, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = {r.row.text: bytes(r.kept).decode() for r in substrings.remove_repeats(docs).collect()}
    assert len(cut) == 3001 and cut.pop(shared) == shared
    assert all(shared not in kept and kept[0] == "<" and kept[-1] == ">" for kept in cut.values())
    words = {r.row.text: r.kept for r in passages.remove_repeats(docs).collect()}
    assert all(kept == text.replace(shared + " ", "") for text, kept in words.items() if text != shared)


def test_long_windows(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(600))
    docs = spark.createDataFrame([(1, text, ""), (2, text, "")], SCHEMA)
    found = {r.row.doc_id: r.n_removed for r in substrings.remove_repeats(docs, length=400).collect()}
    assert found == {1: 0, 2: len(text)}
