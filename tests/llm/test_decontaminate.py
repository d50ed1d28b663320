"""Benchmark matches against a search through every window."""

import random
import re

from clockfix.llm import decontaminate

DOCS, ITEMS = "doc_id long, text string, items string", "item_id string, text string"


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        other = _words(item_text)
        size = min(window, len(other))
        runs = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), hit, found - {None}


def _rows():
    rng = random.Random(4)
    vocabulary = ["Été", "x9", "THE", "of", "naïve", *(f"w{i}" for i in range(12))]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(str(i), text(rng.choice([3, 5, 12, 25]))) for i in range(12)] + [("empty", ""), ("null", None), (None, text(8)), ("0", text(9)), ("!", "?!")]
    docs = [text(rng.choice([0, 2, 40])) + rng.choice(items)[1].__str__().upper() + text(rng.choice([0, 3, 30])) for _ in range(60)]
    return list(enumerate([*docs, None, "", "...", items[0][1], items[0][1]])), items


def test_matches_equal_a_search_through_all_windows(spark, monkeypatch):
    docs, items = _rows()
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCS)
    for limit in (decontaminate.PASS_BYTES, 400):  # one pass, and many
        monkeypatch.setattr(decontaminate, "PASS_BYTES", limit)
        rows = decontaminate.find_matches(table, spark.createDataFrame(items, ITEMS), window=5).collect()
        assert len(rows) == len(docs)
        for r in rows:
            hit = [i for s in r.spans for i in range(s["from"], s["to"])]
            assert len(hit) == len(set(hit))
            assert (r.n_words, set(hit), set(r["items"])) == _expected(r.row.text, items, 5)
            assert len(set(r["items"])) == len(r["items"])


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "some text", "")], DOCS)
    assert decontaminate.find_matches(docs, none).first().spans == []
    assert decontaminate.find_matches(docs.limit(0), docs.selectExpr("doc_id as item_id", "text")).count() == 0
