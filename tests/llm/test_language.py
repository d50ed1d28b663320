"""Language prediction on texts that training never saw. All texts are made up."""

import random

from clockfix.llm import language

WORDS = {"aa": "kalo miro tesa lunapi sorake velu", "bb": "strumf grecht blonk zwurg pfand krisch", "cc": "été où çela naïf élève crêpe"}


def _text(lang, rng):
    return " ".join(rng.choices(WORDS[lang].split(), k=rng.randrange(5, 60)))


def test_held_out_accuracy_and_rejection(spark):
    rng = random.Random(8)
    rows = [(lang, _text(lang, rng)) for lang in WORDS for _ in range(120)]
    labelled = spark.createDataFrame([*rows, (None, "kalo"), ("bb", None), ("bb", "123 !")], "lang string, text string")
    model = language.train(labelled)
    assert model.languages == ("aa", "bb", "cc")
    tests = [(lang, _text(lang, rng), 0.5) for lang in WORDS for _ in range(60)]
    tests += [("und", None, 0.5), ("und", "", 0.5), ("und", "12 %% 34", 0.5), ("aa", "kalo miro " * 600_000, 0.5)]
    found = language.identify(spark.createDataFrame(tests, "truth string, text string, score double"), model).collect()
    assert len(found) == len(tests)
    assert sum(r.row.truth == r.language for r in found) >= 0.98 * len(tests)
    assert all(0 <= r.score <= 1 and r.rejected == (r.score < model.least or r.language == "und") for r in found)
    assert sum(r.rejected for r in found) <= 5


def test_rare_languages_and_copies(spark, monkeypatch):
    monkeypatch.setattr(language, "ROWS_PER_LANGUAGE", 40)
    rng = random.Random(9)
    drawn = []
    fit = language._fit
    monkeypatch.setattr(language, "_fit", lambda texts, truth, *more: drawn.append(truth) or fit(texts, truth, *more))
    rows = [("aa", _text("aa", rng)) for _ in range(3000)] + [("aa", "kalo miro tesa")] * 3000 + [("bb", _text("bb", rng)) for _ in range(30)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ("aa", "bb")
    assert 15 <= sum(drawn[0] == 0) <= 70 and sum(drawn[0] == 1) == 30


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "some text")], "lang string, text string")
    assert language.train(docs) is None
    row = language.identify(docs, None).first()
    assert (row.language, row.score, row.rejected) == ("und", 0.0, True)
    assert language.identify(docs.limit(0), None).count() == 0
