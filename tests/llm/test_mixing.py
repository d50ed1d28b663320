"""Raking against a plain numpy version, and sampling by its chances. All rows are made up."""

import itertools

import numpy as np
import pytest

from clockfix.llm import mixing

CELLS = [(s, lang, t, 5 + 37 * i % 101) for i, (s, lang, t) in enumerate(itertools.product("abc", ("en", "", "fr"), "01"))]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")


def _raked(rows, wanted):
    weight = np.array([float(r[3]) for r in rows])
    for _ in range(300):
        for at, shares in enumerate(wanted):
            for value, share in shares.items():
                mine = np.array([r[at] == value for r in rows])
                weight[mine] *= share / weight[mine].sum()
    return weight


def _powers(rows, at):
    sums = {v: sum(r[3] ** mixing.POWER for r in rows if r[at] == v) for v in {r[at] for r in rows}}
    return {v: x / sum(sums.values()) for v, x in sums.items()}


@pytest.mark.parametrize("sources", [None, {"a": 0.6, "b": 0.3, "c": 0.1}])
def test_raking_agrees_with_numpy(spark, sources):
    found = mixing.rake(_frame(spark, CELLS), sources and {"source": sources}).collect()
    wanted = [sources or _powers(CELLS, 0), _powers(CELLS, 1), _powers(CELLS, 2)]
    truth = dict(zip([c[:3] for c in CELLS], _raked(CELLS, wanted)))
    assert len(found) == len(CELLS)
    for r in found:
        assert r.weight == pytest.approx(truth[r.source, r.lang, r.topic], rel=0.02)


def test_values_without_target_or_tokens_get_no_weight(spark):
    cells = _frame(spark, [("a", "en", "0", 10), ("b", "en", "0", 10), ("c", "en", "0", 0)])
    found = {r.source: r.weight for r in mixing.rake(cells, {"source": {"a": 1.0, "missing": 3.0}}).collect()}
    assert found == {"a": pytest.approx(1.0), "b": 0.0}
    assert mixing.rake(cells.limit(0)).count() == 0


def test_sample_moves_towards_equal_sources(spark):
    rows = [(i, "big" if i % 10 else "small", "en" if i % 3 else None, f"word{i % 7} other{i} text", 0.5) for i in range(3000)]
    rows += [(3001, None, None, None, None), (3002, "big", "en", "", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, probability double")
    found = mixing.mix(docs, {"source": {"big": 0.5, "small": 0.5}}).collect()
    assert len(found) == len(rows)
    drawn = [r.row.source for r in found if r.sampled]
    assert 0.35 < drawn.count("small") / len(drawn) < 0.65
    assert all(0 <= r.probability <= 1 for r in found)
    assert not any(r.sampled for r in found if r.row.doc_id > 3000)


def test_tiny_cell_does_not_shrink_the_sample(spark):
    cells = [(s, lang, t, 1_000_000 + 90_000 * i) for i, (s, lang, t) in enumerate(itertools.product("ab", ("en", "fr"), "01"))]
    found = mixing.rake(_frame(spark, [*cells, ("a", "odd", "0", 50)]), share=0.3).collect()
    total = sum(r.tokens for r in found)
    chance = {r.lang: r.weight * 0.3 * total / r.tokens for r in found}
    assert sum(r.weight for r in found) == pytest.approx(1, rel=0.01)
    assert chance["odd"] == pytest.approx(1, rel=0.01)
    assert 0.2 < min(chance.values()) and max(r.weight * 0.3 * total / r.tokens for r in found) < 1.001


def test_topics_are_fitted_on_all_rows(spark):
    names = [[f"{kind}{i}" for i in range(40)] for kind in ("sea", "law", "sun")]
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(names[i % 2], 30)) for i in range(2000)] + [" ".join(rng.choice(names[2], 30)) for _ in range(3)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = mixing.appended(docs, "n_tokens long, words binary", mixing._word_counts, "text").select("found.*")
    rarity, _ = mixing.fit_topics(counted)
    there = np.zeros(mixing.BUCKETS)
    for r in counted.collect():
        there[np.frombuffer(bytes(r.words), mixing._ENTRY)["bucket"]] += 1
    assert np.allclose(rarity, np.log((1 + len(texts)) / (1 + there)))
    again = mixing.fit_topics(counted.repartition(7))
    assert np.array_equal(again[1], mixing.fit_topics(counted)[1])
