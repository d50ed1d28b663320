"""Vector links against the cosine of every pair."""

import numpy as np
from pyspark.sql import functions as F

from clockfix.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, name string"


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VALUES", 16 * 150)
    monkeypatch.setattr(embeddings, "VECTORS_PER_LIST", 40)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 16))
    vectors[100:400] = vectors[0] + rng.normal(size=(300, 16)) * rng.uniform(0.05, 0.3, (300, 1))
    vectors[400:420] = vectors[7]
    vectors[420] = vectors[7] * 1e15
    vectors = vectors.astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = [(i * 2, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(5000 + i, v, "odd") for i, v in enumerate(odd)]
    rows += [(None, vectors[7].tolist(), "no id")]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    smallest = np.arange(len(unit))
    for _ in range(len(unit)):
        after = np.where(near, smallest, len(unit)).min(axis=1)
        if np.array_equal(after, smallest):
            break
        smallest = after
    found = embeddings.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = {2 * i: (int(near[i].sum()) - 1, 2 * int(smallest[i])) for i in range(len(unit))}
    wanted |= {5000 + i: (0, 5000 + i) for i in range(len(odd))} | {None: (0, None)}
    assert len(found) == len(rows)
    assert {r.id: (r.n_links, r.component) for r in found} == wanted


def test_links_along_main_directions_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_LIST", 40)
    rng = np.random.default_rng(3)
    spread = np.arange(1, 65) ** -1.5
    vectors = np.repeat(rng.normal(size=(500, 64)) * spread, 3, axis=0) + rng.normal(size=(1500, 64)) * spread * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.id: r.n_links for r in found} == dict(enumerate(near.tolist()))


def test_default_probes_find_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_LIST", 20)
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(200, 32)), 3, axis=0) + rng.normal(size=(600, 32)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= near[r.id] for r in found)
    assert sum(r.n_links for r in found) >= 0.98 * near.sum() > 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, "")], SCHEMA)
    assert embeddings.near_duplicates(docs).collect() == [(1, 0, 1)]
    assert embeddings.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_are_sent_to_blocks_not_to_every_list(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_LIST", 10)
    sent, save = {}, embeddings.saved

    def counted(df, purpose):
        table = save(df, purpose)
        blocks = F.size("near") if "near" in table.columns else F.lit(1)
        sent[purpose] = table.agg(F.sum(blocks)).first()[0]
        return table

    monkeypatch.setattr(embeddings, "saved", counted)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(500, 16)))]
    embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert 500 <= sent["vector-lists"] <= 500 * 6
