from collections import Counter

import pytest

from clockfix.llm import sharding
from clockfix.llm.ranks import ranked

DOCS = "doc_id long, source string, text string, row string, shard int, slot int, tags map<string,int>"


def docs(spark, rows):
    return spark.createDataFrame([(i, source, text, "r", 9, 9, {"a": 1}) for i, source, text in rows], DOCS)


def placed(found):
    return sorted((r.shard, r.slot, r.row.doc_id, r.row.source or "", r.row.text or "") for r in found.collect())


def sample():
    hot = [(i, "web", f"page {i}") for i in range(400)]
    single = [(1000 + i, f"site{i}", "x") for i in range(300)]
    return hot + single + [(2000 + i, None, None) for i in range(90)] + [(None, "copies", "same")] * 213


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = sample()
    found = placed(sharding.interleave(docs(spark, rows), 8))
    assert Counter(r[2:] for r in found) == Counter((i, s or "", t or "") for i, s, t in rows)
    sizes = Counter(r[0] for r in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert [r[1] for r in found if r[0] == shard] == list(range(size))
        shares = Counter("single" if r[3].startswith("site") else r[3] for r in found if r[0] == shard)
        assert all(abs(shares[s] - n / 8) <= 3 for s, n in (("web", 400), ("", 90), ("copies", 213)))
        assert abs(shares["single"] - 300 / 8) <= 5


def test_shards_follow_rows_and_seed_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_STRETCH_ROWS", 50)
    rows = sample()
    first = placed(sharding.interleave(docs(spark, rows), 3))
    assert placed(sharding.interleave(docs(spark, rows[::-1]).repartition(7), 3)) == first
    assert placed(sharding.interleave(docs(spark, rows), 3, seed=5)) != first


def test_fractional_ranks_match_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_STRETCH_ROWS", 7)
    rows = [(i, "abc"[i % 7 % 3], str(i)) for i in range(100)]
    found = sorted(sharding.interleave(docs(spark, rows), 4).collect(), key=lambda r: (r.shard, r.slot))
    sizes, seen = Counter(s for _, s, _ in rows), Counter()
    starts = {s: [] for s in sizes}
    for at, r in enumerate(found):
        starts[r.row.source].append(at)
        seen[r.row.source] += 1
        # Sources advance together: none is ever more than a row ahead of its share of the way.
        assert all(abs(seen[s] - sizes[s] * (at + 1) / 100) < 2 for s in sizes)


def test_few_rows_and_none(spark):
    assert len(placed(sharding.interleave(docs(spark, [(1, "a", "x"), (1, "a", "x")]), 8))) == 2
    assert placed(sharding.interleave(docs(spark, []), 8)) == []
    with pytest.raises(ValueError):
        sharding.interleave(docs(spark, []), 0)


def test_written_shards_read_back_in_order(spark, scratch):
    found = sharding.write_shards(docs(spark, sample()), f"{scratch}/shards", 4)
    assert placed(found) == placed(sharding.interleave(docs(spark, sample()), 4))
    one = spark.read.parquet(f"{scratch}/shards/shard=2").select("slot", "_metadata.file_path", "_metadata.row_index").collect()
    for path in {r.file_path for r in one}:
        slots = [r.slot for r in sorted(one, key=lambda r: r.row_index) if r.file_path == path]
        assert slots == list(range(slots[0], slots[0] + len(slots)))
    assert sharding.write_shards(docs(spark, []), f"{scratch}/none", 4).count() == 0


def test_ranks_match_a_plain_sort(spark):
    rows = [(g, v) for g in ("a", None, "b") for v in (3, 1, None, 1, 2, 1)] * 5
    found = ranked(spark.createDataFrame(rows, "g string, v int").repartition(5), "g", ["v"]).collect()
    for g in ("a", None, "b"):
        mine = sorted((r.place, -1 if r.v is None else r.v) for r in found if r.g == g)
        assert [p for p, _ in mine] == list(range(30)) and {r.size for r in found} == {30}
        assert [v for _, v in mine] == sorted(v for _, v in mine)
