import datetime as dt

from clockfix.sources.tables import SGML_LOG_SCHEMA
from clockfix.streaming.compaction import append_observations, compact_observations

UTC = dt.timezone.utc


def batch(spark, accs):
    rows = [(a, 1, None, "u", dt.datetime(2026, 9, 1, tzinfo=UTC), None, None, None, None,
             "HTTPError: HTTP Error 404: Not Found", "network") for a in accs]
    return spark.createDataFrame(rows, SGML_LOG_SCHEMA)


def test_compaction_keeps_every_row_once(spark, scratch):
    shards, log, ckpt = f"{scratch}/shards", f"{scratch}/log", f"{scratch}/ckpt"
    append_observations(batch(spark, ["A", "A", "B"]), shards)
    first = compact_observations(spark, shards, log, ckpt)
    assert sorted(r.accession_number for r in first.collect()) == ["A", "A", "B"]
    append_observations(batch(spark, ["C"]), shards)
    again = compact_observations(spark, shards, log, ckpt)
    assert sorted(r.accession_number for r in again.collect()) == ["A", "A", "B", "C"]
    restarted = compact_observations(spark, shards, log, ckpt)
    assert restarted.count() == 4
