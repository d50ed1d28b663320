import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from clockfix.functions import clocks as C

NY = ZoneInfo("America/New_York")
UTC = dt.timezone.utc


def expected_ny(c: dt.datetime) -> dt.datetime:
    """New York reading with the repeated and the skipped hour taken as UTC-5."""
    later = c.replace(tzinfo=NY, fold=1)
    if later.astimezone(UTC).astimezone(NY).replace(tzinfo=None) != c:
        return (c + dt.timedelta(hours=5)).replace(tzinfo=UTC)
    return later.astimezone(UTC)


@pytest.mark.parametrize("text,clock", [
    ("2025-07-01T12:34:56.123Z", dt.datetime(2025, 7, 1, 12, 34, 56, 123000)),
    (" 2021-03-04T10:11:12.000Z", dt.datetime(2021, 3, 4, 10, 11, 12)),
    ("2021-03-04 10:11:12", dt.datetime(2021, 3, 4, 10, 11, 12)),
    ("2019-02-30T10:00:00.000Z", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2025", None),
    ("2025-07", None),
])
def test_parse_clock(spark, text, clock):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(C.parse_clock("t")).first()[0] == clock
    assert df.select(C.parse_clock(F.col("t"))).first()[0] == clock


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_readings_do_not_depend_on_session_zone(spark, zone):
    clocks = []
    for start in (dt.datetime(2024, 3, 9), dt.datetime(2025, 11, 1), dt.datetime(2006, 4, 1)):
        t = start
        while t < start + dt.timedelta(days=2):
            clocks.append(t)
            t += dt.timedelta(minutes=30)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c,) for c in clocks], "c timestamp_ntz")
        rows = df.select("c", F.unix_micros(C.ny_instant("c")).alias("ny"), F.unix_micros(C.utc_instant("c")).alias("u"),
                         C.ny_clock(C.ny_instant("c")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        assert r.ny == int(expected_ny(r.c).timestamp() * 1_000_000), r.c
        assert r.u == int(r.c.replace(tzinfo=UTC).timestamp() * 1_000_000)
        assert r.back == dt.datetime.fromtimestamp(r.ny / 1e6, NY).replace(tzinfo=None)


def test_dst_edges(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 1, 30),), (dt.datetime(2025, 3, 9, 2, 30),)], "c timestamp_ntz")
    got = [r[0] for r in df.select(C.utc_clock(C.ny_instant("c"))).collect()]
    assert got == [dt.datetime(2025, 11, 2, 6, 30), dt.datetime(2025, 3, 9, 7, 30)]


def test_zone_label(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 12), dt.datetime(2025, 7, 1, 16, tzinfo=UTC)),
                                (dt.datetime(2025, 7, 1, 16), dt.datetime(2025, 7, 1, 16, tzinfo=UTC)),
                                (dt.datetime(2025, 7, 1, 12, 7), dt.datetime(2025, 7, 1, 16, tzinfo=UTC)),
                                (None, dt.datetime(2025, 7, 1, 16, tzinfo=UTC))], "c timestamp_ntz, i timestamp")
    assert [r[0] for r in df.select(C.zone_label("c", "i", "x")).collect()] == ["eastern", "utc", "x", "x"]
