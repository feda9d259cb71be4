"""Fault context and car timeline against plain loops over rows that the tests make up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotel.functions.catalog import HISTORY_SIGNALS
from heliotel.operators import context, timeline
from heliotel.plans.timeline import UNSET_SCHEMA, car_timeline, timeline_sources
from heliotel.sources import sinks

MINUTE = 60_000


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(5)
    moments = sorted({(draw.choice("ab"), draw.randrange(-5, 3000) * 10_000) for _ in range(150)})
    lengths = [0, 1, 59_999, MINUTE, MINUTE + 1, 10 * MINUTE, 3 * 60 * MINUTE, 400 * 24 * 60 * MINUTE]
    intervals = []
    for k in range(300):
        start = draw.randrange(-100, 3000) * 10_000
        intervals.append((draw.choice("ab"), f"n{k % 9}", start, start + draw.choice(lengths)))
    return moments, intervals + intervals[:5]


def test_covering_equals_a_plain_loop(spark, made_up):
    moments, intervals = made_up
    got = context.covering(spark.createDataFrame(moments, "key string, at long"),
                           spark.createDataFrame(intervals, "key string, name string, start_ts long, end_ts long")).collect()
    want = {(k, at, name) for k, at in moments for of, name, low, high in intervals if k == of and low <= at <= high}
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_named_before_equals_a_plain_loop(spark, made_up):
    moments, intervals = made_up
    events = [(k, name, start + d) for k, name, start, _ in intervals for d in (0, 1, MINUTE)]
    got = context.named_before(spark.createDataFrame(moments, "key string, at long"),
                               spark.createDataFrame(events, "key string, name string, timestamp long"), 10 * MINUTE).collect()
    want = {(k, at, name) for k, at in moments for of, name, t in events if k == of and at - 10 * MINUTE <= t < at}
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_readings_before_equals_a_plain_loop(spark, made_up):
    draw = random.Random(6)
    moments = made_up[0]
    rows = [(draw.choice("ab"), draw.randrange(-5, 3000) * 10_000 + draw.choice([0, 0, 1]), n - 300, draw.choice([None, float(n)])) for n in range(900)]
    got = context.readings_before(spark.createDataFrame(moments, "key string, at long"),
                                  spark.createDataFrame(rows, "key string, timestamp long, seq long, speed double"), ["speed"], MINUTE).collect()
    for key, at, speed in got:
        near = [(t, seq, v) for k, t, seq, v in rows if k == key and at - MINUTE <= t <= at and v is not None]
        assert speed == (max(near)[2] if near else None)
    assert len(got) == len(moments)


def test_order_numbers_sort_like_tuples(spark):
    big = 2 ** 63 - 1
    rows = [(t, r, i) for t in (None, -1, 0, 1_772_000_000_000_000) for r in (0, 2) for i in (-big - 1, -1, 0, big)]
    df = spark.createDataFrame(rows, "t long, r int, i long")
    got = [tuple(r) for r in df.orderBy(timeline.order_number(F.col("t"), F.col("r"), F.col("i"))).collect()]
    assert got == rows


def test_timeline_takes_the_last_arrival_of_each_signal(spark):
    rest = [None] * (len(HISTORY_SIGNALS) - 2)
    t = timeline.CLOCK_SET_MS
    schema = "source_id string, timestamp long, " + ", ".join(f"{s} double" for s in HISTORY_SIGNALS) + ", came timestamp, id long"
    moment = lambda n: dt.datetime(2026, 1, n)
    rows = lambda *r: spark.createDataFrame([(k, t, speed, soc, *rest, came, i) for k, speed, soc, came, i in r], schema)
    history = timeline.from_source(rows((" Car ", 1.0, 10.0, moment(3), 1), ("car", 2.0, None, moment(3), 2), (None, 5.0, None, None, 3)), "history", F.col("came"), F.col("id"))
    feed = timeline.from_source(rows(("CAR", None, 11.0, moment(3), -9), ("latest", 6.0, None, None, -9)), "feed", F.col("came"), F.col("id"))
    got = {r["source_id"]: r for r in timeline.merge_sources(history.unionByName(feed)).collect()}
    assert (got["car"]["speed"], got["car"]["soc"], got["car"]["merged"], got["car"]["origins"]) == (2.0, 11.0, 3, ["feed", "history"])
    assert (got["latest"]["speed"], got["latest"]["merged"]) == (6.0, 2)


def test_timeline_accounts_for_every_row(spark, sf001, sf01, tmp_path):
    base = str(tmp_path)
    car_timeline(spark, sf01, base, "A")
    rows = car_timeline(spark, sf001, base, "A")
    unset = sinks.read_load_table(spark, f"{base}/unset_clocks", T.StructType.fromDDL(UNSET_SCHEMA))
    total = lambda df: df.agg(F.coalesce(F.sum("merged"), F.lit(0))).first()[0]
    assert total(rows) + total(unset) == total(timeline_sources(spark, sf001))
    assert unset.filter(F.col("timestamp") >= timeline.CLOCK_SET_MS).count() == 0
    assert rows.select("source_id", "timestamp").distinct().count() == rows.count()


def test_timeline_writes_a_date_in_one_place(spark, sf001, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # else so few rows are one task in any case
    try:
        car_timeline(spark, sf001, str(tmp_path), "a")
    finally:
        spark.conf.set(setting, before)
    files = [len(list(day.rglob("*.parquet"))) for day in (tmp_path / "timeline").glob("event_date=*")]
    assert files and set(files) == {1}, files
