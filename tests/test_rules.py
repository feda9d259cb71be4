"""Edge cases of the type check, CSV rules, state upsert, ordered scans and ids.

All frames, lines and keys below are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from heliotel.functions.numbers import csv_number, leading_number
from heliotel.operators import conform, signals
from heliotel.operators import history as hist
from heliotel.operators import state as st
from heliotel.operators.sequences import runs
from heliotel.sources import csv_lines as cl
from heliotel.sources.tables import read_catalog, read_table

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


@pytest.fixture(scope="module")
def cat(spark, sf001):
    return read_catalog(spark, sf001)


def frames(spark, rows, cols):
    schema = "seq bigint, received_at timestamp, source_id string, timestamp bigint, " + ", ".join(
        f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_type_reasons(spark, cat):
    nan = float("nan")
    df = frames(spark, [
        (1, T0, "a", 1000, 2.0, 1.0, 1.0),
        (2, T0, "a", 1001, 2.5, 1.0, 1.0),
        (3, T0, "a", 1002, 256.0, 2.0, 1.0),
        (4, T0, None, None, 1.0, 0.0, nan),
    ], ["fan_speed", "bps_fault", "speed"])
    out = {r["seq"]: r for r in conform.conform_types(df, cat).collect()}
    assert out[1]["errors"] == [] and out[1]["fan_speed"] == 2 and out[1]["bps_fault"] is True
    assert out[2]["errors"] == ["fan_speed:not_integer"]
    assert out[3]["errors"] == ["fan_speed:out_of_range", "bps_fault:not_boolean"]
    assert out[4]["errors"] == ["timestamp:missing", "speed:not_finite"] and out[4]["source_id"] == "latest"
    acc = conform.accepted_frames(df, cat, ["fan_speed"]).collect()
    assert [r["seq"] for r in acc] == [1]


def test_split_rejects_law(spark, sf001, cat):
    fr = read_table(spark, sf001, "telemetry_frames")
    acc, rej = conform.split_rejects(fr, cat)
    assert acc.count() + rej.count() == fr.select("seq").distinct().count()
    assert rej.filter(F.size("reasons") == 0).count() == 0


def test_range_check_bounds_inclusive(spark, cat):
    df = frames(spark, [(1, T0, "a", 1, 3.65), (2, T0, "a", 2, 3.66), (3, T0, "a", 3, None)], ["cell_group1_voltage"])
    typed = conform.accepted_frames(df, cat, ["cell_group1_voltage"])
    v = signals.range_check(typed, cat).collect()
    assert [(r["seq"], r["side"]) for r in v] == [(2, "above")]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_csv_typing(spark, cat):
    lines = lines_df(spark, [
        (1, 0, "timestamp, fan_speed ,driver_estop,driver_note\r"),
        (1, 1, "1000,2.00,1,ok\r"),
        (1, 2, "1001,2.5,0\r"),
        (1, 3, "1002,12abc,1,x,extra\r"),
        (1, 4, ",1,0\r"),
        (1, 5, "1004\r"),
        (1, 6, "\r"),
    ])
    files = spark.createDataFrame([(1, None, T0)], "file_id bigint, source_id string, received_at timestamp")
    t = {r["line_no"]: r for r in cl.typed_lines(lines, files, cat).collect()}
    assert sorted(t) == [1, 2, 3, 4, 5]
    assert t[1]["errors"] == [] and t[1]["fan_speed"] == 2 and t[1]["driver_eStop"] is True
    assert t[1]["source_id"] == "latest"
    assert t[2]["errors"] == ["fan_speed:not_integer"]
    assert t[3]["errors"] == ["fan_speed:not_number"]
    assert t[4]["errors"] == ["timestamp:missing"]
    assert t[5]["errors"] == [] and t[5]["fan_speed"] is None
    cells = cl.csv_ingest(lines).filter("line_no = 5").orderBy("column_pos").collect()
    assert [c["cell"] for c in cells] == ["1004", None, None, None]
    assert [c["column_name"] for c in cells] == ["timestamp", "fan_speed", "driver_estop", "driver_note"]
    res = {r["column_pos"]: r["status"] for r in cl.header_resolution(lines, cat).collect()}
    assert res == {1: "exact", 2: "exact", 3: "case", 4: "unknown"}


def test_leading_number(spark):
    vals = ["12abc", "2026-03-05", "0x10", " 1e3", ".5", "1e", "Infinity", "NaN", "true", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(leading_number(F.col("c"))).collect()]
    assert got[:7] == [12.0, 2026.0, 0.0, 1000.0, 0.5, 1.0, float("inf")]
    assert got[7:] == [None, None, None, None]


def test_csv_number(spark):
    df = spark.createDataFrame([(57.0,), (43.073512,), (None,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(csv_number("x")).collect()] == ["57", "43.07", "", "-2.50"]


def test_upsert_keeps_unsupplied_columns_and_later_arrival_wins(spark, cat):
    seed = spark.createDataFrame([("latest", 0, T0, 0.0, 100.0, 105.0)],
                                 "id string, timestamp bigint, updated_at timestamp, speed double, soc double, "
                                 "pack_voltage double")
    upd = frames(spark, [(1, T0, "latest", 5000, 7.0), (2, T0 + dt.timedelta(seconds=1), "latest", 10, 9.0),
                         (3, T0, "car-new", 1, 3.0)], ["speed"])
    typed = conform.accepted_frames(upd, cat, ["speed"])
    new = st.latest_upsert(seed, typed, cat, ["received_at", "seq"])
    rows = {r["id"]: r for r in new.collect()}
    assert rows["latest"]["speed"] == 9.0 and rows["latest"]["soc"] == 100.0
    assert rows["latest"]["pack_voltage"] == 105.0 and rows["latest"]["timestamp"] == 10
    assert st.latest_upsert(new, typed, cat, ["received_at", "seq"]).count() == 2


def test_every_write_is_a_change(spark, cat):
    seed = spark.createDataFrame([("latest", 0, T0, 0.0, 100.0)],
                                 "id string, timestamp bigint, updated_at timestamp, speed double, soc double")
    rows = [(1, T0, "latest", 5000, 7.0), (2, T0 + dt.timedelta(hours=1), "latest", 10, None),
            (3, T0, "car-new", 1, 3.0), (4, T0 + dt.timedelta(hours=2), "car-new", 2, None),
            (5, T0 + dt.timedelta(hours=2), "latest", 20, 9.0)]
    typed = conform.accepted_frames(frames(spark, rows + rows[:1], ["speed"]), cat, ["speed"], distinct=False)
    got = {r["seq"]: (r["id"], r["timestamp"], r["speed"], r["soc"], r["change"])
           for r in st.change_rows(seed, typed, cat).collect()}
    assert got == {1: ("latest", 5000, 7.0, 100.0, "update"), 2: ("latest", 10, 7.0, 100.0, "update"),
                   3: ("car-new", 1, 3.0, None, "insert"), 4: ("car-new", 2, 3.0, None, "update"),
                   5: ("latest", 20, 9.0, 100.0, "update")}


def test_csv_lines_take_decimals_by_column(spark, cat):
    state = spark.createDataFrame([("latest", 5, 43.0735125, 7.126)], "id string, timestamp bigint, lat double, speed double")
    header, lines = st.csv_lines(state, cat, column_decimals={"lat": 6})
    cells = dict(zip(header.split(","), lines.first()["line"].split(",")))
    assert (cells["lat"], cells["speed"]) == ("43.073513", "7.13")


def test_seed_if_absent_is_idempotent(spark):
    state = spark.createDataFrame([("latest", 5)], "id string, timestamp bigint")
    seed = spark.createDataFrame([("latest", 0), ("x", 0)], "id string, timestamp bigint")
    once = st.seed_if_absent(state, seed)
    twice = st.seed_if_absent(once, seed)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("latest", 5), ("x", 0)]


def test_runs_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", "latest"]:
        t = 0
        for i in range(400):
            t += rnd.choice([1, 1, 2, 50])
            rows.append((key, i, t, rnd.choice(["x", "y"]) if rnd.random() < 0.3 else "x"))
    df = spark.createDataFrame(rows, "k string, seq bigint, ts bigint, v string")
    got = {(r["k"], r["seq"]): r["run_no"] for r in runs(df, ["k"], ["ts", "seq"], "v", "ts", bucket_ms=20).collect()}
    for key in ["a", "b", "latest"]:
        seqs = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        n, prev = 0, None
        for r in seqs:
            if r[3] != prev:
                n += 1
            prev = r[3]
            assert got[(key, r[1])] == n


def test_dense_ids_in_chunks_equal_ids_at_once(spark):
    df = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i % 37)) for i in range(500)],
                               "seq bigint, received_at timestamp")
    whole = {r["seq"]: r["id"] for r in hist.assign_ids(df, 100).collect()}
    assert sorted(whole.values()) == list(range(101, 601))
    order = sorted(whole, key=lambda s: ((s % 37), s))
    assert [whole[s] for s in order] == list(range(101, 601))
    first = df.filter(F.col("received_at") < F.lit(T0 + dt.timedelta(seconds=20)))
    rest = df.filter(F.col("received_at") >= F.lit(T0 + dt.timedelta(seconds=20)))
    a = {r["seq"]: r["id"] for r in hist.assign_ids(first, 100).collect()}
    b = {r["seq"]: r["id"] for r in hist.assign_ids(rest, max(a.values())).collect()}
    assert {**a, **b} == whole


def test_history_read_without_limit_numbers_every_row(spark, sf001):
    h = read_table(spark, sf001, "telemetry_history")
    r = hist.history_read(h, None, None, None)
    assert r.count() == h.count()
    assert r.agg(F.min("position"), F.max("position")).first() == (1, h.count())


def test_catalog_from_json(spark, tmp_path):
    # A made-up three-signal catalog in the JSON layout: name -> [bytes, type, unit, min, max, "Cat;Sub"].
    p = tmp_path / "format.json"
    p.write_text('{"roof_load": [4, "float", "kg", 0, 35, "Body;Roof"], '
                 '"hatch_fault": [1, "bool", "", 0, 0, "Body;Hatch"], "roof_load_peak": [4, "float", "kg", 5, 35, "Body;Roof"]}')
    from heliotel.functions.catalog import Catalog, catalog_from_json
    cat = Catalog.from_table(catalog_from_json(spark, str(p)))
    assert cat.names == ["roof_load", "hatch_fault", "roof_load_peak"]
    assert [s.cls for s in cat.signals] == ["numeric", "fault", "numeric"]
    assert cat.by_name["hatch_fault"].unit is None and cat.by_name["roof_load"].category == "Body"
    assert cat.by_name["hatch_fault"].has_range is True and cat.by_name["roof_load"].nominal_max == 35.0


def test_a_steady_flag_leaves_two_readings_per_time_bucket(spark, cat):
    from heliotel.operators import episodes
    minute = 60_000
    rows = [(i, T0, "a", i * 1000, None if i % 3 == 0 else 1.0) for i in range(1, 1200)]  # two buckets of ten minutes
    typed = conform.accepted_frames(frames(spark, rows + rows[5:9], ["bps_fault"]), cat, ["bps_fault"], distinct=False)
    faults = [cat.by_name["bps_fault"]]
    edges = episodes.flag_edges(typed, faults, episodes.FRAME_ORDER, "timestamp").collect()
    assert sorted((r["timestamp"] // (10 * minute), r["ends"]) for r in edges) == [(0, False), (0, True), (1, False), (1, True)]
    assert [tuple(r) for r in episodes.flag_episodes(typed, faults, True).select("start_ts", "end_ts", "frames").collect()] == [(1000, 1_199_000, 800)]
