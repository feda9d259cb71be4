"""Streaming jobs over several micro-batches equal their batch counterparts, also after a restart."""

import time

import pytest
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS
from heliotel.plans import feed, streams, uploads
from heliotel.sources.tables import read_table
from heliotel.streaming import feed as sf


@pytest.fixture(scope="module")
def split_root(spark, sf001, tmp_path_factory):
    """A table folder whose feed and line tables are stored as three files each."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in ("signal_catalog", "telemetry_history", "telemetry_state", "upload_files"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    # Files land one after another in arrival order, as a live feed writes them.
    frames = read_table(spark, sf001, "telemetry_frames")
    cuts = frames.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    for lo, hi in zip([None] + cuts, cuts + [None]):
        part = frames.orderBy("received_at", "seq")
        part = part.filter(F.col("seq") > lo) if lo is not None else part
        part = part.filter(F.col("seq") <= hi) if hi is not None else part
        part.coalesce(1).write.mode("append").parquet(f"{root}/telemetry_frames.parquet")
        time.sleep(1.1)
    lines = read_table(spark, sf001, "upload_lines")
    for k in range(3):
        (lines.filter(F.col("file_id") % 3 == k).coalesce(1)
         .write.mode("append").parquet(f"{root}/upload_lines.parquet"))
        time.sleep(1.1)
    return root


def test_history_stream_equals_batch_load(spark, split_root, tmp_path):
    base = str(tmp_path / "store")
    got = streams.history_stream_append(spark, split_root, base, max_files=1)
    want = uploads.frames_history_load(spark, split_root, str(tmp_path / "batch"), load_id="B1")
    cols = ["seq", "source_id", "timestamp", *HISTORY_SIGNALS, "event_date"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    top = read_table(spark, split_root, "telemetry_history").agg(F.max("id")).first()[0]
    assert got.filter(F.col("id") <= top).count() == 0
    assert got.select("id").distinct().count() == got.count()
    again = streams.history_stream_append(spark, split_root, base, max_files=1)
    assert again.count() == got.count()


def test_range_alerts_stream_equals_batch(spark, split_root, tmp_path):
    got = streams.stream_range_alerts(spark, split_root, str(tmp_path / "alerts"), max_files=1)
    want = feed.range_check(spark, split_root)
    assert sorted(got.collect()) == sorted(want.collect())


def test_csv_stream_equals_batch_upload(spark, split_root, tmp_path):
    got = streams.stream_csv_ingest(spark, split_root, str(tmp_path / "csv"), max_files=1)
    want = uploads.csv_batch_upload(spark, split_root, str(tmp_path / "csvbatch"), load_id="B1")
    cols = ["file_id", "line_no", "source_id", "timestamp", *HISTORY_SIGNALS, "event_date"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_minute_rollup_emits_final_minutes_equal_to_batch(spark, split_root, tmp_path):
    base = str(tmp_path / "minutes")
    got = streams.stream_minute_rollup(spark, split_root, base, max_files=1)
    late = spark.read.schema(sf.MINUTE_FRAME_SCHEMA).parquet(f"{base}/late")
    pending = sf.latest_snapshot(spark, f"{base}/pending", 1000, sf.MINUTE_FRAME_SCHEMA)
    frames = read_table(spark, split_root, "telemetry_frames")
    from heliotel.operators import conform
    from heliotel.sources.tables import read_catalog
    acc = conform.accepted_frames(frames, read_catalog(spark, split_root), ["speed", "soc", "pack_power"])
    emitted = got.agg(F.sum("frames")).first()[0]
    assert emitted + late.count() + pending.count() == acc.count()
    want = (acc.join(late, "seq", "left_anti").withColumn("minute_start", F.col("timestamp") - F.pmod("timestamp", F.lit(60000)))
            .groupBy("source_id", "minute_start")
            .agg(F.count("*").alias("frames"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.max_by("soc", F.when(F.col("soc").isNotNull(), F.struct("timestamp", "seq"))).alias("last_soc"),
                 F.avg("pack_power").alias("avg_pack_power")))
    g = {(r["source_id"], r["minute_start"]): r for r in got.collect()}
    w = {(r["source_id"], r["minute_start"]): r for r in want.collect()}
    assert g and set(g) <= set(w)
    for k, r in g.items():
        assert r["frames"] == w[k]["frames"] and r["max_speed"] == w[k]["max_speed"]
        assert r["last_soc"] == w[k]["last_soc"]
        for c in ("avg_speed", "avg_pack_power"):
            assert (r[c] is None and w[k][c] is None) or abs(r[c] - w[k][c]) <= 1e-9 * max(1.0, abs(w[k][c]))


def test_fault_onsets_stream_equals_batch(spark, split_root, tmp_path):
    from heliotel.operators import conform, episodes
    from heliotel.sources.tables import read_catalog
    got = streams.stream_fault_onsets(spark, split_root, str(tmp_path / "onsets"), max_files=1)
    cat = read_catalog(spark, split_root)
    acc = conform.accepted_frames(read_table(spark, split_root, "telemetry_frames"), cat,
                                  [s.name for s in cat.faults])
    want = episodes.flag_onsets(acc, cat.faults)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_fault_onsets_do_not_depend_on_file_order(spark, sf001, tmp_path):
    root = str(tmp_path / "reversed")
    read_table(spark, sf001, "signal_catalog").write.parquet(f"{root}/signal_catalog.parquet")
    frames = read_table(spark, sf001, "telemetry_frames")
    for k in (2, 0, 1):  # interleaved and out of order
        frames.filter(F.col("seq") % 3 == k).coalesce(1).write.mode("append").parquet(f"{root}/telemetry_frames.parquet")
        time.sleep(1.1)
    got = streams.stream_fault_onsets(spark, root, str(tmp_path / "one"), max_files=1)
    want = streams.stream_fault_onsets(spark, root, str(tmp_path / "all"))
    assert want.count() > 0
    assert sorted(got.collect()) == sorted(want.collect())


def _csv_root(spark, sf001, root, parts):
    """Made-up upload lines, one file of the stream for each part, beside the shared tables."""
    for name in ("signal_catalog", "telemetry_history"):
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    files = [(k, f"car-{k}", f"log{k}.csv") for k in (1, 2, 3)]
    (spark.createDataFrame(files, "file_id long, source_id string, file_name string")
     .withColumn("received_at", F.lit("2026-03-01 00:00:00").cast("timestamp")).write.parquet(f"{root}/upload_files.parquet"))
    for part in parts:
        _land(spark, root, part)


def _land(spark, root, part):
    spark.createDataFrame(part, sf.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/upload_lines.parquet")
    time.sleep(1.1)


def test_csv_lines_may_arrive_before_their_header_and_in_any_order(spark, sf001, tmp_path):
    root, base = str(tmp_path / "root"), str(tmp_path / "store")
    _csv_root(spark, sf001, root, [
        [(1, 3, "3000,3"), (3, 1, "1000,1"), (3, 2, "2000,2")], [(1, 2, "2000,junk"), (2, 0, "timestamp,speed"), (2, 2, "2,2")],
        [(1, 0, "speed,timestamp"), (1, 1, "7,1000")], [(2, 1, "1,1"), (1, 4, "4,4000")]])
    got = streams.stream_csv_ingest(spark, root, base, max_files=1)
    want = uploads.csv_batch_upload(spark, root, str(tmp_path / "batch"), load_id="B")
    cols = ["file_id", "line_no", "source_id", "timestamp", *HISTORY_SIGNALS, "event_date"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted((r for r in want.select(*cols).collect() if r["file_id"] != 3), key=str)
    ids = {(r["file_id"], r["line_no"]): r["id"] for r in got.collect()}
    assert [k for k, _ in sorted(ids.items(), key=lambda i: i[1]) if k[0] == 1] == sorted(k for k in ids if k[0] == 1)
    top = read_table(spark, root, "telemetry_history").agg(F.max("id")).first()[0]
    assert len(set(ids.values())) == len(ids) and min(ids.values()) > top

    held = lambda: {(r["file_id"], r["line_no"]): r["reasons"] for r in spark.read.parquet(f"{base}/quarantine").collect()}
    missing = ["header:missing"]
    assert {k: v for k, v in held().items() if v == missing} == {(3, 1): missing, (3, 2): missing} and len(held()) > 2
    _land(spark, root, [(3, 0, "timestamp,speed")])
    again = streams.stream_csv_ingest(spark, root, base, max_files=1)
    assert again.filter("file_id = 3").count() == 2 and again.count() == len(ids) + 2 and missing not in held().values()


def test_streams_over_a_feed_without_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    for name in ("signal_catalog", "telemetry_history", "telemetry_frames", "upload_files", "upload_lines"):
        rows = read_table(spark, sf001, name)
        (rows if name in ("signal_catalog", "telemetry_history") else rows.limit(0)).write.parquet(f"{root}/{name}.parquet")
    assert streams.history_stream_append(spark, root, str(tmp_path / "a")).count() == 0
    assert streams.stream_csv_ingest(spark, root, str(tmp_path / "b")).count() == 0


def test_fault_onsets_keep_one_row_per_frame(spark, sf001, tmp_path):
    base = str(tmp_path / "onsets")
    streams.stream_fault_onsets(spark, sf001, base)
    kept = spark.read.parquet(f"{base}/_flag_frames")
    assert 0 < kept.count() <= read_table(spark, sf001, "telemetry_frames").count()
