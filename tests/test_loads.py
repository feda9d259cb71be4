"""Loads into history are idempotent per load id and report what they did."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from heliotel.functions.catalog import history_schema
from heliotel.operators import conform
from heliotel.plans import uploads
from heliotel.sources import sinks
from heliotel.sources.loads import LoadLog
from heliotel.sources.tables import event_date, read_catalog, read_table


def test_frames_load_rerun_appends_nothing_twice(spark, sf001, tmp_path):
    base = str(tmp_path / "store")
    first = uploads.frames_history_load(spark, sf001, base, load_id="L1")
    n = first.count()
    uploads.frames_history_load(spark, sf001, base, load_id="L1")
    stored = sinks.read_load_table(spark, f"{base}/telemetry_history", history_schema())
    assert stored.count() == n
    assert stored.select("id").distinct().count() == n
    q = sinks.read_load_table(spark, f"{base}/quarantine", sinks.QUARANTINE_SCHEMA)
    assert q.count() == conform.split_rejects(read_table(spark, sf001, "telemetry_frames"),
                                              read_catalog(spark, sf001))[1].count()
    assert q.filter(F.size("reasons") == 0).count() == 0


def test_csv_load_rerun_and_report(spark, sf001, tmp_path):
    base = str(tmp_path / "csv")
    rows = uploads.csv_batch_upload(spark, sf001, base, load_id="C1").count()
    uploads.csv_batch_upload(spark, sf001, base, load_id="C1")
    stored = sinks.read_load_table(spark, f"{base}/telemetry_history", history_schema())
    assert stored.count() == rows
    report = sinks.read_load_table(spark, f"{base}/ingest_report", sinks.REPORT_SCHEMA)
    summary = uploads.ingest_summary(spark, sf001)
    got = sorted((r["file_id"], r["loaded"], r["accepted"], r["failed"]) for r in report.collect())
    want = sorted((r["file_id"], r["loaded"], r["accepted"], r["failed"]) for r in summary.collect())
    assert got == want
    assert sum(r[2] for r in got) == rows


def test_csv_files_on_disk_load_into_history(spark, sf001, tmp_path):
    # Two made-up drive logs: CRLF endings, a mixed-case header, a junk cell and a short line.
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "a.csv").write_bytes(b"timestamp,speed,SOC\r\n1000,1.50,80\r\n2000,12abc,79\r\n3000,2\r\n")
    (logs / "b.csv").write_bytes(b"timestamp,speed\n4000,3\n")
    hist = str(tmp_path / "history")
    rows = uploads.load_csv_files(spark, str(logs), sf001, hist, str(tmp_path / "store"), "F1", "car-x")
    got = sorted((r["timestamp"], r["speed"], r["soc"], r["source_id"]) for r in rows.collect())
    assert got == [(1000, 1.5, 80.0, "car-x"), (3000, 2.0, None, "car-x"), (4000, 3.0, None, "car-x")]
    assert sorted(r["id"] for r in rows.collect()) == [1, 2, 3]
    q = spark.read.parquet(str(tmp_path / "store" / "quarantine")).collect()
    assert [(r["line"], r["reasons"]) for r in q] == [("2000,12abc,79\r", ["speed:not_number"])]
    again = uploads.load_csv_files(spark, str(logs), sf001, hist, str(tmp_path / "store"), "F1", "car-x")
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3]
    assert sinks.read_load_table(spark, hist, history_schema()).count() == 3


def test_two_loads_share_a_store_with_unique_ids(spark, sf001, tmp_path):
    base = str(tmp_path / "store")
    uploads.csv_batch_upload(spark, sf001, base, load_id="C1")
    uploads.frames_history_load(spark, sf001, base, load_id="L1")
    stored = sinks.read_load_table(spark, f"{base}/telemetry_history", history_schema())
    assert stored.select("id").distinct().count() == stored.count()
    with pytest.raises(ValueError):
        uploads.frames_history_load(spark, sf001, base)


def test_one_bad_cell_is_quarantined_alone(spark, sf001, tmp_path):
    # Made-up log: a number followed by a next-line character (U+0085), and a line ending in two carriage returns.
    (tmp_path / "a.csv").write_bytes("timestamp,speed\n1000,12\u0085\n2000,5\n3000,6\r\r\n".encode())
    rows = uploads.load_csv_files(spark, str(tmp_path / "a.csv"), sf001, str(tmp_path / "history"), str(tmp_path / "store"), "F1")
    assert [(r["timestamp"], r["speed"]) for r in rows.collect()] == [(2000, 5.0)]
    assert spark.read.parquet(str(tmp_path / "store" / "quarantine")).count() == 2


def test_dates_do_not_follow_the_session_time_zone(spark):
    kept = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert str(spark.range(1).select(event_date(F.lit(1000))).first()[0]) == "1970-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)


def _visible(spark, base):
    read = lambda name, schema: sinks.read_load_table(spark, f"{base}/{name}", schema)
    return (read("telemetry_history", history_schema()), read("quarantine", sinks.QUARANTINE_SCHEMA), read("ingest_report", sinks.REPORT_SCHEMA))


def _upload(spark, lines, base, load_id, catalog):
    """Load made-up lines (file_id, line_no, line) of car-x."""
    lines = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    files = lines.select("file_id").distinct().selectExpr("file_id", "'car-x' source_id", "timestamp'2026-03-01 00:00:00' received_at")
    none = spark.createDataFrame([], "id bigint")
    return uploads.load_csv_lines(spark, lines, files, catalog, none, f"{base}/telemetry_history", f"{base}/quarantine", load_id, f"{base}/ingest_report")


def test_rerun_with_fewer_dates_or_no_rows_leaves_no_old_row(spark, sf001, tmp_path):
    base, catalog, day = str(tmp_path / "store"), read_catalog(spark, sf001), 86_400_000
    head = (1, 0, "timestamp,speed")
    _upload(spark, [head, (1, 1, f"{day},1"), (1, 2, f"{2 * day},2"), (1, 3, f"{3 * day},junk")], base, "A", catalog)
    _upload(spark, [head, (1, 1, f"{day},9")], base, "B", catalog)
    _upload(spark, [head, (1, 1, f"{day},junk"), (1, 2, f"{2 * day},5")], base, "A", catalog)
    history, quarantine, report = _visible(spark, base)
    assert sorted((r["load_id"], r["timestamp"], r["speed"]) for r in history.collect()) == [("A", 2 * day, 5.0), ("B", day, 9.0)]
    assert [(r["line_no"], r["load_id"]) for r in quarantine.collect()] == [(1, "A")]
    assert sorted((r["load_id"], r["loaded"], r["failed"]) for r in report.collect()) == [("A", 2, 1), ("B", 1, 0)]
    _upload(spark, [head], base, "A", catalog)
    history, quarantine, _ = _visible(spark, base)
    assert [r["load_id"] for r in history.collect()] == ["B"] and quarantine.count() == 0


def test_a_failed_load_shows_nothing(spark, sf001, tmp_path, monkeypatch):
    base, catalog = str(tmp_path / "store"), read_catalog(spark, sf001)
    lines = [(1, 0, "timestamp,speed"), (1, 1, "1000,1"), (1, 2, "2000,junk")]
    monkeypatch.setattr(sinks.Load, "quarantine", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        _upload(spark, lines, base, "A", catalog)
    assert [t.count() for t in _visible(spark, base)] == [0, 0, 0]
    monkeypatch.undo()
    _upload(spark, lines, base, "A", catalog)
    assert [t.count() for t in _visible(spark, base)] == [1, 1, 1]


def test_loads_at_the_same_time_share_no_id(spark, sf001, tmp_path):
    base, catalog = str(tmp_path / "store"), read_catalog(spark, sf001)

    def one(k):
        return _upload(spark, [(k, 0, "timestamp,speed")] + [(k, n, f"{n},{k}") for n in range(1, 40)], base, f"L{k}", catalog).collect()

    with ThreadPoolExecutor(4) as pool:
        rows = [r for part in pool.map(one, range(4)) for r in part]
    assert len({r["id"] for r in rows}) == len(rows) == 4 * 39
    assert _visible(spark, base)[0].select("id").distinct().count() == len(rows)


def test_reserved_ranges_do_not_overlap(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        firsts = list(pool.map(lambda k: (log.reserve(f"L{k}", k + 1, 100), k + 1), range(16)))
    taken = [i for first, n in firsts for i in range(first, first + n)]
    assert len(taken) == len(set(taken)) and min(taken) == 101
    assert log.reserve("L3", 4, 100) == firsts[3][0] and log.reserve("L3", 5, 100) == max(taken) + 1
