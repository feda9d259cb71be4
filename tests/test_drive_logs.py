"""Exported drive logs load again, and the range review keeps to the readings' ranks."""

import pytest
from pyspark.sql import functions as F

from heliotel.operators import conform
from heliotel.plans import feed, uploads
from heliotel.sources import csv_lines
from heliotel.sources.tables import read_catalog, read_table


def test_exported_logs_load_again(spark, sf001, tmp_path):
    lines = feed.drive_log_export(spark, sf001, str(tmp_path / "logs"))
    written = {f.parent.name: f.read_text().split("\n") for f in (tmp_path / "logs" / "source_id=latest").glob("drive_no=*/part*")}
    want: dict = {}
    for r in lines.filter("source_id = 'latest'").orderBy("line_no").collect():
        want.setdefault(f"drive_no={r['drive_no']}", []).append(r["line"])
    assert len(want) > 1 and written == {name: drive + [""] for name, drive in want.items()}  # one file per drive, header first

    loaded = uploads.load_csv_files(spark, str(tmp_path / "logs" / "*" / "*"), sf001, str(tmp_path / "store" / "history"), str(tmp_path / "store"), "L")
    frames = conform.accepted_frames(read_table(spark, sf001, "telemetry_frames"), read_catalog(spark, sf001), ["lat", "pack_voltage"])
    rounded = lambda df: sorted(((r["timestamp"], r["lat"] and round(r["lat"], 5), r["pack_voltage"] and round(r["pack_voltage"], 1)) for r in df.collect()), key=str)
    assert loaded.count() == frames.count()
    assert [r[0] for r in rounded(loaded)] == [r[0] for r in rounded(frames)]


def test_exported_lines_have_no_error(spark, sf001):
    lines = feed.drive_log_export(spark, sf001).select(F.xxhash64("source_id", "drive_no").alias("file_id"), "line_no", "line")
    files = lines.select("file_id").distinct().selectExpr("file_id", "'x' source_id", "current_timestamp() received_at")
    assert csv_lines.typed_lines(lines, files, read_catalog(spark, sf001)).filter(~F.col("accepted")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_range_review_ranks_and_counts(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {r["signal"]: r for r in feed.nominal_range_review(spark, root).collect()}
    assert set(got) == {s.name for s in read_catalog(spark, root).signals if s.has_range}
    values = feed.signals_long(spark, root).groupBy("signal").agg(F.array_sort(F.collect_list("value")).alias("all")).collect()
    outside = {r["signal"]: (r["n"], r["cars"]) for r in feed.range_check(spark, root).groupBy("signal").agg(
        F.count("*").alias("n"), F.count_distinct("source_id").alias("cars")).collect()}
    for signal, held in ((r["signal"], r["all"]) for r in values if r["signal"] in got):
        row, n = got[signal], len(held)
        assert (row["readings"], (row["outside"], row["sources"])) == (n, outside.get(signal, (0, 0)))
        for share, name in ((0.005, "usual_min"), (0.995, "usual_max")):
            ranks = [k + 1 for k, v in enumerate(held) if v == row[name]]
            aim = -(-share * n // 1)
            assert ranks and min(abs(k - aim) for k in (ranks[0], ranks[-1], min(max(aim, ranks[0]), ranks[-1]))) <= max(0.002 * n, 1e-9)


def test_range_review_without_readings(spark, sf001):
    catalog = read_catalog(spark, sf001)
    from heliotel.operators.rollups import range_review
    none = spark.createDataFrame([], "source_id string, speed double, soc double")
    rows = range_review(none, catalog, catalog.lookup_df(spark)).collect()
    assert {(r["readings"], r["outside"], r["sources"], r["outside_share"], r["usual_min"]) for r in rows} == {(0, 0, 0, None, None)}
