"""Jobs over the append-only history table, each a function of (spark, root).

The history key is ``source_id`` as stored with null read as 'latest',
compared exactly; ``event_date`` is the UTC date of ``timestamp``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.functions.geo import EARTH_RADIUS_M
from heliotel.functions.keys import source_key
from heliotel.operators import episodes
from heliotel.operators import history as hist
from heliotel.sources.tables import HISTORY_COLUMNS, event_date, read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    h = read_table(spark, root, "telemetry_history")
    return h.withColumn("source_id", source_key("source_id"))


def daily_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per car and UTC day of history: rows, time covered, speed, charge and mean pack power."""
    h = _history(spark, root).withColumn("event_date", event_date(F.col("timestamp")))
    return (h.groupBy("source_id", "event_date")
            .agg(F.count("*").alias("rows"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"), F.max("speed").alias("max_speed"),
                 F.avg("speed").alias("avg_speed"), F.min("soc").alias("min_soc"),
                 F.max("soc").alias("max_soc"), F.avg("pack_power").alias("avg_pack_power")))


def minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """History downsampled to one row per car and minute, with the last charge of the minute."""
    h = _history(spark, root).withColumn("minute_start", F.col("timestamp") - F.pmod("timestamp", F.lit(60000)))
    last_key = F.when(F.col("soc").isNotNull(), F.struct("timestamp", "id"))
    return (h.groupBy("source_id", "minute_start")
            .agg(F.count("*").alias("rows"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
                 F.max_by("soc", last_key).alias("last_soc"), F.avg("pack_power").alias("avg_pack_power")))


def approx_daily_active_sources(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct keys per UTC day."""
    h = _history(spark, root).withColumn("event_date", event_date(F.col("timestamp")))
    return (h.groupBy("event_date")
            .agg(F.count("*").alias("rows"), F.approx_count_distinct("source_id", rsd).alias("active_sources")))


def drive_sessions(spark: SparkSession, root: str, gap_ms: int = 300_000) -> DataFrame:
    """Drives per car: history runs separated by more than five minutes, with charge used and top speed."""
    return episodes.drive_sessions(_history(spark, root), gap_ms)


def energy_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Signed pack watt-hours per car and UTC day from history, by the trapezoid rule."""
    return episodes.trapezoid_by_day(_history(spark, root), "pack_power", episodes.HISTORY_ORDER, "energy_wh")


def consumption_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per car and 5 mph step: distance, pack energy and Wh per km, to find the pace that saves energy."""
    return episodes.consumption_by_speed(_history(spark, root))


def distance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle metres per car and UTC day between consecutive history GPS points."""
    return episodes.distance_by_day(_history(spark, root))


def top_sources_by_distance(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the longest total distance (a top-k report)."""
    total = distance_by_day(spark, root).groupBy("source_id").agg(F.sum("distance_m").alias("distance_m"))
    order = [F.col("distance_m").desc(), F.col("source_id").asc()]
    top = total.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "source_id", "distance_m")


def history_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of history rows equal in key (null equal to null), timestamp and nine signals.

    The id list of a group is the output itself; it is gathered with a
    partial (map-side) collect per group.
    """
    h = read_table(spark, root, "telemetry_history")
    content = [c for c in HISTORY_COLUMNS if c not in ("id", "created_at")]
    g = (h.groupBy(*content)
         .agg(F.count("*").alias("copies"), F.min("id").alias("kept_id"), F.collect_list("id").alias("ids"))
         .filter(F.col("copies") >= 2))
    return g.select("kept_id", F.array_sort(F.array_remove("ids", F.col("kept_id"))).alias("duplicate_ids"),
                    F.col("copies").cast("int").alias("copies"))


def history_read(spark: SparkSession, root: str, start: int = 1769904000000, end: int = 1770508800000,
                 limit: int | None = 1000) -> DataFrame:
    """A time window of history, newest first, numbered by position, optionally only the first rows."""
    h = read_table(spark, root, "telemetry_history")
    r = hist.history_read(h, start, end, limit)
    return r.select(F.col("position").cast("int").alias("position"), "id", "timestamp", "created_at", "source_id",
                    "speed", "soc", "pack_voltage", "pack_current", "pack_power", "motor_power", "lat", "lon", "elev")


def _simplify_track(pdf, tolerance_m: float):
    """Douglas-Peucker over one ordered chunk of a track; returns the kept rows."""
    import numpy as np
    n = len(pdf)
    if n <= 2:
        return pdf
    lat = pdf["lat"].to_numpy(dtype=float)
    lon = pdf["lon"].to_numpy(dtype=float)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    k = math.pi / 180.0
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        lat0, lon0 = lat[a], lon[a]
        c = math.cos(lat0 * k)
        xs = EARTH_RADIUS_M * (lon[a:b + 1] - lon0) * k * c
        ys = EARTH_RADIUS_M * (lat[a:b + 1] - lat0) * k
        dx, dy = xs[-1], ys[-1]
        seg2 = dx * dx + dy * dy
        px, py = xs[1:-1], ys[1:-1]
        if seg2 == 0.0:
            d = np.hypot(px, py)
        else:
            t = np.clip((px * dx + py * dy) / seg2, 0.0, 1.0)
            d = np.hypot(px - t * dx, py - t * dy)
        i = int(np.argmax(d))
        if d[i] > tolerance_m:
            m = a + 1 + i
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return pdf[keep]


def track_simplify(spark: SparkSession, root: str, tolerance_m: float = 10.0, chunk_ms: int = 600_000,
                   block_points: int = 50_000) -> DataFrame:
    """Thin each key's daily GPS track so every dropped point stays within
    ``tolerance_m`` of the segment joining its nearest kept neighbours.

    Tracks are cut into ``chunk_ms`` time chunks and these into blocks of at
    most ``block_points``, which bounds each pandas group however busy the key
    is. The first and last points of a block are always kept.
    """
    h = _history(spark, root).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pts = h.select("source_id", event_date(F.col("timestamp")).alias("event_date"), "id", "timestamp", "lat", "lon",
                   F.floor(F.col("timestamp") / F.lit(chunk_ms)).cast("long").alias("chunk"))
    nth = F.row_number().over(Window.partitionBy("source_id", "event_date", "chunk").orderBy("timestamp", "id"))
    pts = pts.withColumn("block", F.floor((nth - 1) / F.lit(block_points)))
    tol = tolerance_m * (1 - 1e-9)

    def simplify(pdf):
        pdf = pdf.sort_values(["timestamp", "id"], kind="mergesort")
        return _simplify_track(pdf, tol)[["source_id", "event_date", "id", "timestamp", "lat", "lon"]]

    schema = "source_id string, event_date date, id bigint, timestamp bigint, lat double, lon double"
    return pts.groupBy("source_id", "event_date", "chunk", "block").applyInPandas(simplify, schema)
