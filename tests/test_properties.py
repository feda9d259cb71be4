"""Jobs whose result is not unique, checked against the laws their output must obey."""

import math

from pyspark.sql import functions as F

from heliotel.functions.geo import EARTH_RADIUS_M
from heliotel.plans import feed, history
from heliotel.sources.tables import read_table


def test_speed_quantile_ranks_within_one_percent(spark, sf01):
    got = {r["source_id"]: r for r in feed.approx_speed_quantiles(spark, sf01).collect()}
    acc = feed.history_project(spark, sf01).filter(F.col("speed").isNotNull())
    values = {}
    for r in acc.select("source_id", "speed").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(values) == set(got)
    for key, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _seg_dist(p, a, b):
    lat0, lon0 = a
    k = math.pi / 180
    c = math.cos(lat0 * k)
    def xy(pt):
        return EARTH_RADIUS_M * (pt[1] - lon0) * k * c, EARTH_RADIUS_M * (pt[0] - lat0) * k
    (px, py), (bx, by) = xy(p), xy(b)
    seg2 = bx * bx + by * by
    t = 0.0 if seg2 == 0 else max(0.0, min(1.0, (px * bx + py * by) / seg2))
    return math.hypot(px - t * bx, py - t * by)


def test_track_simplify_keeps_ends_and_stays_within_ten_metres(spark, sf001):
    kept = history.track_simplify(spark, sf001)
    h = read_table(spark, sf001, "telemetry_history").filter("lat IS NOT NULL AND lon IS NOT NULL")
    h = h.withColumn("source_id", F.coalesce("source_id", F.lit("latest")))
    h = h.withColumn("event_date", F.to_date(F.timestamp_millis("timestamp")))
    tracks = {}
    for r in h.select("source_id", "event_date", "id", "timestamp", "lat", "lon").collect():
        tracks.setdefault((r[0], r[1]), []).append(r)
    keep_ids = {r["id"] for r in kept.collect()}
    assert len(keep_ids) < h.count()
    for pts in tracks.values():
        pts.sort(key=lambda r: (r["timestamp"], r["id"]))
        assert pts[0]["id"] in keep_ids and pts[-1]["id"] in keep_ids
        idx = [i for i, r in enumerate(pts) if r["id"] in keep_ids]
        for a, b in zip(idx, idx[1:]):
            for j in range(a + 1, b):
                d = _seg_dist((pts[j]["lat"], pts[j]["lon"]), (pts[a]["lat"], pts[a]["lon"]),
                              (pts[b]["lat"], pts[b]["lon"]))
                assert d <= 10.0 + 1e-6
