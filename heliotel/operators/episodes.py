"""Order-dependent results per key: runs, episodes, gaps, late arrivals, integrals.

Built on :mod:`heliotel.operators.sequences`, so each key's order is scanned
in time buckets rather than in one task per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotel.functions.catalog import Signal
from heliotel.functions.geo import haversine_m
from heliotel.operators.conform import q, sql_str
from heliotel.operators.sequences import (BUCKET, colocate, pairs, prior_max, running_count, runs, with_bucket,
                                          with_previous)
from heliotel.sources.tables import event_date

FRAME_ORDER = ["timestamp", "seq"]
HISTORY_ORDER = ["timestamp", "id"]

# Metres per second in one mile per hour.
MPS_PER_MPH = 0.44704


def phase_segments(phases: DataFrame, key: str = "source_id", dedupe: bool = False) -> DataFrame:
    """Maximal runs of one phase per key in (timestamp, seq) order."""
    df = phases.filter(F.col("phase").isNotNull()).select(key, "seq", "timestamp", "phase")
    r = runs(df, [key], FRAME_ORDER, "phase", "timestamp", dedupe=dedupe)
    return (r.groupBy(key, "run_no")
            .agg(F.min("phase").alias("phase"), F.min("timestamp").alias("start_ts"),
                 F.max("timestamp").alias("end_ts"), F.count("*").alias("frames"))
            .select(key, F.col("run_no").cast("int").alias("segment_no"), "phase", "start_ts", "end_ts", "frames"))


def phase_transitions(phases: DataFrame, key: str = "source_id", dedupe: bool = False) -> DataFrame:
    """Counts of moves between consecutive phase segments per key.

    A transition happens on every segment's first frame except the key's
    first, from the phase of the frame before it.
    """
    df = phases.filter(F.col("phase").isNotNull()).select(key, "seq", "timestamp", "phase")
    r = runs(df, [key], FRAME_ORDER, "phase", "timestamp", dedupe=dedupe)
    return (r.filter(F.col("run_start") & F.col("has_prev"))
            .groupBy(key, F.col("prev_phase").alias("from_phase"), F.col("phase").alias("to_phase"))
            .agg(F.count("*").alias("transitions")))


def flag_edges(typed: DataFrame, signals: list[Signal], order: list[str], time_ms: Column | str,
               key: str = "source_id") -> DataFrame:
    """The non-null readings of each flag that begin or end a run of equal ones within a time bucket.

    Frames stay one row each until then, so what later steps shuffle and sort grows with the changes of
    the flags, not with all their readings. Identical frames (repeated deliveries) count once.

    Returns key, signal, the columns of ``order`` (which ends with a frame's unique number), timestamp,
    value, ``ends`` (false: the run begins here; it sorts last) and ``frames``, which over whole runs
    adds up to their number of readings.
    """
    kept = list(dict.fromkeys([key, *order, "timestamp"]))
    present = [s for s in signals if s.name in typed.columns]
    flags = F.expr("array(" + ", ".join(q(s.name) for s in present) + ")").cast("array<boolean>").alias("_flags")
    rows = colocate(with_bucket(typed.select(*kept, flags), time_ms), [key])
    w = Window.partitionBy(key, BUCKET).orderBy(*order, "_flags")
    same = [*order, "_flags"]
    rows = (rows.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in same])
            .filter(~(F.col(f"_p_{order[-1]}").isNotNull() & F.expr(" AND ".join(f"`_p_{c}` <=> `{c}`" for c in same))))
            .select(*kept, BUCKET, "_flags"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    at = ", ".join(f"'{c}', `{c}`" for c in dict.fromkeys([*order, "timestamp"]))
    reading = [f"CASE WHEN _flags[{i}] IS NOT NULL THEN named_struct({at}, 'value', _flags[{i}]) END" for i in range(len(present))]
    rows = rows.select("*", F.lead(F.lit(True)).over(w).isNull().alias("_final"),
                       *[F.last(F.expr(r), ignorenulls=True).over(before).alias(f"_r{i}") for i, r in enumerate(reading)],
                       *[F.count(F.expr(f"_flags[{i}]")).over(before).alias(f"_n{i}") for i in range(len(present))])
    arms = []
    for i, (s, now) in enumerate(zip(present, reading)):
        edge = lambda r, ends, n: f"named_struct('signal', {sql_str(s.name)}, 'r', {r}, 'ends', {ends}, 'frames', {n})"
        arms += [f"CASE WHEN _flags[{i}] <> _r{i}.value THEN {edge(f'_r{i}', 'true', f'_n{i}')} END",
                 f"CASE WHEN _flags[{i}] IS NOT NULL AND NOT (_flags[{i}] <=> _r{i}.value) THEN {edge(now, 'false', f'-_n{i}')} END",
                 f"CASE WHEN _final AND _flags[{i}] IS NOT NULL THEN {edge(now, 'true', f'_n{i} + 1')} "
                 f"WHEN _final AND _r{i} IS NOT NULL THEN {edge(f'_r{i}', 'true', f'_n{i}')} END"]
    return rows.select(key, F.expr(f"inline(array_compact(array({', '.join(arms)})))")).select(key, "signal", "r.*", "ends", "frames")


def flag_episodes(typed: DataFrame, signals: list[Signal], active: bool, key: str = "source_id") -> DataFrame:
    """Maximal runs per key and flag, in (timestamp, seq) order, where the flag equals ``active``."""
    edges = flag_edges(typed, signals, FRAME_ORDER, "timestamp", key)
    # With all its columns in the order, every step reads the same shuffle of the edges, which are then found only once.
    r = runs(edges, [key, "signal"], [*FRAME_ORDER, "ends", "frames"], "value", "timestamp")
    return (r.filter(F.col("value") == F.lit(active))
            .groupBy(key, "signal", "run_no")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.sum("frames").alias("frames"))
            .drop("run_no"))


def flag_onsets(typed: DataFrame, signals: list[Signal], key: str = "source_id") -> DataFrame:
    """Frames where a flag turns true in arrival order (received_at, seq), the flag's
    previous non-null value being false or absent."""
    return reading_onsets(arrival_edges(typed, signals, key), key).select("seq", "signal", key, "timestamp")


def arrival_edges(typed: DataFrame, signals: list[Signal], key: str = "source_id") -> DataFrame:
    """:func:`flag_edges` in arrival order."""
    return flag_edges(typed, signals, ["received_at", "seq"], F.unix_millis("received_at"), key)


def reading_onsets(edges: DataFrame, key: str = "source_id") -> DataFrame:
    """The rows of :func:`arrival_edges` that are true and follow a false reading or none."""
    r = runs(edges.withColumn("arrival_ms", F.unix_millis("received_at")), [key, "signal"], ["received_at", "seq", "ends"],
             "value", "arrival_ms")
    return r.filter(F.col("run_start") & F.col("value")).select(*edges.columns)


def frame_gaps(typed: DataFrame, threshold_ms: int = 5000, key: str = "source_id") -> DataFrame:
    """Gaps longer than ``threshold_ms`` between consecutive distinct timestamps of a key."""
    p = pairs(typed.select(key, "timestamp"), [key], ["timestamp"], [], "timestamp", dedupe=True)
    gap = F.col("timestamp") - F.col("prev_timestamp")
    return (p.filter(gap > F.lit(threshold_ms))
            .select(key, F.col("prev_timestamp").alias("gap_start_ts"), F.col("timestamp").alias("gap_end_ts"),
                    gap.alias("gap_ms")))


def late_frames(typed: DataFrame, key: str = "source_id", dedupe: bool = False) -> DataFrame:
    """Frames with an earlier-arriving frame of the same key that has a larger timestamp."""
    df = colocate(with_bucket(typed.select(key, "seq", "timestamp", "received_at"), F.unix_millis("received_at")),
                  [key], dedupe)
    m = prior_max(df, [key], ["received_at", "seq"], "timestamp", "max_prior_ts")
    return (m.filter(F.col("max_prior_ts") > F.col("timestamp"))
            .select("seq", key, "timestamp", "received_at", "max_prior_ts",
                    (F.col("max_prior_ts") - F.col("timestamp")).alias("lateness_ms")))


def _step_pairs(df: DataFrame, key: str, order: list[str], values: list[str], max_gap_ms: int,
                dedupe: bool = False) -> DataFrame:
    p = pairs(df, [key], order, values, "timestamp", dedupe=dedupe)
    dt = F.col("timestamp") - F.col("prev_timestamp")
    return (p.filter(dt <= F.lit(max_gap_ms))
            .withColumn("dt_s", dt / F.lit(1000.0))
            .withColumn("event_date", event_date(F.col("prev_timestamp"))))


def trapezoid_by_day(df: DataFrame, value: str, order: list[str], out: str,
                     max_gap_ms: int = 10_000, key: str = "source_id", dedupe: bool = False) -> DataFrame:
    """Watt-hours per key and UTC day from a power column, by the trapezoid rule over
    consecutive rows at most ``max_gap_ms`` apart; the earlier row's day gets the step."""
    pts = df.filter(F.col(value).isNotNull()).select(key, *order, value)
    p = _step_pairs(pts, key, order, [value], max_gap_ms, dedupe)
    wh = (F.col(value) + F.col("prev_" + value)) / F.lit(2.0) * F.col("dt_s") / F.lit(3600.0)
    return p.groupBy(key, "event_date").agg(F.sum(wh).alias(out), F.count("*").alias("pairs"))


def distance_by_day(history: DataFrame, max_gap_ms: int = 10_000, key: str = "source_id") -> DataFrame:
    """Great-circle metres per key and UTC day between consecutive GPS points."""
    pts = history.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(key, *HISTORY_ORDER, "lat", "lon")
    p = _step_pairs(pts, key, HISTORY_ORDER, ["lat", "lon"], max_gap_ms)
    d = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return p.groupBy(key, "event_date").agg(F.sum(d).alias("distance_m"), F.count("*").alias("pairs"))


def consumption_by_speed(history: DataFrame, step_mph: int = 5, max_gap_ms: int = 10_000, key: str = "source_id") -> DataFrame:
    """Per key and step of speed: distance, signed pack energy and Wh per km of consecutive rows close in time."""
    pts = history.filter(F.col("speed").isNotNull() & F.col("pack_power").isNotNull()).select(key, *HISTORY_ORDER, "speed", "pack_power")
    p = _step_pairs(pts, key, HISTORY_ORDER, ["speed", "pack_power"], max_gap_ms)
    mph = (F.col("speed") + F.col("prev_speed")) / F.lit(2.0)
    wh = (F.col("pack_power") + F.col("prev_pack_power")) / F.lit(2.0) * F.col("dt_s") / F.lit(3600.0)
    s = (p.groupBy(key, (F.floor(mph / F.lit(step_mph)) * F.lit(step_mph)).cast("int").alias("speed_from"))
         .agg(F.count("*").alias("pairs"), (F.sum(mph * F.lit(MPS_PER_MPH) * F.col("dt_s")) / F.lit(1000.0)).alias("km"),
              F.sum(wh).alias("energy_wh")))
    return s.withColumn("wh_per_km", F.when(F.col("km") != 0, F.col("energy_wh") / F.col("km")))


def drive_sessions(history: DataFrame, gap_ms: int = 300_000, key: str = "source_id") -> DataFrame:
    """Drives per key: runs of rows separated by more than ``gap_ms`` without data."""
    df = with_bucket(history.select(key, *HISTORY_ORDER, "soc", "speed"), "timestamp")
    p = with_previous(df, [key], HISTORY_ORDER, [])
    p = p.withColumn("_new", ~F.col("has_prev") | ((F.col("timestamp") - F.col("prev_timestamp")) > F.lit(gap_ms)))
    r = running_count(p, [key], HISTORY_ORDER, "_new", "drive_no")
    order = F.struct("timestamp", "id")
    with_soc = F.when(F.col("soc").isNotNull(), order)
    return (r.groupBy(key, "drive_no")
            .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                 F.count("*").alias("rows"), F.min_by("soc", with_soc).alias("soc_start"),
                 F.max_by("soc", with_soc).alias("soc_end"), F.max("speed").alias("max_speed"))
            .select(key, F.col("drive_no").cast("int").alias("drive_no"), "start_ts", "end_ts", "rows",
                    "soc_start", "soc_end", "max_speed"))

