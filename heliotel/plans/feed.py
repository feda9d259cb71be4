"""Jobs over the live feed (``telemetry_frames``), each a function of (spark, root).

``root`` is the folder holding the tables as ``<name>.parquet``. Frames are
checked against ``signal_catalog``; unless stated otherwise a job works on
the accepted frames, one row per seq, with the key ``source_id`` read as
'latest' when null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS, Catalog
from heliotel.operators import conform, context, drive_logs, episodes, rollups, signals
from heliotel.session import run_dir, shared_dir
from heliotel.sources import sinks
from heliotel.sources.tables import read_catalog, read_table

# Processing time used by the audit and restamp jobs when none is given.
DEFAULT_NOW = _dt.datetime(2026, 3, 16, 12, 0, 0, tzinfo=_dt.timezone.utc)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, Catalog]:
    return read_table(spark, root, "telemetry_frames"), read_catalog(spark, root)


def _accepted(spark, root, columns=None, distinct=True):
    frames, cat = _inputs(spark, root)
    return conform.accepted_frames(frames, cat, columns, distinct), cat


def split_rejects(spark: SparkSession, root: str, base: str | None = None, load_id: str = "feed") -> DataFrame:
    """Rejected frames with their reasons, written to the quarantine table under ``base`` (a new run folder by default)."""
    frames, cat = _inputs(spark, root)
    base = base or run_dir(spark, "split_rejects")
    return sinks.quarantined(conform.split_rejects(frames, cat)[1], f"{base}/quarantine", load_id, "frame")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames and distinct keys per rejection reason."""
    frames, cat = _inputs(spark, root)
    return conform.reject_reason_counts(conform.split_rejects(frames, cat)[1])


def history_project(spark: SparkSession, root: str) -> DataFrame:
    """Accepted frames reduced to the history columns (no ids, no de-duplication of re-sends)."""
    acc, _ = _accepted(spark, root, HISTORY_SIGNALS)
    return acc.select("seq", "source_id", "timestamp", *HISTORY_SIGNALS)


def stamp_audit(spark: SparkSession, root: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write-side audit fields per delivered frame: the key (null read as 'latest') and write time."""
    frames = read_table(spark, root, "telemetry_frames")
    return (frames.select("seq", F.coalesce("source_id", F.lit("latest")).alias("id")).distinct()
            .withColumn("updated_at", F.lit(now).cast("timestamp")))


def restamp_time(spark: SparkSession, root: str, now_ms: int = 1773662400000) -> DataFrame:
    """Event time replaced by processing time, the original kept as ``event_timestamp``."""
    frames = read_table(spark, root, "telemetry_frames")
    return (frames.select("seq", F.col("timestamp").alias("event_timestamp")).distinct()
            .select("seq", F.lit(now_ms).cast("long").alias("timestamp"), "event_timestamp"))


def clock_suspect_frames(spark: SparkSession, root: str, behind_ms: int = 604_800_000,
                         ahead_ms: int = 60_000) -> DataFrame:
    """Frames whose event time is far behind or ahead of their arrival time."""
    frames = read_table(spark, root, "telemetry_frames")
    f = (frames.filter(F.col("timestamp").isNotNull())
         .select("seq", F.coalesce("source_id", F.lit("latest")).alias("source_id"), "timestamp", "received_at")
         .distinct()
         .withColumn("received_ms", F.unix_millis("received_at")))
    kind = (F.when(F.col("timestamp") < F.col("received_ms") - F.lit(behind_ms), "behind")
            .when(F.col("timestamp") > F.col("received_ms") + F.lit(ahead_ms), "ahead"))
    return (f.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("seq", "source_id", "timestamp", "received_at",
                    (F.col("received_ms") - F.col("timestamp")).alias("skew_ms"), "kind"))


def range_check(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-range readings. The check is row-local, so repeated deliveries are
    removed from the (much smaller) violation rows instead of the wide frames."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat, [s.name for s in cat.signals if s.has_range], distinct=False)
    return signals.range_check(acc, cat).distinct()


def health_flags(spark: SparkSession, root: str) -> DataFrame:
    """Active faults and lost links per frame, de-duplicated on the narrow result."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat, [s.name for s in cat.faults + cat.links], distinct=False)
    return signals.health_flags(acc, cat).distinct()


def cell_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted frame with any cell voltage: the 31 cells in order, their count, minimum, maximum and spread."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat, [s.name for s in cat.cells])
    return signals.cell_groups(acc, cat)


def cell_imbalance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per car: frames checked, frames whose cells spread over 0.1 V, the largest spread and the usual weakest cell."""
    return rollups.cell_imbalance_report(cell_groups(spark, root))


_ELECTRICAL = ["soc", "pack_voltage", "mppt_current_out", "mppt_power_out"]


def derive_electrical(spark: SparkSession, root: str, bus_v: float = 105.0) -> DataFrame:
    """Per accepted frame: expected pack voltage from charge, expected solar power from MPPT current, and residuals."""
    acc, _ = _accepted(spark, root, _ELECTRICAL)
    return signals.derive_electrical(acc, bus_v)


def electrical_residual_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Frames whose voltage residual exceeds 5 V or solar residual exceeds 10 W, one row per frame and kind."""
    return signals.electrical_alerts(derive_electrical(spark, root))


def phase_label(spark: SparkSession, root: str, mapping: dict | None = None, distinct: bool = True) -> DataFrame:
    """Per accepted frame: its drive phase from the motor-controller state."""
    acc, _ = _accepted(spark, root, ["mcc_state"], distinct)
    return signals.phase_label(acc, mapping)


# The ordered jobs below remove repeated deliveries inside their (key, bucket)
# shuffle instead of in a separate shuffle by seq.
def phase_segments(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of one drive phase per car in event-time order, with start, end and frame count."""
    return episodes.phase_segments(phase_label(spark, root, distinct=False), dedupe=True)


def phase_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per car: how often it moves from one drive phase to the next."""
    return episodes.phase_transitions(phase_label(spark, root, distinct=False), dedupe=True)


def phase_time_share(spark: SparkSession, root: str) -> DataFrame:
    """Per car and phase: frames in that phase and their share of the car's phased frames."""
    return rollups.phase_time_share(phase_label(spark, root))


def signals_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-null reading of accepted frames, with unit, category, subsystem and class."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat)
    return signals.signals_long(acc, cat, cat.lookup_df(spark))


def signal_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per signal and UTC day: readings, minimum, maximum, mean and reporting cars."""
    frames, cat = _inputs(spark, root)
    return rollups.signal_daily_stats(conform.accepted_frames(frames, cat), cat)


def nominal_range_review(spark: SparkSession, root: str) -> DataFrame:
    """Per signal with a nominal range: how often readings leave it, in how many cars, and the range that holds 99 % of them."""
    frames, cat = _inputs(spark, root)
    return rollups.range_review(conform.accepted_frames(frames, cat, [s.name for s in cat.signals if s.has_range]), cat, cat.lookup_df(spark))


def drive_log_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every drive of the feed as a CSV drive log, written to ``out`` (a new run folder by default), one file per drive."""
    shared_dir(spark)
    frames, cat = _inputs(spark, root)
    lines = drive_logs.drive_log_lines(conform.accepted_frames(frames, cat, distinct=False), cat).checkpoint()
    drive_logs.write_drive_logs(lines, out or f"{run_dir(spark, 'drive_log_export')}/logs")
    return lines


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per car and catalog signal: accepted frames, frames supplying the signal, and the ratio."""
    frames, cat = _inputs(spark, root)
    return rollups.signal_coverage(conform.accepted_frames(frames, cat), cat)


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per car and signal: out-of-range counts by side, the extreme values and first and last times."""
    return rollups.violation_summary(range_check(spark, root))


def lap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per car and lap counter: frames, time span, longest lap duration and mean speed."""
    acc, _ = _accepted(spark, root, ["lap_count", "lap_duration", "speed"])
    return rollups.lap_summary(acc)


def soc_voltage_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per car: least-squares line from charge to pack voltage, with r2."""
    acc, _ = _accepted(spark, root, ["soc", "pack_voltage"])
    return rollups.soc_voltage_fit(acc)


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per car: exact reading count and 50th, 90th and 99th speed percentiles within 0.01 n rank."""
    acc, _ = _accepted(spark, root, ["speed"])
    return rollups.approx_quantiles(acc, "speed")


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs per car and fault flag in which the fault stayed on."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat, [s.name for s in cat.faults], distinct=False)
    return episodes.flag_episodes(acc, cat.faults, active=True)


#: How a car was driving: what a fault report says about the moment the fault turned on.
DRIVING = ["speed", "soc", "pack_current", "pack_temp", "motor_temp"]


def fault_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per fault episode: the car's readings at its start, the other faults on then, and the signals out of range in the ten minutes before."""
    shared_dir(spark)
    frames, cat = _inputs(spark, root)
    found = fault_episodes(spark, root).select("source_id", "signal", "start_ts", "end_ts").checkpoint()
    ranged = conform.accepted_frames(frames, cat, [s.name for s in cat.signals if s.has_range], distinct=False)
    return context.fault_reports(found, conform.accepted_frames(frames, cat, DRIVING, distinct=False),
                                 signals.range_check(ranged, cat), cat, DRIVING)


def link_loss_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs per car and link flag in which the link stayed lost."""
    frames, cat = _inputs(spark, root)
    acc = conform.accepted_frames(frames, cat, [s.name for s in cat.links], distinct=False)
    return episodes.flag_episodes(acc, cat.links, active=False)


def frame_gaps(spark: SparkSession, root: str, threshold_ms: int = 5000) -> DataFrame:
    """Gaps of more than five seconds between consecutive distinct event times of a car."""
    acc, _ = _accepted(spark, root, [], distinct=False)
    return episodes.frame_gaps(acc, threshold_ms)


def late_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames that arrived after an earlier-arriving frame of the same car with a larger event time."""
    acc, _ = _accepted(spark, root, [], distinct=False)
    return episodes.late_frames(acc, dedupe=True)


def solar_yield_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Solar watt-hours per car and UTC day, integrating MPPT output power between close frames."""
    acc, _ = _accepted(spark, root, ["mppt_power_out"], distinct=False)
    return episodes.trapezoid_by_day(acc, "mppt_power_out", episodes.FRAME_ORDER, "solar_wh", dedupe=True)


def frame_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of copies (same key, timestamp and every signal value) with the earliest arrival kept.

    Grouping keys compare nulls as equal and NaN as equal to NaN.
    """
    frames, cat = _inputs(spark, root)
    sig = [c for c in cat.names if c in frames.columns]
    content = [F.coalesce("source_id", F.lit("latest")).alias("source_id"), F.col("timestamp")]
    content += [F.col(conform.q(c)) for c in sig]
    per_seq = (frames.groupBy("seq", "received_at", *content)
               .agg(F.count("*").alias("n")))
    keys = ["source_id", "timestamp"] + sig
    return (per_seq.groupBy(*[F.col(conform.q(c)) for c in keys])
            .agg(F.min(F.struct("received_at", "seq")).alias("first"), F.count("*").alias("copies"),
                 F.sum("n").alias("deliveries"))
            .select(F.col("first.seq").alias("kept_seq"), "source_id", "timestamp", "copies", "deliveries"))


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as a typed lookup table: category, subsystem, Spark type, class, has_range."""
    from heliotel.functions.catalog import catalog_load as load
    return load(read_table(spark, root, "signal_catalog"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered frame (one per seq) typed against the catalog, with its errors list."""
    frames, cat = _inputs(spark, root)
    return conform.conform_types(frames, cat).distinct()


def fill_nominal(spark: SparkSession, root: str) -> DataFrame:
    """Accepted frames with unsupplied readings filled where the default is certain."""
    frames, cat = _inputs(spark, root)
    return signals.fill_nominal(conform.accepted_frames(frames, cat), cat)
