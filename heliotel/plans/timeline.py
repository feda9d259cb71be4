"""The job that joins history, live feed and uploaded drive logs to one timeline per car."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotel.functions.catalog import HISTORY_SIGNALS
from heliotel.operators import conform, timeline
from heliotel.session import run_dir
from heliotel.sources import csv_lines, sinks
from heliotel.sources.tables import read_catalog, read_table

# Rows whose event time cannot be trusted, as they came.
UNSET_SCHEMA = ("source_id string, timestamp bigint, " + ", ".join(f"{s} double" for s in HISTORY_SIGNALS)
                + ", origin string, arrived_at timestamp, merged bigint")


def timeline_sources(spark: SparkSession, root: str) -> DataFrame:
    """All stored, fed and uploaded readings of the history signals, with where and when they arrived."""
    catalog = read_catalog(spark, root)
    stored = read_table(spark, root, "telemetry_history")
    fed = conform.accepted_frames(read_table(spark, root, "telemetry_frames"), catalog, HISTORY_SIGNALS)
    lines = csv_lines.typed_lines(read_table(spark, root, "upload_lines"), read_table(spark, root, "upload_files"), catalog)
    lines = timeline.last_lines(lines.select("source_id", "timestamp", "received_at", "file_id", "line_no", "accepted", *HISTORY_SIGNALS))
    uploaded = timeline.from_source(lines, "upload", F.col("received_at"), F.col("file_id"), F.col("lines"))
    return (timeline.from_source(stored, "history", F.col("created_at"), F.col("id"))
            .unionByName(timeline.from_source(fed, "feed", F.col("received_at"), F.col("seq"))).unionByName(uploaded))


def car_timeline(spark: SparkSession, root: str, base: str | None = None, load_id: str | None = None) -> DataFrame:
    """One row per car and event time from history, feed and uploads: each signal's last arrived value, which sources
    hold the moment and how many rows were merged. Written to ``timeline`` by date; rows from unset clocks go to ``unset_clocks``."""
    if base is not None and load_id is None:
        raise ValueError("give a load_id with base: it lets a rerun replace its own rows")
    base, load = base or run_dir(spark, "car_timeline"), sinks.Load(spark, load_id or uuid.uuid4().hex)
    rows = timeline_sources(spark, root).persist(StorageLevel.DISK_ONLY)
    trusted = F.col("timestamp") >= F.lit(timeline.CLOCK_SET_MS)
    # With the rows of a date together, the number of files follows the dates and the data, not dates times tasks.
    load.write(timeline.merge_sources(rows.filter(trusted)).hint("rebalance", "event_date"), f"{base}/timeline", ["event_date"])
    load.write(rows.filter(~trusted).drop("arrival"), f"{base}/unset_clocks")
    load.commit()
    rows.unpersist()
    written = sinks.read_load_table(spark, f"{base}/timeline", T.StructType.fromDDL(timeline.TIMELINE_SCHEMA))
    return written.filter(F.col("load_id") == load.load_id).drop("load_id")
