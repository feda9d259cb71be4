"""Streaming jobs as functions of (spark, root).

Each reads its input table as a stream (``availableNow``: every file that is
there now, in micro-batches, then stop), writes to a new run folder under
the shared checkpoint folder, and returns the rows the stream produced.
Running the same query again with the same ``base`` resumes from its
checkpoint and neither repeats nor loses output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliotel.functions.catalog import HISTORY_SIGNALS, history_schema
from heliotel.operators import history as hist
from heliotel.plans.feed import range_check
from heliotel.session import run_dir
from heliotel.sources.tables import read_catalog, read_table, table_path
from heliotel.streaming import feed as sf


def _stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table as a file stream; a table stored as a single file is matched by a glob. ``max_files`` bounds a micro-batch."""
    schema = read_table(spark, root, name).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return r.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _appended(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    """History rows that a stream wrote; the schema is given, as a feed without rows leaves no file to read it from."""
    fields = history_schema().fields + (T.StructType.fromDDL(extra).fields if extra else [])
    return spark.read.schema(T.StructType(fields)).parquet(path)


def history_stream_append(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append accepted feed frames to history continuously, once per seq."""
    base = base or run_dir(spark, "history_stream_append")
    cat = read_catalog(spark, root)
    batches = sf.FeedBatches(spark, base, hist.max_id(read_table(spark, root, "telemetry_history")))
    hist_path = f"{base}/telemetry_history"
    _run(_stream(spark, root, "telemetry_frames", max_files),
         sf.append_history_batch(spark, cat, batches, hist_path, f"{base}/quarantine"), f"{base}/_checkpoint")
    rows = _appended(spark, hist_path)
    ledger = spark.read.schema(sf.LEDGER_SCHEMA).parquet(batches.ledger).filter(F.col("id").isNotNull()).select("seq", "id")
    return rows.join(ledger, "id").select("id", "seq", "source_id", "timestamp", *HISTORY_SIGNALS, "event_date")


def stream_range_alerts(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Out-of-range alerts raised continuously from the feed stream, once per reading."""
    base = base or run_dir(spark, "stream_range_alerts")
    cat = read_catalog(spark, root)
    alerts = f"{base}/alerts"
    _run(_stream(spark, root, "telemetry_frames", max_files),
         sf.range_alert_batch(spark, cat, sf.FeedBatches(spark, base), alerts), f"{base}/_checkpoint")
    return spark.read.schema(range_check(spark, root).schema).parquet(alerts).drop(sf.BATCH)


def stream_fault_onsets(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fault-flag onsets in arrival order from the feed stream, however its files fall into micro-batches."""
    base = base or run_dir(spark, "stream_fault_onsets")
    cat = read_catalog(spark, root)
    onsets = f"{base}/onsets"
    _run(_stream(spark, root, "telemetry_frames", max_files),
         sf.fault_onset_batch(spark, cat, sf.FeedBatches(spark, base), onsets),
         f"{base}/_checkpoint")
    return sf.standing_onsets(spark, onsets)


def stream_csv_ingest(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load CSV lines into history as they land, with the batch upload's rules."""
    base = base or run_dir(spark, "stream_csv_ingest")
    cat = read_catalog(spark, root)
    files = read_table(spark, root, "upload_files")
    top = hist.max_id(read_table(spark, root, "telemetry_history"))
    hist_path, quarantine_path = f"{base}/telemetry_history", f"{base}/quarantine"
    _run(_stream(spark, root, "upload_lines", max_files),
         sf.csv_line_batch(spark, cat, files, base, top, hist_path, quarantine_path), f"{base}/_checkpoint")
    sf.quarantine_waiting(spark, files, base, quarantine_path)
    return (_appended(spark, hist_path, "file_id bigint, line_no int")
            .select("id", "file_id", "line_no", "source_id", "timestamp", *HISTORY_SIGNALS, "event_date"))


def stream_minute_rollup(spark: SparkSession, root: str, base: str | None = None,
                         delay_ms: int = 600_000, max_files: int | None = None) -> DataFrame:
    """Per-key, per-minute rollups in event time, appended once a minute is final.

    Frames that arrive after that are kept in ``<base>/late``, and those of
    minutes that are still open in ``<base>/pending``.
    """
    base = base or run_dir(spark, "stream_minute_rollup")
    cat = read_catalog(spark, root)
    out = f"{base}/minutes"
    _run(_stream(spark, root, "telemetry_frames", max_files),
         sf.minute_rollup_batch(spark, cat, sf.FeedBatches(spark, base), out, f"{base}/late", f"{base}/pending",
                                delay_ms), f"{base}/_checkpoint")
    schema = "source_id string, minute_start bigint, frames bigint, avg_speed double, max_speed double, " \
             "last_soc double, avg_pack_power double"
    return spark.read.schema(schema).parquet(out).drop(sf.BATCH)


def stream_latest(spark: SparkSession, root: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current-state table up to date from the feed; returns the newest state."""
    base = base or run_dir(spark, "stream_latest")
    cat = read_catalog(spark, root)
    initial = read_table(spark, root, "telemetry_state")
    state_root = f"{base}/telemetry_state"
    _run(_stream(spark, root, "telemetry_frames", max_files),
         sf.state_upsert_batch(spark, cat, sf.FeedBatches(spark, base), initial, state_root, f"{base}/changes"),
         f"{base}/_checkpoint")
    return sf.current_state(spark, state_root, initial)
