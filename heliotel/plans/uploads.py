"""Jobs over uploaded CSV drive logs and the loads into history, each a function of (spark, root).

``upload_lines`` holds the raw lines of every uploaded file and
``upload_files`` one row per upload. The load jobs append to a history table
partitioned by ``event_date`` and quarantine what they cannot store; a load
that is run again replaces its own rows, and two loads at once share no id.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS
from heliotel.functions.keys import source_key
from heliotel.operators import conform
from heliotel.operators import history as hist
from heliotel.session import run_dir
from heliotel.sources import csv_lines as cl
from heliotel.sources import sinks
from heliotel.sources.loads import LoadLog, store_of
from heliotel.sources.tables import event_date, read_catalog, read_table


def _lines(spark, root):
    return read_table(spark, root, "upload_lines")


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cells of uploaded CSV data lines named by their file's header, kept as text."""
    return cl.csv_ingest(_lines(spark, root))


def header_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per file and header position: the catalog signal it names (ignoring case and padding) and how it matched."""
    return cl.header_resolution(_lines(spark, root), read_catalog(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The leading number of every CSV cell under a known column, with text kept where none is found."""
    return cl.coerce_numeric(_lines(spark, root), read_catalog(spark, root))


def csv_layout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: header width, resolved signals, unknown columns, data, short and long lines, CRLF."""
    return cl.layout_profile(_lines(spark, root), read_catalog(spark, root))


def _typed(spark, root):
    return cl.typed_lines(_lines(spark, root), read_table(spark, root, "upload_files"), read_catalog(spark, root))


def csv_split_rejects(spark: SparkSession, root: str, base: str | None = None, load_id: str = "csv") -> DataFrame:
    """Data lines that cannot be stored, with the raw line and every reason, written to the quarantine table under ``base`` (a new run folder by default)."""
    rejected = (_typed(spark, root).filter(~F.col("accepted"))
                .select("file_id", "line_no", "source_id", "line", F.col("errors").alias("reasons")))
    base = base or run_dir(spark, "csv_split_rejects")
    return sinks.quarantined(rejected, f"{base}/quarantine", load_id, "csv_line")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per upload file: data lines loaded, accepted and failed."""
    return _file_report(_typed(spark, root), read_table(spark, root, "upload_files"))


def _file_report(typed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines loaded, accepted and failed for every file, those without data lines too."""
    per = typed.groupBy("file_id").agg(F.count("*").alias("loaded"), F.count_if("accepted").alias("accepted"))
    j = files.select("file_id", source_key("source_id").alias("source_id")).join(per, "file_id", "left")
    loaded = F.coalesce("loaded", F.lit(0)).cast("long")
    accepted = F.coalesce("accepted", F.lit(0)).cast("long")
    return j.select("file_id", "source_id", loaded.alias("loaded"), accepted.alias("accepted"),
                    (loaded - accepted).alias("failed"))


def _history_out(df: DataFrame, now) -> DataFrame:
    """Rows as stored in history: id, timestamp, created_at, source_id, nine signals, event_date."""
    return df.select("id", "timestamp", now.cast("timestamp").alias("created_at"), "source_id", *HISTORY_SIGNALS,
                     event_date(F.col("timestamp")).alias("event_date"))


def _with_ids(spark: SparkSession, numbered: DataFrame, history: DataFrame, history_path: str, load_id: str) -> DataFrame:
    """Move ids 1, 2, ... up to a range reserved for this load, above everything in ``history`` and in the table being written."""
    log = LoadLog(spark, store_of(history_path)[0])
    first = log.reserve(load_id, numbered.count(), hist.max_id(history))
    return numbered.withColumn("id", F.col("id") + F.lit(first - 1))


def _store(spark: SparkSession, job: str, base: str | None, load_id: str | None) -> tuple[str, str]:
    """Folder and load id; a lasting store needs a load id of its own, or a rerun would append its rows again."""
    if base is not None and load_id is None:
        raise ValueError("give a load_id with base: it lets a rerun replace its own rows")
    return base or run_dir(spark, job), load_id or uuid.uuid4().hex


def load_csv_lines(spark: SparkSession, lines: DataFrame, files: DataFrame, catalog, history: DataFrame,
                   history_path: str, quarantine_path: str, load_id: str,
                   report_path: str | None = None) -> DataFrame:
    """Batch upload: type every data line, append accepted lines to history with ids
    continuing after the table's largest id (in file received_at, file_id, line_no
    order), quarantine rejected lines and, with ``report_path``, write the
    loaded/accepted/failed counts per file. Returns the appended rows with
    file_id and line_no. Nothing is de-duplicated; a bad line never stops the others."""
    # Kept for the two sinks below (spilling to disk when large); a lost block is recomputed.
    t = (cl.typed_lines(lines, files, catalog)
         .select("file_id", "line_no", "source_id", "received_at", "line", "timestamp", *HISTORY_SIGNALS, "errors", "accepted")
         .persist(StorageLevel.MEMORY_AND_DISK))
    accepted = t.filter("accepted").select("file_id", "line_no", "source_id", "received_at",
                                                      "timestamp", *HISTORY_SIGNALS)
    ided = hist.dense_index(accepted, [F.col("received_at"), F.col("file_id"), F.col("line_no")], 0, "id")
    ided = _with_ids(spark, ided, history, history_path, load_id)
    load = sinks.Load(spark, load_id)
    load.write(_history_out(ided, F.current_timestamp()), history_path, ["event_date"])
    rejected = t.filter(~F.col("accepted")).select("file_id", "line_no", "source_id", "line",
                                                     F.col("errors").alias("reasons"))
    load.quarantine(rejected, quarantine_path, "csv_line")
    if report_path is not None:
        load.write(_file_report(t, files), report_path)
    load.commit()
    t.unpersist()
    return ided.select("id", "file_id", "line_no", "source_id", "timestamp", *HISTORY_SIGNALS,
                       event_date(F.col("timestamp")).alias("event_date"))


def csv_batch_upload(spark: SparkSession, root: str, base: str | None = None, load_id: str | None = None) -> DataFrame:
    """Load every uploaded CSV file into a history table under ``base`` (a new run folder by default)."""
    base, load_id = _store(spark, "csv_batch_upload", base, load_id)
    return load_csv_lines(spark, _lines(spark, root), read_table(spark, root, "upload_files"),
                          read_catalog(spark, root), read_table(spark, root, "telemetry_history"),
                          f"{base}/telemetry_history", f"{base}/quarantine", load_id,
                          f"{base}/ingest_report")


def load_csv_files(spark: SparkSession, path: str, catalog_root: str, history_path: str, base: str,
                   load_id: str, source_id: str | None = None) -> DataFrame:
    """Batch mode for drive logs on disk: read the CSV files at ``path`` (a file, folder or
    glob), type them against the catalog under ``catalog_root`` and append accepted lines
    to the history table at ``history_path`` (ids after its largest), quarantining the
    rest under ``base``. Re-running with the same ``load_id`` replaces that load."""
    lines, files = cl.files_from_paths(spark, path, source_id)
    history = spark.createDataFrame([], "id bigint")
    return load_csv_lines(spark, lines, files, read_catalog(spark, catalog_root), history, history_path,
                          f"{base}/quarantine", load_id, f"{base}/ingest_report")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense history ids for accepted feed frames, continuing after the largest stored id."""
    frames, cat = read_table(spark, root, "telemetry_frames"), read_catalog(spark, root)
    acc = conform.accepted_frames(frames, cat, [])
    top = hist.max_id(read_table(spark, root, "telemetry_history"))
    return hist.assign_ids(acc.select("seq", "received_at"), top).select("seq", "id")


def load_frames(spark: SparkSession, frames: DataFrame, catalog, history: DataFrame, history_path: str,
                quarantine_path: str, load_id: str) -> DataFrame:
    """Append accepted feed frames to history (ids in arrival order after the largest
    stored id) and quarantine rejected frames. Returns the appended rows with seq."""
    rows = (conform.accepted_frames(frames, catalog, HISTORY_SIGNALS)
            .select("seq", "received_at", "source_id", "timestamp", *HISTORY_SIGNALS))
    rejected = conform.split_rejects(frames, catalog)[1]
    ided = _with_ids(spark, hist.assign_ids(rows, 0), history, history_path, load_id)
    load = sinks.Load(spark, load_id)
    load.write(_history_out(ided, F.current_timestamp()), history_path, ["event_date"])
    load.quarantine(rejected, quarantine_path, "frame")
    load.commit()
    return ided.select("id", "seq", "source_id", "timestamp", *HISTORY_SIGNALS,
                       event_date(F.col("timestamp")).alias("event_date"))


def frames_history_load(spark: SparkSession, root: str, base: str | None = None,
                        load_id: str | None = None) -> DataFrame:
    """Append accepted feed frames to a history table with continuing ids; quarantine rejects (idempotent per load id)."""
    base, load_id = _store(spark, "frames_history_load", base, load_id)
    return load_frames(spark, read_table(spark, root, "telemetry_frames"), read_catalog(spark, root),
                       read_table(spark, root, "telemetry_history"), f"{base}/telemetry_history",
                       f"{base}/quarantine", load_id)


def upload_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Files whose sets of (line_no, line) are identical, byte for byte.

    Files are grouped by line count and two order-independent hashes of their
    lines; each candidate is then checked line by line against its group's
    kept file with a join, so the result is exact and no file is ever
    gathered into one row.
    """
    lines = _lines(spark, root).select("file_id", "line_no", "line")
    files = read_table(spark, root, "upload_files").select("file_id", "received_at")
    sig = lines.groupBy("file_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.hash("line", "line_no").cast("long")).alias("h2"))
    sig = sig.join(files, "file_id", "left")
    grp = ["n", "h1", "h2"]
    kept = (sig.groupBy(*grp).agg(F.count("*").alias("k"),
                                  F.min(F.struct(F.col("received_at"), F.col("file_id"))).alias("first"))
            .filter(F.col("k") >= 2).select(*grp, F.col("first.file_id").alias("kept_file_id")))
    members = sig.join(kept, grp).filter(F.col("file_id") != F.col("kept_file_id"))
    member_lines = lines.join(members.select("file_id", "kept_file_id", "n"), "file_id")
    kept_lines = lines.withColumnRenamed("file_id", "kept_file_id")
    matched = (member_lines.join(kept_lines, ["kept_file_id", "line_no", "line"])
               .groupBy("file_id", "kept_file_id", "n").agg(F.count("*").alias("m"))
               .filter(F.col("m") == F.col("n")))
    return (matched.groupBy("kept_file_id")
            .agg(F.array_sort(F.collect_list("file_id")).alias("duplicate_file_ids"))
            .select("kept_file_id", "duplicate_file_ids",
                    (F.size("duplicate_file_ids") + 1).cast("int").alias("copies")))
