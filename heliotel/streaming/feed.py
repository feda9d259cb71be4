"""Structured Streaming jobs over the live feed and the CSV line stream.

Micro-batches are handled with ``foreachBatch``. Every write of batch ``N``
goes to partitions tagged ``batch_id=N`` with dynamic partition overwrite,
and every read of earlier work excludes ``batch_id >= N``, so a batch that is
replayed after a failure recomputes the same rows and replaces its own
output: nothing is lost or written twice. The checkpoint folder tracks the
source offsets.

* The **seq ledger** (seq, id, received_date, batch_id) remembers delivered
  frames. It is partitioned by arrival date; a repeated delivery has the
  same ``received_at``, so each batch reads only the dates it contains.
* The **id ledger** holds the last id of each batch, so ids continue
  across batches above the history table's largest id.
* **Snapshots** hold what is true after a batch, such as the current state or the
  rows that still wait, in one folder per batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS, Catalog
from heliotel.functions.keys import source_key
from heliotel.operators import conform, episodes, signals
from heliotel.operators import history as hist
from heliotel.sources import csv_lines as cl
from heliotel.sources.sinks import path_exists, remove_written
from heliotel.sources.tables import event_date

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows, replacing that batch's earlier attempt if any."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(F.col(BATCH) < F.lit(batch_id))


LEDGER_SCHEMA = "seq bigint, id bigint, received_date date, batch_id bigint"
IDS_SCHEMA = "last_id bigint, batch_id bigint"


class FeedBatches:
    """Exactly-once handling of feed micro-batches.

    ``new_frames`` returns the batch's frames whose seq no earlier batch
    delivered; ``next_id`` the id after which this batch numbers its rows.
    """

    def __init__(self, spark: SparkSession, base: str, top_id: int = 0):
        self.spark = spark
        self.base = base
        self.top_id = top_id

    @property
    def ledger(self):
        return f"{self.base}/_seq_ledger"

    @property
    def ids(self):
        return f"{self.base}/_id_ledger"

    def new_frames(self, batch: DataFrame, batch_id: int) -> DataFrame:
        b = batch.withColumn("received_date", event_date(F.unix_millis("received_at")))
        seen = read_before(self.spark, self.ledger, batch_id, LEDGER_SCHEMA)
        if seen is None:
            return b
        # Prune the ledger to the arrival dates of this batch (a bounded list of days).
        days = [r[0] for r in b.select("received_date").distinct().collect()]
        seen = seen.filter(F.col("received_date").isin(days)).select("seq", "received_date")
        return b.join(seen, ["seq", "received_date"], "left_anti")

    def recorded(self, batch_id: int) -> int:
        """How many frames the batch brought, once :meth:`record` has written them."""
        seqs = read_before(self.spark, self.ledger, batch_id + 1, LEDGER_SCHEMA)
        return seqs.filter(F.col(BATCH) == batch_id).count() if seqs is not None else 0

    def next_id(self, batch_id: int) -> int:
        prev = read_before(self.spark, self.ids, batch_id, IDS_SCHEMA)
        last = prev.agg(F.max("last_id")).first()[0] if prev is not None else None
        return int(last) if last is not None else self.top_id

    def record(self, rows: DataFrame, batch_id: int, last_id: int | None = None) -> None:
        """Remember the batch's seqs (with their ids when assigned) and last id."""
        cols = [F.col("seq"), (F.col("id") if "id" in rows.columns else F.lit(None).cast("long")).alias("id"),
                F.col("received_date")]
        write_batch(rows.select(*cols).distinct(), self.ledger, batch_id, ["received_date"])
        if last_id is not None:
            write_batch(self.spark.createDataFrame([(last_id,)], "last_id bigint"), self.ids, batch_id)


def append_history_batch(spark: SparkSession, catalog: Catalog, batches: FeedBatches, history_path: str,
                         quarantine_path: str):
    """foreachBatch function: append new accepted frames to history, quarantine rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batches.new_frames(batch, batch_id).drop("received_date")
        rows = (conform.accepted_frames(new, catalog, HISTORY_SIGNALS)
                .select("seq", "received_at", "source_id", "timestamp", *HISTORY_SIGNALS))
        rejected = conform.split_rejects(new, catalog)[1]
        start = batches.next_id(batch_id)
        ided = hist.assign_ids(rows, start).withColumn("event_date", event_date(F.col("timestamp")))
        out = ided.select("id", "timestamp", F.current_timestamp().alias("created_at"), "source_id",
                          *HISTORY_SIGNALS, "event_date")
        write_batch(out, history_path, batch_id, ["event_date"])
        write_batch(rejected, quarantine_path, batch_id)
        last = ided.agg(F.max("id")).first()[0]
        seen = (ided.select("seq", "id", event_date(F.unix_millis("received_at")).alias("received_date"))
                .unionByName(rejected.select("seq", F.lit(None).cast("long").alias("id"),
                                             event_date(F.unix_millis("received_at")).alias("received_date"))))
        batches.record(seen, batch_id, int(last) if last is not None else start)

    return handle


def range_alert_batch(spark: SparkSession, catalog: Catalog, batches: FeedBatches, alerts_path: str):
    """foreachBatch function: range alerts for frames no earlier batch delivered."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batches.new_frames(batch, batch_id)
        acc = conform.accepted_frames(new.drop("received_date"), catalog,
                                      [s.name for s in catalog.signals if s.has_range])
        write_batch(signals.range_check(acc, catalog), alerts_path, batch_id)
        batches.record(new.select("seq", "received_date"), batch_id)

    return handle


FLAG_SCHEMA = ("source_id string, signal string, seq bigint, timestamp bigint, received_at timestamp, value boolean, "
               "ends boolean, received_date date, batch_id bigint")
ONSET_SCHEMA = ("seq bigint, signal string, source_id string, timestamp bigint, turn bigint, "
                "received_date date, batch_id bigint")


def fault_onset_batch(spark: SparkSession, catalog: Catalog, batches: FeedBatches, onsets_path: str):
    """foreachBatch function: fault-flag onsets in arrival order.

    An event with ``turn`` 1 announces an onset. One with -1 takes back an
    onset that a frame in a later file has disproved, so the onsets that
    stand do not depend on how files fell into batches. Each batch looks again
    at the arrival days from its first one on, starting from every flag's last
    reading before them. Frames are kept one row each, with a column per flag.
    """
    frames_path, day_ends_path = f"{batches.base}/_flag_frames", f"{batches.base}/_flag_day_ends"
    names = [s.name for s in catalog.faults]
    frame_schema = ("source_id string, seq bigint, timestamp bigint, received_at timestamp, "
                    + "".join(f"{conform.q(n)} boolean, " for n in names) + f"received_date date, {BATCH} bigint")
    event = ["seq", "signal", "source_id", "timestamp", "received_date"]
    last = F.max_by(F.struct("seq", "timestamp", "received_at", "value", "ends"), F.struct("received_at", "seq")).alias("r")
    day = event_date(F.unix_millis("received_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batches.new_frames(batch, batch_id)
        # Repeated deliveries are dropped where the frames are put in order.
        acc = conform.accepted_frames(new.drop("received_date"), catalog, names, distinct=False)
        write_batch(acc.withColumn("received_date", day), frames_path, batch_id, ["received_date"])
        frames = read_before(spark, frames_path, batch_id + 1, frame_schema)
        added = frames.filter(F.col(BATCH) == batch_id)
        edges = episodes.arrival_edges(added, catalog.faults).withColumn("received_date", day)
        write_batch(edges.groupBy("source_id", "signal", "received_date").agg(last)
                    .select("source_id", "signal", "r.*", "received_date"), day_ends_path, batch_id, ["received_date"])
        first = added.agg(F.min("received_date")).first()[0]
        if first is not None:
            before = (read_before(spark, day_ends_path, batch_id + 1, FLAG_SCHEMA)
                      .filter(F.col("received_date") < F.lit(first)).groupBy("source_id", "signal").agg(last)
                      .select("source_id", "signal", "r.*", F.lit(None).cast("date").alias("received_date")))
            span = (episodes.arrival_edges(frames.filter(F.col("received_date") >= F.lit(first)), catalog.faults)
                    .drop("frames").withColumn("received_date", day).unionByName(before))
            events = (episodes.reading_onsets(span).filter(F.col("received_date").isNotNull())
                      .select(*event, F.lit(1).cast("long").alias("turn")))
            told = read_before(spark, onsets_path, batch_id, ONSET_SCHEMA)
            if told is not None:
                events = events.unionByName(told.filter(F.col("received_date") >= F.lit(first))
                                            .select(*event, (-F.col("turn")).alias("turn")))
            events = events.groupBy(*event).agg(F.sum("turn").alias("turn")).filter("turn != 0")
            write_batch(events, onsets_path, batch_id, ["received_date"])
        batches.record(new.select("seq", "received_date"), batch_id)

    return handle


def standing_onsets(spark: SparkSession, onsets_path: str) -> DataFrame:
    """The announced onsets that were not taken back."""
    if not path_exists(spark, onsets_path):
        return spark.createDataFrame([], ONSET_SCHEMA).select("seq", "signal", "source_id", "timestamp")
    return (spark.read.schema(ONSET_SCHEMA).parquet(onsets_path)
            .groupBy("seq", "signal", "source_id", "timestamp").agg(F.sum("turn").alias("turn"))
            .filter("turn > 0").drop("turn"))


LINE_SCHEMA = "file_id bigint, line_no int, line string"


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write what holds after a batch, be it nothing, to the folder ``<root>/batch_id=<n>``."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def latest_snapshot(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """The snapshot written by the last batch before ``batch_id``."""
    folder = latest_snapshot_dir(spark, root, batch_id)
    return spark.read.schema(schema).parquet(folder) if folder else None


# Ids kept free for one file: a line number has 31 bits.
FILE_IDS = 1 << 31
HEADER_SCHEMA = f"{LINE_SCHEMA}, first_id bigint, {BATCH} bigint"

# The partition of the quarantine table for lines whose file has no header so far.
WAITING = -1


def csv_line_batch(spark: SparkSession, catalog: Catalog, files: DataFrame, base: str, top_id: int,
                   history_path: str, quarantine_path: str):
    """foreachBatch function for the upload-line stream.

    A data line is typed (with the batch upload's rules) as soon as its
    file's header line has arrived; until then it waits in the pending
    snapshot. With its header, a file gets a range of ids above all earlier
    ones, and a line's id is its number in that range: ids follow the line
    numbers of a file in whatever order its lines arrive.
    """
    pending_path, headers_path = f"{base}/_pending_lines", f"{base}/_headers"

    def add_headers(new: DataFrame, batch_id: int) -> DataFrame:
        """Write the headers that are new, then read all of them: no later step writes there."""
        heads = new.filter(F.col("line_no") == 0).dropDuplicates(["file_id"])
        known, top = read_before(spark, headers_path, batch_id, HEADER_SCHEMA), top_id
        if known is not None:
            heads = heads.join(known.select("file_id"), "file_id", "left_anti")
            last = known.agg(F.max("first_id")).first()[0]
            top = max(top_id, last + FILE_IDS) if last is not None else top_id
        placed = hist.dense_index(heads, [F.col("file_id")], -1, "place")
        write_batch(placed.select("file_id", "line_no", "line", (F.lit(top) + F.col("place") * F.lit(FILE_IDS)).alias("first_id")),
                    headers_path, batch_id)
        return read_before(spark, headers_path, batch_id + 1, HEADER_SCHEMA).drop(BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("file_id", "line_no", "line")
        heads = add_headers(new, batch_id)
        pool = new.filter(F.col("line_no") > 0)
        pending = latest_snapshot(spark, pending_path, batch_id, LINE_SCHEMA)
        if pending is not None:
            pool = pool.unionByName(pending)
        ready = pool.join(heads.select("file_id"), "file_id", "left_semi")
        needed = heads.join(ready.select("file_id"), "file_id", "left_semi").select("file_id", "line_no", "line")
        typed = cl.typed_lines(ready.unionByName(needed), files, catalog).persist(StorageLevel.MEMORY_AND_DISK)
        ided = typed.filter("accepted").join(heads.select("file_id", "first_id"), "file_id")
        out = ided.select((F.col("first_id") + F.col("line_no")).alias("id"), "file_id", "line_no", "timestamp",
                          F.current_timestamp().alias("created_at"), "source_id", *HISTORY_SIGNALS,
                          event_date(F.col("timestamp")).alias("event_date"))
        write_batch(out, history_path, batch_id, ["event_date"])
        write_batch(typed.filter(~F.col("accepted")).select("file_id", "line_no", "source_id", "line",
                                                              F.col("errors").alias("reasons")),
                    quarantine_path, batch_id)
        write_snapshot(pool.join(heads.select("file_id"), "file_id", "left_anti"), pending_path, batch_id)
        typed.unpersist()

    return handle


def quarantine_waiting(spark: SparkSession, files: DataFrame, base: str, quarantine_path: str) -> None:
    """Put the lines that still wait for their file's header into quarantine, in place of those of the last stop.

    They keep waiting: a line whose header comes later is loaded then, and leaves this partition at the next stop.
    """
    waiting = latest_snapshot(spark, f"{base}/_pending_lines", 1 << 62, LINE_SCHEMA)
    if waiting is not None:
        (waiting.join(files.select("file_id", source_key("source_id").alias("source_id")), "file_id", "left")
         .select("file_id", "line_no", "source_id", "line", F.array(F.lit("header:missing")).alias("reasons"))
         .write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH}={WAITING}"))


MINUTE_MS = 60_000
MINUTE_FRAME_SCHEMA = ("seq bigint, source_id string, timestamp bigint, minute_start bigint, speed double, soc double, "
                       "pack_power double")


def minute_rollup_batch(spark: SparkSession, catalog: Catalog, batches: FeedBatches, minutes_path: str,
                        late_path: str, pending_path: str, delay_ms: int):
    """foreachBatch function: per key and event-time minute the frames, mean and top speed,
    last charge and mean pack power, written once the minute is final.

    A minute is final when a frame from ``delay_ms`` after its end has arrived.
    Frames of later minutes wait in the pending snapshot, and frames that
    arrive for a final minute are written to the late table, so that every
    accepted frame is in one of the three. An event time counts up to the
    frame's arrival only: a clock that runs ahead closes no minute early.
    """
    clock_path = f"{batches.base}/_clock"
    columns = [f.split()[0] for f in MINUTE_FRAME_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batches.new_frames(batch, batch_id)
        acc = (conform.accepted_frames(new.drop("received_date"), catalog, ["speed", "soc", "pack_power"])
               .withColumn("minute_start", F.col("timestamp") - F.pmod("timestamp", F.lit(MINUTE_MS))))
        clocks = read_before(spark, clock_path, batch_id, f"clock bigint, {BATCH} bigint")
        closed = clocks.agg(F.max("clock")).first()[0] if clocks is not None else None
        newest = acc.agg(F.max(F.least("timestamp", F.unix_millis("received_at")))).first()[0]
        clock = max((c for c in (closed, newest) if c is not None), default=None)

        def final(at):
            return F.lit(False) if at is None else F.col("minute_start") + F.lit(MINUTE_MS + delay_ms) <= F.lit(at)

        pool = acc.filter(~final(closed)).select(*columns)
        pending = latest_snapshot(spark, pending_path, batch_id, MINUTE_FRAME_SCHEMA)
        if pending is not None:
            pool = pool.unionByName(pending)
        minutes = pool.filter(final(clock)).groupBy("source_id", "minute_start").agg(
            F.count("*").alias("frames"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
            F.max_by("soc", F.when(F.col("soc").isNotNull(), F.struct("timestamp", "seq"))).alias("last_soc"),
            F.avg("pack_power").alias("avg_pack_power"))
        write_batch(minutes, minutes_path, batch_id)
        write_batch(acc.filter(final(closed)).select(*columns), late_path, batch_id)
        write_snapshot(pool.filter(~final(clock)), pending_path, batch_id)
        write_batch(spark.createDataFrame([(clock,)], "clock bigint"), clock_path, batch_id)
        batches.record(new.select("seq", "received_date"), batch_id)

    return handle


def latest_snapshot_dir(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The newest complete state snapshot ``<root>/batch_id=<n>`` (with ``_SUCCESS``), n < ``before``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/_SUCCESS")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p) or []
    ids = [int(s.getPath().getParent().getName().split("=", 1)[1]) for s in found]
    ids = [i for i in ids if before is None or i < before]
    return f"{root}/batch_id={max(ids)}" if ids else None


# Parts of the state table, by hash of the key.
STATE_BUCKETS = 32


def state_bucket(key: str = "id") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(STATE_BUCKETS)).cast("int")


def state_folders(spark: SparkSession, state_root: str, before: int | None = None) -> dict[int, str]:
    """The newest complete folder of each bucket, written by a batch before ``before``."""
    jvm = spark.sparkContext._jvm
    glob = lambda pattern: (lambda p: p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or [])(
        jvm.org.apache.hadoop.fs.Path(f"{state_root}/{BATCH}=*/{pattern}"))
    number = lambda path: int(path.getName().split("=", 1)[1])
    complete = {number(s.getPath().getParent()) for s in glob("_SUCCESS")}
    found: dict = {}
    for s in glob("bucket=*"):
        batch, bucket = number(s.getPath().getParent()), number(s.getPath())
        if batch in complete and (before is None or batch < before):
            found[bucket] = max(found.get(bucket, -1), batch)
    return {bucket: f"{state_root}/{BATCH}={batch}/bucket={bucket}" for bucket, batch in found.items()}


def current_state(spark: SparkSession, state_root: str, initial: DataFrame, before: int | None = None, buckets=None) -> DataFrame:
    """The state after the batches before ``before``: each bucket's newest folder, or ``initial`` where it has none.

    With ``buckets``, only those are read.
    """
    folders = state_folders(spark, state_root, before)
    state = initial.filter(~state_bucket().isin(list(folders))) if folders else initial
    if buckets is not None:
        state = state.filter(state_bucket().isin(buckets))
        folders = {b: folder for b, folder in folders.items() if b in buckets}
    if not folders:
        return state
    return state.unionByName(spark.read.schema(initial.schema).parquet(*folders.values()))


def state_upsert_batch(spark: SparkSession, catalog: Catalog, batches: FeedBatches, initial_state: DataFrame,
                       state_root: str, changes_path: str):
    """foreachBatch function keeping the current-state table up to date.

    Each batch writes its seqs, then a change row for every accepted frame.
    The last change of a key is its new state, so only the buckets of the keys
    that the batch brought are written again (``<state_root>/batch_id=N/bucket=B``).
    No folder being read is overwritten, and a replayed batch whose state is
    complete is skipped. Of each bucket, this run keeps its newest two folders.
    """
    from heliotel.operators import state as st

    written: dict[int, list[str]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{state_root}/{BATCH}={batch_id}/_SUCCESS"):
            return
        new = batches.new_frames(batch, batch_id)
        acc = conform.accepted_frames(new.drop("received_date"), catalog, distinct=False)
        batches.record(new.select("seq", "received_date"), batch_id)
        rows = st.change_rows(current_state(spark, state_root, initial_state, batch_id), acc, catalog, with_arrival=True,
                              n_updates=batches.recorded(batch_id))
        write_batch(rows, changes_path, batch_id)
        # An empty batch leaves no folder to read.
        changes = (spark.read.schema(rows.schema).parquet(f"{changes_path}/{BATCH}={batch_id}")
                   if path_exists(spark, f"{changes_path}/{BATCH}={batch_id}") else rows.limit(0))
        last = changes.filter("newest")
        touched = [r[0] for r in last.select(state_bucket().alias("bucket")).distinct().collect()]  # at most STATE_BUCKETS
        others = current_state(spark, state_root, initial_state, batch_id, touched).join(last.select("id"), "id", "left_anti")
        state = last.select(*initial_state.columns).unionByName(others)
        (state.withColumn("bucket", state_bucket()).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")  # which marks a complete folder
         .partitionBy("bucket").parquet(f"{state_root}/{BATCH}={batch_id}"))
        for bucket in touched:
            kept = written.setdefault(bucket, [])
            kept.append(f"{state_root}/{BATCH}={batch_id}/bucket={bucket}")
            if len(kept) > 2:
                remove_written(spark, kept.pop(0))

    return handle
