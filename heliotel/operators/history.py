"""History table operators: projection, dense ids, windowed reads.

Dense ids need a global order. A global ``row_number`` runs in one task, so
``dense_index`` range-partitions by the order instead, numbers rows inside
each partition, and offsets every partition by the row counts of the
partitions before it. The ordered rows are checkpointed to the shared
checkpoint folder first, so both passes see the same partitions and a lost
executor cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotel.session import shared_dir
from heliotel.sources.tables import event_date

_PART_BITS = 33


def dense_index(df: DataFrame, order: list[Column], start: int = 0, name: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order`` (which must be unique)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright("_row", _PART_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_row") - F.shiftleft(F.col("_part"), _PART_BITS)
    out = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.lit(start) + F.col("_off") + local + F.lit(1)).drop("_row", "_part", "_off")


def max_id(history: DataFrame) -> int:
    """Largest id in a history table, 0 when it is empty (one aggregate value)."""
    v = history.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def assign_ids(frames: DataFrame, top: int, order=("received_at", "seq")) -> DataFrame:
    """Dense ids top+1, top+2, ... in arrival order."""
    return dense_index(frames, [F.col(c) for c in order], top, "id")


def history_read(history: DataFrame, start: int | None = None, end: int | None = None,
                 limit: int | None = None) -> DataFrame:
    """Rows with start <= timestamp < end, newest first (timestamp, then id, descending),
    numbered by ``position``; only the first ``limit`` rows when given.

    A table partitioned by ``event_date`` is pruned to the dates of the window.
    """
    df = history
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(start))
        if "event_date" in df.columns:
            df = df.filter(F.col("event_date") >= event_date(F.lit(start)))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(end))
        if "event_date" in df.columns:
            df = df.filter(F.col("event_date") <= event_date(F.lit(end)))
    order = [F.col("timestamp").desc(), F.col("id").desc()]
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return dense_index(df, order, 0, "position")
