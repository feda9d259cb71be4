"""One timeline per car from several sources, each filling what the others miss."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.catalog import HISTORY_SIGNALS
from heliotel.functions.keys import normal_key, source_key
from heliotel.sources.tables import event_date

# The sources in rising order of who wins when two values arrived at the same moment.
ORIGINS = ("history", "feed", "upload")

# Event times before the year 2000 come from clocks that were never set.
CLOCK_SET_MS = 946_684_800_000

TIMELINE_SCHEMA = ("source_id string, timestamp bigint, event_date date, "
                   + ", ".join(f"{s} double" for s in HISTORY_SIGNALS) + ", origins array<string>, merged bigint")


def order_number(time: Column, rank: Column | int, id_: Column) -> Column:
    """One decimal that sorts by time (microseconds or coarser), then rank (0 to 3), then a 64-bit id.

    Unlike a struct, a hash aggregate can hold it. A missing time sorts first.
    """
    rank = F.lit(rank) if isinstance(rank, int) else rank
    time = F.coalesce(time, F.lit(-(10 ** 16))).cast("decimal(17,0)")
    return (time * F.lit(Decimal(10 ** 20)) + rank.cast("decimal(1,0)") * F.lit(Decimal(2 * 10 ** 19))
            + id_.cast("decimal(19,0)"))


def from_source(rows: DataFrame, origin: str, arrived: Column, id_: Column, merged: Column | None = None) -> DataFrame:
    """``rows`` (source_id, timestamp, the history signals) as input of :func:`merge_sources`.

    ``merged`` is the number of input rows that each one stands for, one by default.
    """
    key = normal_key(source_key("source_id")).alias("source_id")
    return rows.select(key, "timestamp", *HISTORY_SIGNALS, F.lit(origin).alias("origin"), arrived.alias("arrived_at"),
                       order_number(F.unix_micros(arrived), ORIGINS.index(origin), id_).alias("arrival"),
                       (F.lit(1).cast("long") if merged is None else merged).alias("merged"))


def last_lines(rows: DataFrame) -> DataFrame:
    """The accepted lines of one file, key and event time as one row: per signal the last non-null value in line order.

    Rejected lines are passed over here. A filter before it would check every cell of a line once more.
    """
    last = [F.max_by(s, F.when(F.col("accepted") & F.col(s).isNotNull(), F.col("line_no"))).alias(s) for s in HISTORY_SIGNALS]
    lines = rows.groupBy("source_id", "timestamp", "received_at", "file_id").agg(*last, F.count_if("accepted").alias("lines"))
    return lines.filter("lines > 0")


def merge_sources(rows: DataFrame) -> DataFrame:
    """One row per key and event time. Each signal takes the non-null value that arrived last.

    A plain hash aggregate: copies and overlapping sources are combined before the shuffle.
    """
    last = [F.max_by(s, F.when(F.col(s).isNotNull(), F.col("arrival"))).alias(s) for s in HISTORY_SIGNALS]
    held = [F.max(F.col("origin") == o).alias(f"_{o}") for o in ORIGINS]
    merged = rows.groupBy("source_id", "timestamp").agg(*last, *held, F.sum("merged").alias("merged"))
    origins = F.array_compact(F.array(*[F.when(F.col(f"_{o}"), F.lit(o)) for o in sorted(ORIGINS)]))
    return merged.select("source_id", "timestamp", event_date(F.col("timestamp")).alias("event_date"), *HISTORY_SIGNALS,
                         origins.alias("origins"), "merged")
