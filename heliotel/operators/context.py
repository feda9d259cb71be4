"""What surrounds an episode: the readings before it, other episodes over its start, and early warnings.

Each question is a join on (key, time bucket), so only rows close in time meet, however many a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.functions.catalog import Catalog
from heliotel.operators.conform import q, sql_str
from heliotel.operators.timeline import order_number

# Interval lengths by doubling: level 0 holds those of up to a minute, the last those of about 136 years.
_SHORTEST_MS, _LEVELS = 60_000, 27


def _bucket(time: Column, width: Column | int) -> Column:
    return F.floor(time / (F.lit(width) if isinstance(width, int) else width)).cast("long")


def readings_before(moments: DataFrame, readings: DataFrame, values: list[str], within_ms: int) -> DataFrame:
    """``moments`` (key, at) with the newest non-null value of each of ``values`` from ``within_ms`` before ``at`` up to it.

    ``readings``: key, timestamp, seq and the values. A moment without such a value gets null.
    """
    asked = moments.withColumn("bucket", F.explode(F.array(_bucket(F.col("at"), within_ms), _bucket(F.col("at") - within_ms, within_ms))))
    seen = readings.withColumn("bucket", _bucket(F.col("timestamp"), within_ms)).withColumnRenamed("key", "of")
    near = (F.col("key") == F.col("of")) & (asked["bucket"] == seen["bucket"])
    in_time = (F.col("timestamp") <= F.col("at")) & (F.col("timestamp") >= F.col("at") - within_ms)
    newest = order_number(F.col("timestamp"), 0, F.col("seq"))
    found = (asked.join(seen, near & in_time).withColumn("_newest", newest).groupBy("key", "at")
             .agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_newest"))).alias(v) for v in values]))
    return moments.join(found, ["key", "at"], "left")


def covering(moments: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pairs of ``moments`` (key, at) and ``intervals`` (key, name, start_ts, end_ts, ends included) that cover them.

    An interval is filed once or twice, in buckets at least as long as itself, and a moment looks into one
    bucket of each length. So neither long intervals nor busy keys are spelled out bucket by bucket.
    """
    length = F.greatest(F.col("end_ts") - F.col("start_ts"), F.lit(1))
    level = F.greatest(F.lit(0), F.ceil(F.log2(length / F.lit(_SHORTEST_MS)))).cast("int")
    width = lambda of: F.lit(_SHORTEST_MS) * F.pow(F.lit(2.0), of).cast("long")
    filed = (intervals.withColumn("level", level).withColumn("_w", width(F.col("level")))
             .withColumn("bucket", F.explode(F.array_distinct(F.array(_bucket(F.col("start_ts"), F.col("_w")), _bucket(F.col("end_ts"), F.col("_w"))))))
             .drop("_w"))
    asked = (moments.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
             .withColumn("bucket", _bucket(F.col("at"), width(F.col("level")))))
    return (asked.join(filed, ["key", "level", "bucket"]).filter(F.col("at").between(F.col("start_ts"), F.col("end_ts")))
            .select("key", "at", "name").distinct())


def named_before(moments: DataFrame, events: DataFrame, within_ms: int) -> DataFrame:
    """Pairs of ``moments`` (key, at) and the names of ``events`` (key, name, timestamp) from ``within_ms`` before up to, not including, ``at``.

    A bucket is as long as the span that is asked for, so the span takes the end of one bucket and the
    beginning of the next. The last and the first event of each name are then all that is needed of a bucket.
    """
    ends = (events.groupBy("key", "name", _bucket(F.col("timestamp"), within_ms).alias("bucket"))
            .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    own = _bucket(F.col("at"), within_ms)
    asked = moments.withColumn("bucket", F.explode(F.array(own, own - 1)))
    in_time = F.when(F.col("bucket") == own, F.col("first") < F.col("at")).otherwise(F.col("last") >= F.col("at") - within_ms)
    return asked.join(ends, ["key", "bucket"]).filter(in_time).select("key", "at", "name").distinct()


def fault_reports(episodes: DataFrame, readings: DataFrame, violations: DataFrame, catalog: Catalog, values: list[str],
                  readings_ms: int = 60_000, warnings_ms: int = 600_000) -> DataFrame:
    """Per fault episode: how the car was driving at its start, the other faults that were on, and the signals
    that had left their range in the minutes before. Both lists follow the catalog's order."""
    of_key = lambda df: df.withColumnRenamed("source_id", "key")
    starts = episodes.select(F.col("source_id").alias("key"), F.col("start_ts").alias("at")).distinct()
    driving = readings_before(starts, of_key(readings), values, readings_ms)
    others = covering(starts, of_key(episodes).select("key", F.col("signal").alias("name"), "start_ts", "end_ts"))
    warned = named_before(starts, of_key(violations).select("key", F.col("signal").alias("name"), "timestamp"), warnings_ms)
    names = lambda df, to: df.groupBy("key", "at").agg(F.collect_set("name").alias(to))  # at most one name for each signal
    context = driving.join(names(others, "on"), ["key", "at"], "left").join(names(warned, "warned"), ["key", "at"], "left")
    ordered = "array(" + ", ".join(sql_str(s.name) for s in catalog.signals) + ")"

    def listed(names: str, alias: str) -> Column:
        return F.expr(f"filter({ordered}, s -> s <> signal AND array_contains(coalesce({names}, array()), s)) AS {alias}")

    joined = episodes.join(context, (F.col("source_id") == F.col("key")) & (F.col("start_ts") == F.col("at")))
    return joined.select("source_id", "signal", "start_ts", "end_ts", *[F.col(q(v)) for v in values], listed("`on`", "other_faults"), listed("warned", "warnings"))
