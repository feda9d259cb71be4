"""Ordered scans per key that do not put a whole key into one task.

Operations such as "the previous frame of this car", "the run this frame
belongs to" or "the largest timestamp seen so far" are defined over a key's
full order. A plain ``Window.partitionBy(key)`` sends every row of a key to
one task, and the default key ``latest`` can hold a large share of all rows.

Here rows are windowed by ``(key, bucket)``, where the bucket is a fixed-width
slice of a time column that is monotone in the order. Values cross bucket
edges through a bucket-level table (one row per key and non-empty bucket),
which is small, and is windowed by key alone. The wide row data is shuffled
once, by ``(key, bucket)``, and later joins on the same columns reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Default bucket width: ten minutes of the ordering time column, in ms.
DEFAULT_BUCKET_MS = 600_000

BUCKET = "_bucket"


def with_bucket(df: DataFrame, time_ms: Column | str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return df.withColumn(BUCKET, F.floor(t / F.lit(bucket_ms)).cast("long"))


# Wide rows that a task takes on average, at most.
TASK_ROWS = 50_000


def parts_for(spark: SparkSession, rows: int) -> int | None:
    """Partitions for so many wide rows, or None when the session's own number of partitions is enough."""
    parts = -(-rows // TASK_ROWS)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def colocate(df: DataFrame, keys: list[str], dedupe: bool = False, parts: int | None = None) -> DataFrame:
    """Hash-partition bucketed rows by ``(keys, bucket)``, optionally dropping identical rows.

    The windows and bucket aggregates below need exactly this partitioning,
    and a ``distinct`` on rows that include the key and bucket is satisfied by
    it too, so removing repeated deliveries here costs no extra shuffle.
    ``parts`` is the number of partitions (see :func:`parts_for`).
    """
    out = df.repartition(parts, *keys, BUCKET) if parts else df.repartition(*keys, BUCKET)
    return out.distinct() if dedupe else out


def _order_cols(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each of ``values`` and ``order``: that column on the preceding row
    of the same key in ``order``, or null on a key's first row. Also adds ``has_prev``.

    ``df`` must carry the bucket column of :func:`with_bucket`; ``order`` must be
    unique within a key.
    """
    carry_cols = list(dict.fromkeys(list(order) + list(values)))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    local = df.select("*", F.lag(F.lit(True)).over(w).isNotNull().alias("_inner"),
                      *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carry_cols])
    last = (df.groupBy(*keys, BUCKET)
            .agg(F.max_by(F.struct(*carry_cols), F.struct(*_order_cols(order))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last.select(*keys, BUCKET, F.lag("_last").over(wb).alias("_carry"))
    out = local.join(carry, [*keys, BUCKET], "left")
    cols = [F.col(c) for c in df.columns]
    cols.append(F.when(F.col("_inner"), F.lit(True)).otherwise(F.col("_carry").isNotNull()).alias("has_prev"))
    for c in carry_cols:
        cols.append(F.when(F.col("_inner"), F.col(f"_lp_{c}"))
                    .otherwise(F.col("_carry")[c]).alias(prefix + c))
    return out.select(*cols)


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of the key up to and including this one have ``flag`` true."""
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_within", F.sum(F.col(flag).cast("long")).over(w))
    per = df.groupBy(*keys, BUCKET).agg(F.sum(F.col(flag).cast("long")).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = local.join(offsets, [*keys, BUCKET], "left")
    return out.select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_within")).alias(name))


def prior_max(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the key strictly before this one."""
    w = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn("_within", F.max(value).over(w))
    per = df.groupBy(*keys, BUCKET).agg(F.max(value).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, BUCKET, F.max("_m").over(wb).alias("_before"))
    out = local.join(carry, [*keys, BUCKET], "left")
    best = F.greatest(F.col("_within"), F.col("_before"))
    return out.select(*[F.col(c) for c in df.columns], best.alias(name))


def last_known(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its last non-null value of the key up to and including the row."""
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [F.col(c) for c in df.columns if c not in values]
    local = df.select(*others, F.lead(F.lit(True)).over(w).isNull().alias("_final"),
                      *[F.last(v, ignorenulls=True).over(upto).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = (local.filter("_final")
             .select(*keys, BUCKET, *[F.last(v, ignorenulls=True).over(before).alias(f"_c_{v}") for v in values]))
    return (local.join(carry, [*keys, BUCKET], "left")
            .select(*others, *[F.coalesce(v, f"_c_{v}").alias(v) for v in values]))


def runs(df: DataFrame, keys: list[str], order: list[str], value: str, time_ms: str,
         bucket_ms: int = DEFAULT_BUCKET_MS, dedupe: bool = False) -> DataFrame:
    """Number maximal runs of equal ``value`` per key in ``order``.

    Adds ``run_start`` (true on a run's first row), ``run_no`` (1, 2, ...
    per key) and ``prev_<value>`` (the value on the preceding row). Rows where
    ``value`` is null must be removed by the caller. ``dedupe`` drops
    identical rows first (repeated deliveries).
    """
    b = colocate(with_bucket(df, time_ms, bucket_ms), keys, dedupe)
    p = with_previous(b, keys, order, [value])
    p = p.withColumn("run_start", ~F.col("has_prev") | (F.col("prev_" + value) != F.col(value)))
    return running_count(p, keys, order, "run_start", "run_no")


def pairs(df: DataFrame, keys: list[str], order: list[str], values: list[str], time_ms: str,
          bucket_ms: int = DEFAULT_BUCKET_MS, dedupe: bool = False) -> DataFrame:
    """Consecutive row pairs per key: each row with ``prev_*`` of the row before it.

    A key's first row has no pair and is left out. ``dedupe`` drops identical
    rows first.
    """
    b = colocate(with_bucket(df, time_ms, bucket_ms), keys, dedupe)
    return with_previous(b, keys, order, values).filter("has_prev").drop("has_prev", BUCKET)
