"""Shards of near equal size by sampled splitters.

Documents are ordered by a hash of their text, then of their id, so equal texts stand together and the
order says nothing about the content. A size-weighted sample of keys gives quantile boundaries that cut
the order into ranges; a range that turns out overfull, as one hot text makes it, is subdivided by
further samples. Exact sizes of the ranges then place the shard ends: a document or a small group of
equal texts stays whole, a group that would unbalance the shards is split between its documents.

A null text has size 1 like an empty one. Rows that agree in text and id may be split between two shards.
"""

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a range, ranges per shard at least, and sampled keys per range.
RANGE_BYTES, RANGES_PER_SHARD, SAMPLES = 64 << 20, 8, 32
#: A group of equal texts of up to this part of a shard stays whole.
GROUP_SHARE = 1 / 32
_GROUP_BITS = 24
_SIZE = "coalesce(octet_length(text), 0) + 1L"
_KEY = f"(shiftleft(shiftright(xxhash64(text), {_GROUP_BITS}), {_GROUP_BITS}) | (xxhash64(doc_id) & {(1 << _GROUP_BITS) - 1}L))"


def _range_of(splitters: np.ndarray, name: str):
    @F.arrow_udf("int")
    def range_of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, key.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return range_of(name)


def _sample(keys: DataFrame, rate: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys drawn with a chance of ``rate`` for each byte, and the weight of each."""
    drawn = keys.where(F.expr(f"pmod(xxhash64(key_, {seed}), 1000000000) < 1000000000 * least(1D, size_ * {rate!r}D)"))
    drawn = drawn.select("key_", F.expr(f"greatest(1D, size_ * {rate!r}D)").alias("weight")).toPandas().sort_values("key_")
    return drawn["key_"].to_numpy(np.int64), drawn["weight"].to_numpy(float)


def _quantiles(keys: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    total = np.cumsum(weight)
    return keys[np.searchsorted(total, total[-1] * np.arange(1, n) / n)] if len(keys) and n > 1 else np.empty(0, np.int64)


def _splitters(keys: DataFrame, total: int, n_ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splitters, then bytes and rows before each range and after the last."""
    drawn = _quantiles(*_sample(keys, n_ranges * SAMPLES / total, 0), n_ranges)
    splitters = np.unique(drawn >> _GROUP_BITS << _GROUP_BITS)
    for attempt in range(1, 5):
        held = keys.groupBy(_range_of(splitters, "key_").alias("range_")).agg(F.sum("size_").alias("size"), F.count("*").alias("n")).toPandas()
        size, rows = np.zeros((2, len(splitters) + 1), np.int64)
        size[held["range_"]], rows[held["range_"]] = held["size"], held["n"]
        over = np.flatnonzero((size > 2 * total / n_ranges) & (rows > 1))
        found = _sample(keys.where(_range_of(splitters, "key_").isin(over.tolist())), n_ranges * SAMPLES / total, attempt) if len(over) else None
        more = []
        for one in over:
            inside = np.searchsorted(splitters, found[0], "right") == one
            more.append(_quantiles(found[0][inside], found[1][inside], int(np.ceil(size[one] * n_ranges / total))))
        finer = np.union1d(splitters, np.concatenate(more)) if more else splitters
        if len(finer) == len(splitters) or attempt == 4:
            return splitters, np.concatenate([[0], np.cumsum(size)]), np.concatenate([[0], np.cumsum(rows)])
        splitters = finer


def shard(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with size, shard (0 up to n_shards - 1) and slot, the gapless place in its shard."""
    docs = docs.drop("size", "shard", "slot").withColumns({"size_": F.expr(_SIZE), "key_": F.expr(_KEY)})
    keys = docs.select("key_", "size_", "doc_id").persist(StorageLevel.DISK_ONLY)
    total = keys.agg(F.sum("size_")).first()[0] or 1
    n_ranges = max(n_shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES))
    splitters, size_before, rows_before = _splitters(keys, total, n_ranges)

    @F.arrow_udf("size long, n long")
    def before(ranges: pa.Array) -> pa.Array:
        at = ranges.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(size_before[at]), pa.array(rows_before[at])], ["size", "n"])

    def placed(rows: DataFrame) -> DataFrame:
        """Bytes and rows before each row in the whole order."""
        order = Window.partitionBy("range_").orderBy("key_", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({"bytes_": F.sum("size_").over(order), "rank_": F.count(F.lit(1)).over(order)}).withColumn("before_", before("range_"))
        return rows.withColumns({"bytes_": F.expr("before_.size + bytes_ - size_"), "rank_": F.expr("before_.n + rank_ - 1")}).drop("before_")

    aims = total * np.arange(1, n_shards) // n_shards
    at_ends = np.unique(np.searchsorted(size_before, aims, "right") - 1).tolist()
    ends = placed(keys.withColumn("range_", _range_of(splitters, "key_")).where(F.col("range_").isin(at_ends)))
    around = ends.groupBy("range_", F.expr(f"shiftright(key_, {_GROUP_BITS})").alias("text_")).agg(F.min("bytes_").alias("low"), F.sum("size_").alias("size"))
    holds = F.expr(f"exists(array({', '.join(f'{a}L' for a in aims)}), aim -> aim >= low and aim < low + size)") if len(aims) else F.lit(False)
    cuts = aims.copy()
    for low, size in around.where(holds).select("low", "size").collect():
        if size <= max(GROUP_SHARE * total / n_shards, 1):
            inside = (aims >= low) & (aims < low + size)
            cuts[inside] = np.where(aims[inside] - low < size / 2, low, low + size)
    first = ends.groupBy().agg(*[F.min(F.when(F.col("bytes_") >= int(c), F.col("rank_"))).alias(f"r{k}") for k, c in enumerate(cuts)]).first() if len(cuts) else []
    n_rows = int(rows_before[-1])
    begins = [0]
    for k, cut in enumerate(cuts):  # a cut at the end of its range begins with the next range's first row
        after = int(rows_before[min(np.searchsorted(size_before, cut), len(rows_before) - 1)])
        begins.append(min(x for x in (first[k], after, n_rows) if x is not None))
    keys.unpersist()
    starts = np.array(begins)

    @F.arrow_udf("shard int, slot long")
    def shard_of(rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy(zero_copy_only=False)
        one = np.searchsorted(starts, rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(one.astype(np.int32)), pa.array(rank - starts[one])], ["shard", "slot"])

    return (placed(docs.withColumn("range_", _range_of(splitters, "key_"))).withColumn("place_", shard_of("rank_"))
            .withColumns({"size": F.col("size_"), "shard": F.col("place_.shard"), "slot": F.col("place_.slot")})
            .drop("size_", "key_", "range_", "bytes_", "rank_", "place_"))


def shard_report(docs: DataFrame, n_shards: int) -> DataFrame:
    """Size, checksum and place of each document."""
    docs = docs.select("doc_id", "text").withColumn("text_crc32", F.expr("crc32(coalesce(text, ''))"))
    return shard(docs, n_shards).selectExpr("doc_id", "size", "text_crc32", "'bytes' law", "shard", "slot", "cast(null as int) grown_shard")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write one folder of Parquet files for each shard."""
    shard(docs, n_shards).write.partitionBy("shard").parquet(path)
