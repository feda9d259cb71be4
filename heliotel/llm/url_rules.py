"""URL rules by Bloom filter cascades: exact membership for a whole corpus without a join.

A rule names a host and the start of a path. The first filter of a cascade encodes the listed rules, the
next the false positives among all keys that the corpus can ask for, the next the listed rules that pass
by mistake, and so on until none is left. For every key of that universe the answer is exact, and the
filters take about ten bits for each rule.

A null or odd URL has an empty host and path and fits no rule. Repeated rows get equal results.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W
from heliotel.session import shared_dir

BITS_PER_KEY, HASHES = 10, 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key in a filter of ``size`` bits."""
    seeds = W.mix(np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(level * HASHES))
    return (W.mix(keys.astype(np.int64).view(np.uint64)[:, None] + seeds) % np.uint64(size)).astype(np.int64)


class Cascade(NamedTuple):
    """Filters as packed bits; even ones encode listed keys, odd ones the others that pass so far."""

    filters: list

    def holds(self, keys: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(keys), bool)
        at = np.arange(len(keys))
        for level, bits in enumerate(self.filters):
            slots = _slots(keys[at], level, len(bits) * 64)
            passed = ((bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)).all(1)
            listed[at] = passed if level % 2 == 0 else ~passed
            at = at[passed]
        return listed


def _filter(keys: DataFrame, level: int, n: int) -> np.ndarray:
    """One Bloom filter over ``keys``: tasks set bits, and equal words of 64 bits are combined."""
    words = max(1, -(-n * BITS_PER_KEY // 64))

    @F.arrow_udf("array<long>")
    def slots(key: pa.Array) -> pa.Array:
        found = _slots(key.to_numpy(zero_copy_only=False), level, words * 64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * HASHES), pa.array(found.ravel()))

    held = (keys.select(F.explode(slots("key")).alias("slot"))
            .groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    out = np.zeros(words, np.uint64)
    out[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _passing(keys: DataFrame, cascade: Cascade, level: int) -> DataFrame:
    last = Cascade([np.full(1, 2 ** 64 - 1, np.uint64)] * level + cascade.filters[level:])

    @F.arrow_udf("boolean")
    def passes(key: pa.Array) -> pa.Array:
        listed = last.holds(key.to_numpy(zero_copy_only=False))
        return pa.array(listed if level % 2 == 0 else ~listed)

    return keys.where(passes("key")).distinct().checkpoint()


def build(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells the keys of ``listed`` from all others of ``universe`` (both: a long column ``key``)."""
    shared_dir(listed.sparkSession)
    listed = listed.select("key").distinct().checkpoint()
    inside, outside, cascade = listed, universe.select("key"), Cascade([])
    n = inside.count()
    while n or not cascade.filters:
        level = len(cascade.filters)
        cascade.filters.append(_filter(inside, level, n))
        passed = _passing(outside, cascade, level)
        inside, outside = passed.join(listed, "key", "left_anti").checkpoint() if level == 0 else passed, inside
        n = inside.count()
    return cascade


def split_url(url: str) -> dict:
    """Columns host (A-Z lower-cased) and path of a URL column."""
    rest = f"if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')"
    return {"host": F.expr(f"coalesce(translate(regexp_extract({rest}, '^[^/?#]*', 0), '{_UPPER}', '{_LOWER}'), '')"),
            "path": F.expr(f"coalesce(regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')")}


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, the longest rule that fits (else null) and its verdict; without a rule a page is allowed.

    rules: host, path and verdict (allow or block). A rule fits its host and all subdomains where the path starts with its own.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("n"), "verdict")
    lengths = sorted(r["n"] for r in rules.select("n").distinct().collect())
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(split_url("url"))
    labels = "split(host, '[.]')"
    starts = f"filter(array({', '.join(map(str, lengths)) or 'cast(null as int)'}), n -> length(path) >= n)"
    options = F.expr(f"""reverse(array_sort(flatten(transform(sequence(1, size({labels})), i -> transform({starts}, n -> named_struct(
        'size', length(array_join(slice({labels}, i, 999999), '.')) + n,
        'host', length(array_join(slice({labels}, i, 999999), '.')),
        'rule', concat(array_join(slice({labels}, i, 999999), '.'), substring(path, 1, n))))))))""")
    pages = pages.withColumn("options_", options).withColumn("keys_", F.expr("transform(options_, o -> xxhash64(o.rule))"))
    listed = rules.select(F.xxhash64("rule").alias("key"), "verdict")
    known = build(listed, pages.select(F.explode("keys_").alias("key")))
    blocked = build(listed.where("verdict = 'block'"), listed)

    @F.arrow_udf("at int, blocked boolean")
    def first_listed(keys: pa.Array) -> pa.Array:
        flat, n = keys.flatten().to_numpy(zero_copy_only=False), pa.compute.fill_null(pa.compute.list_value_length(keys), 0).to_numpy(zero_copy_only=False)
        owner, begin = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
        hits = np.flatnonzero(known.holds(flat))
        row, first = np.unique(owner[hits], return_index=True)
        at, block = np.zeros(len(n), np.int32), np.zeros(len(n), bool)
        at[row] = hits[first] - begin[row] + 1
        block[row] = blocked.holds(flat[hits[first]])
        return pa.StructArray.from_arrays([pa.array(at), pa.array(block)], ["at", "blocked"])

    return (pages.withColumn("found_", first_listed("keys_"))
            .withColumn("rule", F.expr("if(found_.at > 0, options_[found_.at - 1].rule, null)"))
            .withColumn("verdict", F.expr("if(found_.blocked, 'block', 'allow')")).drop("options_", "keys_", "found_"))
