"""Exact Jaccard join of documents on word shingles, with signature trees.

Documents with equal shingle sets form a class, and only classes are compared. Min-hash bands gather
the classes that could be similar into clusters; a pair at the threshold shares no band with a chance
below 1e-8 (at 80 percent). Within a cluster a signature tree joins the classes exactly: each node holds the OR of its
members' token bitmaps and their range of sizes, and a traversal of pairs of nodes drops a pair when
even the largest possible overlap is too small, or when all its members are linked already.

A cluster too large for one task is split into blocks. Every block also gets a few shared pivots, which
links the bulk of a large family at once. Classes outside the bulk are then compared with all others, two
blocks to a task. Blocks hold a narrow range of set sizes, and only those near enough in size to link meet.

Null and empty texts have no shingles and link with nothing. Rows with one doc_id and text are one
document. An empty table gives an empty result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.llm import words as W
from heliotel.llm.components import components

SHINGLE_WORDS, PERCENT = 4, 85
BANDS, BAND_ROWS = 48, 5
BLOCK_SHINGLES, PIVOTS = 2_000_000, 4
BITMAP_WORDS, FANOUT, FRONTIER = 32, 8, 100_000
_KEY_BITS = np.uint64(52)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys (52 bits) of each text in order, and where each text's begin. A shorter text is one shingle."""
    found = W.split_words(*W.text_bytes(text), lower=True)
    keys, at = W.window_keys(found.key, found.first, size)
    owner = found.text()[at]
    n = np.diff(found.first)
    for length in range(1, size):
        short = np.flatnonzero(n == length)
        key = np.full(len(short), length, np.uint64)
        for k in range(length):
            key = W.mix(key + found.key[found.first[short] + k])
        keys, owner = np.concatenate([keys, key]), np.concatenate([owner, short])
    held = np.unique((owner.astype(np.uint64) << _KEY_BITS) | (keys >> (np.uint64(64) - _KEY_BITS)))
    first = np.searchsorted(held >> _KEY_BITS, np.arange(len(text) + 1, dtype=np.uint64))
    return held & ((np.uint64(1) << _KEY_BITS) - np.uint64(1)), first


def _per_text(keys: np.ndarray, first: np.ndarray, fold, empty) -> np.ndarray:
    full = np.diff(first) > 0
    out = np.full(len(first) - 1, empty, np.uint64)
    if full.any():
        out[full] = fold.reduceat(keys, first[:-1][full])
    return out


def _features(text: pa.Array, size: int, with_bands: bool) -> pa.Array:
    keys, first = shingle_sets(text, size)
    n = np.diff(first)
    same = W.mix(_per_text(W.mix(keys), first, np.add, 0) + n.astype(np.uint64))
    out = [pa.array(n), pa.array(same.view(np.int64))]
    if with_bands:
        spread = W.mix(keys)
        bands = np.empty((len(n), BANDS), np.uint64)
        for b in range(BANDS):
            key = np.full(len(n), b, np.uint64)
            for k in range(b * BAND_ROWS, (b + 1) * BAND_ROWS):
                key = W.mix(key + _per_text(spread * _FACTORS[k], first, np.minimum, 0))
            bands[:, b] = key
        at = pa.array(np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32))
        out.append(pa.ListArray.from_arrays(at, pa.array(bands[n > 0].ravel().view(np.int64))))
    return pa.StructArray.from_arrays(out, ["n_shingles", "set_key", "bands"][:len(out)])


def features(text: Column, size: int, with_bands: bool) -> Column:
    """n_shingles, set_key and, if wanted, the min-hash bands of each text."""
    schema = "n_shingles long, set_key long" + ", bands array<long>" * with_bands

    @F.arrow_udf(schema)
    def of_batch(text: pa.Array) -> pa.Array:
        done = [_features(text[a:b], size, with_bands) for a, b in W.parts(text)]
        return pa.concat_arrays(done) if done else _features(text, size, with_bands)

    return of_batch(text.cast("string"))


def shingles(text: Column, size: int) -> Column:
    """The distinct shingle keys of each text."""
    @F.arrow_udf("array<long>")
    def of_batch(text: pa.Array) -> pa.Array:
        done = []
        for a, b in W.parts(text):
            keys, first = shingle_sets(text[a:b], size)
            done.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(keys.view(np.int64))))
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int64()))

    return of_batch(text.cast("string"))


def text_key(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


class Forest:
    """Union-find over a block's members, with flat labels."""

    def __init__(self, labels: np.ndarray):
        self.label = np.unique(labels, return_inverse=True)[1]

    def join(self, members: np.ndarray) -> None:
        held = np.unique(self.label[members])
        if len(held) > 1:
            self.label[np.isin(self.label, held)] = held[0]


def _overlaps(of: int, others: np.ndarray, token: np.ndarray, first: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Number of tokens that member ``of`` shares with each of ``others``."""
    mine = token[first[of]:first[of + 1]]
    marked[mine] = 1
    n = first[others + 1] - first[others]
    begin = np.concatenate([[0], np.cumsum(n)[:-1]])
    at = np.arange(n.sum()) + np.repeat(first[others] - begin, n)
    shared = np.add.reduceat(marked[token[at]], begin, dtype=np.int64)
    marked[mine] = 0
    return shared


def _levels(bits: np.ndarray, size: np.ndarray, extra: np.ndarray, label: np.ndarray, side: np.ndarray) -> list[dict]:
    """The tree from its leaves up: OR of bitmaps, size range, most tokens beyond the bitmap, and the label and side all members share, else -1."""
    levels = [{"bits": bits, "least": size, "most": size, "extra": extra, "label": label, "side": side}]
    while len(levels[-1]["least"]) > FANOUT:
        low, at = levels[-1], np.arange(0, len(levels[-1]["least"]), FANOUT)
        shared = {}
        for of in ("label", "side"):
            top, bottom = np.maximum.reduceat(low[of], at), np.minimum.reduceat(low[of], at)
            shared[of] = np.where(top == bottom, top, -1)
        levels.append({"bits": np.bitwise_or.reduceat(low["bits"], at), "least": np.minimum.reduceat(low["least"], at),
                       "most": np.maximum.reduceat(low["most"], at), "extra": np.maximum.reduceat(low["extra"], at), **shared})
    return levels


def _may_link(level: dict, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether members of node a and of node b could still be similar and are not linked yet."""
    need = percent * (level["least"][a] + level["least"][b])
    keep = np.logical_and.reduce([(level[of][a] != level[of][b]) | (level[of][a] < 0) for of in ("label", "side")])
    keep &= (100 + percent) * np.minimum(level["most"][a], level["most"][b]) >= need
    a, b, need = a[keep], b[keep], need[keep]
    common = np.bitwise_count(level["bits"][a] & level["bits"][b]).sum(1, dtype=np.int64) + np.minimum(level["extra"][a], level["extra"][b])
    keep[keep] = (100 + percent) * common >= need
    return keep


def tree_join(keys: np.ndarray, first: np.ndarray, labels: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Labels of the members after linking all similar pairs; pairs on one side (0 or 1) are left to other tasks, -1 is no side.

    keys: the members' sets end to end, each in order; first: where each begins. Equal labels are linked already.
    """
    size = np.diff(first)
    token = np.unique(keys, return_inverse=True)[1]
    marked = np.zeros(int(token.max()) + 1, np.uint8)
    forest = Forest(labels)
    everyone = np.arange(len(size))
    for pivot in everyone[::max(1, len(size) // PIVOTS)] if len(size) > 2 * FANOUT else []:
        shared = _overlaps(pivot, everyone, token, first, marked)
        forest.join(everyone[(100 + percent) * shared >= percent * (size[pivot] + size)])

    order = np.lexsort((keys[first[:-1]], forest.label, side))
    bits = np.zeros((len(size), BITMAP_WORDS), np.uint64)
    slot = keys % np.uint64(BITMAP_WORDS * 64)
    np.bitwise_or.at(bits, (np.repeat(everyone, size), (slot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (slot & np.uint64(63)))
    extra = size - np.bitwise_count(bits).sum(1, dtype=np.int64)
    levels = _levels(bits[order], size[order], extra[order], forest.label[order], side[order])
    a, b = np.triu_indices(len(levels[-1]["least"]), 0 if len(levels) > 1 else 1)
    open_pairs = [(len(levels) - 1, a, b)]
    while open_pairs:
        depth, a, b = open_pairs.pop()
        keep = _may_link(levels[depth], a, b, percent)
        a, b = a[keep], b[keep]
        if depth == 0:
            for one in np.unique(a):
                left, right = order[one], order[b[a == one]]
                right = right[forest.label[right] != forest.label[left]]
                if len(right):
                    shared = _overlaps(left, right, token, first, marked)
                    forest.join(np.append(right[(100 + percent) * shared >= percent * (size[left] + size[right])], left))
            continue
        for low in range(0, len(a), FRONTIER // FANOUT ** 2):
            part = slice(low, low + FRONTIER // FANOUT ** 2)
            step = np.arange(FANOUT)
            c = (a[part, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            d = (b[part, None, None] * FANOUT + step + 0 * step[:, None]).ravel()
            n = len(levels[depth - 1]["least"])
            real = (c < n) & (d < n) & ((c < d) | ((c == d) & (depth > 1)))
            open_pairs.append((depth - 1, c[real], d[real]))
    return forest.label


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that span the similar members of each pair of blocks."""
    def of_block(block: pa.Table) -> pa.Table:
        sets = block["keys"].combine_chunks()
        first = sets.offsets.to_numpy().astype(np.int64)
        node = block["set_key"].to_numpy()
        label = tree_join(sets.values.to_numpy().view(np.uint64)[first[0]:first[-1]], first - first[0], block["root"].to_numpy(),
                          block["side"].to_numpy(), percent)
        _, head, at = np.unique(label, return_index=True, return_inverse=True)
        return pa.table({"a": node, "b": node[head[at]]})

    return members.groupBy("cluster", "block", "other").applyInArrow(of_block, "a long, b long").where("a != b")


def _paired(large: DataFrame, percent: int) -> DataFrame:
    """Members of ``large`` once for each pair of blocks that their own takes part in.

    Blocks hold about BLOCK_SHINGLES shingles of sets from one size step, of the bulk or outside it. A step is
    as wide as similar sets may differ, so they lie in one step or in two neighbours. Bulk never meets bulk.
    """
    width = max(-math.log(percent / 100) * (1 + 1e-9), 0.01)
    large = large.drop("block").withColumns({"step": F.floor(F.log("n_shingles") / width), "rest": F.col("root") != F.col("bulk")})
    counts = large.groupBy("cluster", "rest", "step").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    number = "part * 1048576 + step * 2 + int(rest)"
    blocks = counts.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumn("number", F.expr(number))
    pairs = (blocks.alias("a").join(blocks.alias("b"), F.expr("a.cluster = b.cluster and b.step between a.step - 1 and a.step + 1 and a.number <= b.number and (a.rest or b.rest)"))
             .selectExpr("a.cluster pair_cluster", "a.number block", "b.number other"))
    visits = (pairs.withColumn("side", F.explode(F.expr("if(block = other, array(-1), array(0, 1))")))
              .withColumn("visitor", F.expr("if(side = 1, other, block)")))
    members = large.join(counts, ["cluster", "rest", "step"]).withColumn("part", F.expr("pmod(xxhash64(set_key, 2), parts)")).withColumn("number", F.expr(number))
    return (members.join(visits, F.expr("cluster = pair_cluster and number = visitor"))
            .select("cluster", "block", "other", "set_key", "keys", "root", "side"))


def _clusters(classes: DataFrame) -> DataFrame:
    """(node, root) of the classes that share a band with another one."""
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last")).where("head != last")
    return components(banded.join(heads, "band").select(F.col("set_key").alias("a"), F.col("head").alias("b")))


def similar_classes(docs: DataFrame, found: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(set_key, root): the component of every class that is similar to another one.

    ``docs`` has doc_id and text, ``found`` the same rows' doc_id, text_key, set_key, n_shingles and bands. A class
    takes its shingles from the row with its smallest id and that row's text, as ids may be missing or shared.
    """
    classes = (found.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("of"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
               .persist(StorageLevel.DISK_ONLY))
    clusters = _clusters(classes)
    wanted = (classes.drop("bands").join(clusters.select(F.col("node").alias("set_key"), F.col("root").alias("cluster")), "set_key"))
    blocks = wanted.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("id"), "text", text_key("text").alias("key")).where("text is not null")
    members = (wanted.join(blocks, "cluster").join(texts, F.col("of.doc_id").eqNullSafe(F.col("id")) & (F.col("of.text_key") == F.col("key")))
               .withColumn("keys", shingles(F.col("text"), size)).drop("text", "id", "key", "of")
               .withColumn("block", F.expr("cast(pmod(xxhash64(set_key), blocks) as int)"))
               .dropDuplicates(["set_key"]).checkpoint())
    classes.unpersist()
    own = members.select("cluster", "block", F.col("block").alias("other"), "set_key", "keys", F.col("set_key").alias("root"), F.lit(-1).alias("side"))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return components(_links(own, percent)).withColumnRenamed("node", "set_key")
    pivots = (large.groupBy("cluster", "blocks").agg(F.slice(F.array_sort(F.collect_set(F.when(F.expr("pmod(xxhash64(set_key, 1), blocks * 64) = 0"), F.col("set_key")))), 1, PIVOTS).alias("pivot"))
              .select("cluster", F.explode("pivot").alias("set_key")))
    visits = F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b != block)"))
    shared = (large.join(pivots, ["cluster", "set_key"]).withColumn("block", visits)
              .select("cluster", "block", F.col("block").alias("other"), "set_key", "keys", F.col("set_key").alias("root"), F.lit(1).alias("side")))
    links = _links(own.union(shared), percent).checkpoint()
    linked = components(links).withColumnRenamed("node", "set_key")
    large = large.join(linked, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    bulk = (large.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", "count").alias("bulk")))
    large = large.join(bulk, "cluster").checkpoint()
    return components(links.union(_links(_paired(large, percent), percent))).withColumnRenamed("node", "set_key")


def groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Shingle measures of each document, and (set_key, component_id) of every class with a set."""
    docs = docs.select("doc_id", "text")
    found = docs.select("doc_id", text_key("text").alias("text_key"), features(F.col("text"), size, True).alias("f")).select("doc_id", "text_key", "f.*").persist(StorageLevel.DISK_ONLY)
    linked = similar_classes(docs, found, size, percent)
    least = found.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    least = least.join(linked, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found, least.join(smallest, "root").select("set_key", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id of its group of linked documents) for each document."""
    found, classes = groups(docs)
    return (found.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``docs`` without the documents that have a linked one with a smaller doc_id; columns stay as they are."""
    columns = docs.columns
    _, classes = groups(docs, size, percent)
    classes = classes.select(F.col("set_key").alias("set_key_"), F.col("component_id").alias("kept_id_"))
    return (docs.withColumn("features_", features(F.col("text"), size, False))
            .join(classes, (F.col("features_.set_key") == F.col("set_key_")) & (F.col("features_.n_shingles") > 0), "left")
            .where(F.col("set_key_").isNull() | F.col("doc_id").eqNullSafe(F.col("kept_id_"))).select(*columns))
