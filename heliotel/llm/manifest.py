"""Merkle manifest: one digest for a whole table, one for each group of its rows, and a proof for every row.

A row's leaf is the digest of its fields. Each group has a tree of its leaves in order of id, and the
groups' roots have one above them. A tree is cut into blocks of up to 2 ** HEIGHT leaves. A task builds one
block and keeps its nodes in van Emde Boas order: the upper half of the levels first, then each subtree
below it, all laid out the same way. A path from leaf to root so touches few stretches of memory, whatever
their size. The roots of the blocks are the leaves of the next round, until one block holds a tree's root.

Proofs come down the same way: a block's siblings follow from its own nodes, those above it from the block
that holds its root. No task holds more than one block, so a group may have any number of rows.

Null is a group of its own and comes first. Rows with equal ids, or none, are ordered by their leaf, so that
repeated rows get proofs of their own. A null field differs from an empty one. An empty table has no proofs.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotel.operators.history import dense_index
from heliotel.session import run_dir

#: Levels below the root of a block; a full one has 4,096 leaves.
HEIGHT = 12
#: Rows, as a power of two, that one task numbers within their tree.
STRETCH = 13
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
STEPS = "array<struct<before: string, after: string>>"


def leaf(fields: list[Column]) -> Column:
    """Digest of a row: each field's length in bytes and its text, ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(*nodes: str) -> str:
    """Digest of nodes that lie side by side."""
    return sha256("".join(nodes).encode()).hexdigest()


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` at ``depth`` of a complete tree of so many levels."""
    at = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        at += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


class Block:
    """A subtree of ``width`` leaves; ``held`` has the 32 bytes of every node, in van Emde Boas order."""

    def __init__(self, levels: int, width: int, held: bytes | None = None):
        self.levels, self.width = levels, width
        self.held = (np.zeros(((1 << levels) - 1, 32), np.uint8) if held is None else np.frombuffer(held, np.uint8).reshape(-1, 32))

    def places(self, depth: int) -> np.ndarray:
        """Where the nodes at ``depth`` lie; the last run of a level may lack its second half."""
        return address(self.levels, depth, np.arange(-(-self.width >> (self.levels - 1 - depth))))

    def build(self, leaves: list[str]) -> str:
        """Fill all levels from the leaves up; returns the root."""
        row = leaves
        for depth in range(self.levels - 1, -1, -1):
            if depth < self.levels - 1:
                row = [parent(*row[k:k + 2]) for k in range(0, len(row), 2)]
            self.held[self.places(depth)] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        return row[0]

    def rows(self) -> list[list[str]]:
        """Nodes of each level, leaves first."""
        texts = [self.held[self.places(depth)].tobytes().hex() for depth in range(self.levels - 1, -1, -1)]
        return [[text[k:k + 64] for k in range(0, len(text), 64)] for text in texts]


def siblings(rows: list[list[str]], one: int) -> list[tuple[str, str]]:
    """What stands before and after the path of leaf ``one``, level by level; the last node may stand alone."""
    out = []
    for row in rows[:-1]:
        out.append((row[one - 1], "") if one & 1 else ("", row[one + 1] if one + 1 < len(row) else ""))
        one >>= 1
    return out


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in steps:
        node = parent(before, node, after)
    return node


def _grow(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Blocks of every round, from the leaves up. ``nodes``: tree, size (leaves of the tree), place, node, id, found."""
    id_type = nodes.schema["id"].dataType.simpleString()
    schema = f"tree string, size long, block long, width int, levels int, root string, held binary, ids array<{id_type}>, found array<string>"

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        block = Block(min(HEIGHT, (size - 1).bit_length()) + 1, len(rows))
        root = block.build(rows["node"].to_pylist())
        one = {"tree": rows["tree"][0].as_py(), "size": size, "block": rows["block"][0].as_py(), "width": len(rows), "levels": block.levels,
               "root": root, "held": block.held.tobytes(), "ids": rows["id"].to_pylist(), "found": rows["found"].to_pylist()}
        lists = {"ids": pa.list_(rows["id"].type), "found": pa.list_(pa.string()), "width": pa.int32(), "levels": pa.int32()}
        return pa.table({name: pa.array([value], lists.get(name)) for name, value in one.items()})

    rounds = []
    while True:
        blocks = nodes.withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block").applyInArrow(build, schema)
        blocks.write.parquet(f"{path}/{len(rounds)}")
        rounds.append(nodes.sparkSession.read.schema(schema).parquet(f"{path}/{len(rounds)}"))
        above = rounds[-1].where(F.col("size") > 1 << HEIGHT)
        if above.isEmpty():
            return rounds
        nodes = above.select("tree", F.shiftright(F.col("size") + ((1 << HEIGHT) - 1), HEIGHT).alias("size"), F.col("block").alias("place"),
                             F.col("root").alias("node"), F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("string").alias("found"))


def _placed(rows: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, in order of id, and the size of the tree.

    The trees' sizes meet the rows stretch by stretch, which spreads a tree that holds most rows over many tasks.
    """
    stretch = F.shiftright("at", STRETCH)
    rows = dense_index(rows, [F.col("tree"), F.col("id"), F.col("node")], -1, "at").withColumn("stretch", stretch)
    trees = rows.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("size"), F.sequence(F.min(stretch), F.max(stretch)).alias("all"))
    return (rows.join(trees.select("tree", "first", "size", F.explode("all").alias("stretch")), ["tree", "stretch"])
            .select("tree", "size", (F.col("at") - F.col("first")).alias("place"), "node", "id", "found"))


def _leaf_steps(blocks: DataFrame) -> DataFrame:
    """Each leaf of ``blocks`` with its place, its id as text and the siblings on its way to the root."""
    def each(batches):
        for batch in batches:
            for row in batch.to_pylist():
                levels, n, first = Block(row["levels"], row["width"], row["held"]).rows(), row["width"], row["block"] << HEIGHT
                steps = [[{"before": a, "after": b} for a, b in siblings(levels, k)] + row["steps"] for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n), pa.array(range(first, first + n), pa.int64()), pa.array(row["ids"], pa.string()), pa.array(levels[0]),
                     pa.array(steps, pa.list_(_STEP)), pa.array([row["subroot"]] * n)], ["tree", "block", "id", "node", "steps", "subroot"])

    blocks = blocks.select("tree", "block", "width", "levels", "held", F.col("ids").cast("array<string>").alias("ids"), "steps", "subroot")
    return blocks.mapInArrow(each, f"tree string, block long, id string, node string, steps {STEPS}, subroot string")


def _with_steps(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The blocks of the first round with the siblings above them. ``tops``: the steps above each tree's root, and that root."""
    above = None
    for blocks in reversed(rounds):
        found = blocks.where(F.col("size") <= 1 << HEIGHT).join(tops, "tree")
        if above is not None:
            found = found.unionByName(blocks.where(F.col("size") > 1 << HEIGHT).join(above, ["tree", "block"]))
        above = _leaf_steps(found).select("tree", "block", "steps", "subroot")
    return found


def _proofs(blocks: DataFrame, root: str, id_name: str) -> DataFrame:
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def each(batches):
        for batch in batches:
            ids = batch.column("ids")
            for k, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                levels = Block(row["levels"], row["width"], row["held"]).rows()
                above = [(s["before"], s["after"]) for s in row["steps"]]
                steps = [siblings(levels, one) + above for one in range(row["width"])]
                folded = [fold(new or old, s) for new, old, s in zip(row["found"], levels[0], steps)]
                proofs = [parent(*[x for pair in s for x in pair]) for s in steps]
                columns = [ids[k].values, levels[0], [row["subroot"]] * row["width"], [root] * row["width"], proofs, folded, [f == root for f in folded]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                                 [id_name, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return blocks.select("ids", "width", "levels", "held", "found", "steps", "subroot").mapInArrow(
        each, f"`{id_name}` {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def prove(rows: DataFrame, group: str, id_name: str, fields: list[Column], found: list[Column], path: str | None = None) -> DataFrame:
    """Seal ``rows`` and check each one's present state, ``found``, against the proof of its sealed ``fields``.

    Returns, for each row: its id, ``leaf``, ``subroot`` (its group's), ``root``, ``proof_sha256`` (digest of the
    siblings on its way to the root), ``folded_root`` (what follows from the present state) and ``verified``.
    The blocks stay under ``path`` (a new run folder by default): ``groups`` and ``whole``, one folder for each round.
    """
    spark = rows.sparkSession
    path = path or run_dir(spark, "manifest")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first
    sealed = rows.select(name.alias("tree"), F.col(id_name).alias("id"), leaf(fields).alias("node"), leaf(found).alias("now"))
    sealed = sealed.select("tree", "id", "node", F.expr("nullif(now, node)").alias("found"))
    groups = _grow(_placed(sealed), f"{path}/groups")
    roots = [b.where(F.col("size") <= 1 << HEIGHT).select("tree", "root") for b in groups]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.union(more)
    whole = _grow(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("node"),
                                          F.lit(None).cast("string").alias("found"))), f"{path}/whole")
    top = whole[-1].select("root").first()
    root = top["root"] if top else ""
    start = spark.createDataFrame([("", [], root)], f"tree string, steps {STEPS}, subroot string")
    tops = _leaf_steps(_with_steps(whole, start)).select(F.col("id").alias("tree"), "steps", F.col("node").alias("subroot"))
    return _proofs(_with_steps(groups, tops), root, id_name)
