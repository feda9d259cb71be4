"""Mixing sources to target weights by hierarchical budgets, with DataFrame functions only.

A token budget flows down a tree of domains, languages and sources in proportion to the weights. A node
that cannot use its part passes the rest to its siblings, and only what they cannot take either goes up
to the next level. A leaf may repeat its documents for a few epochs; its last epoch is a prefix, in a
seeded order, that ends where the leaf's budget does (to half a document).

Null level values form a node of their own. Null and empty texts have no tokens and stay with the epochs
that select them. Repeated rows share one fate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = "\x1f"
#: Leaves whose budgets may be sent to every task (about 100 bytes each); beyond it the join shuffles.
BROADCAST_LEAVES = 100_000
_PLACES = 4096


def _path(levels: list[Column]) -> Column:
    return F.concat_ws(SEPARATOR, *[F.coalesce(one.cast("string"), F.lit("\x00")) for one in levels])


def _shares(nodes: DataFrame, budgets: DataFrame | None, budget: Column) -> DataFrame:
    """Budgets of ``nodes`` (path, parent, weight, room): each gets its weight's part of the parent's, or all its room where that is less."""
    if budgets is not None:
        nodes = nodes.join(budgets.select(F.col("path").alias("parent"), F.col("budget").alias("given")), "parent")
    else:
        nodes = nodes.withColumn("given", budget)
    rising = Window.partitionBy("parent").orderBy(F.expr("if(weight > 0, room / weight, double('inf'))"), "path")
    all_of = Window.partitionBy("parent")
    nodes = (nodes.withColumn("room", F.expr("if(weight > 0, room, 0D)"))
             .withColumn("used", F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("full", F.expr("weight <= 0 or room * open <= (given - used) * weight")))
    left = F.col("given") - F.sum(F.expr("if(full, room, 0D)")).over(all_of)
    return (nodes.withColumn("budget", F.when(F.col("full"), F.col("room"))
                             .otherwise(left * F.col("weight") / F.sum(F.expr("if(full, 0D, weight)")).over(all_of)))
            .select("path", "budget"))


def budgets(leaves: DataFrame, depth: int, weights: dict[tuple, float], budget: Column, epochs: int) -> DataFrame:
    """(path, budget, tokens) of every leaf; ``leaves`` has an array column ``names`` and ``tokens``."""
    known = F.create_map(*[F.lit(x) for path, weight in weights.items() for x in (SEPARATOR.join(path), float(weight))]) if weights else None
    weight_of = lambda path: F.coalesce(known[path], F.lit(1.0)) if known is not None else F.lit(1.0)
    upto = lambda level: F.array_join(F.slice("names", 1, level), SEPARATOR)
    # A leaf under a weight of 0 takes nothing, so it gives no room to the nodes above it.
    takes = F.least(F.lit(1.0), *[weight_of(upto(level)) for level in range(1, depth + 1)]) > 0
    given = None
    for level in range(1, depth + 1):
        nodes = (leaves.groupBy(upto(level).alias("path"), upto(level - 1).alias("parent"))
                 .agg((F.sum(F.when(takes, F.col("tokens")).otherwise(0)) * epochs).cast("double").alias("room")))
        nodes = nodes.withColumn("weight", weight_of(F.col("path")))
        given = _shares(nodes, given, budget)
    return given.join(leaves.select(F.array_join("names", SEPARATOR).alias("path"), "tokens"), "path")


def mix(docs: DataFrame, levels: list[Column], weights: dict[tuple, float], share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """The selected documents, once for each epoch that takes them, with the column ``epoch``.

    levels: the tree from its top, as columns of ``docs``; weights: by path of names, 1 where it lacks one;
    share: the token budget as a part of all tokens (words between white space).
    """
    columns = docs.columns
    docs = docs.withColumns({"path_": _path(levels), "tokens_": F.expr("coalesce(regexp_count(text, '\\\\S+'), 0)")})
    place = lambda epoch: F.expr(f"xxhash64({seed}, {epoch}, doc_id, text) & {(1 << 63) - 1}L")
    leaves = docs.groupBy("path_").agg(F.sum("tokens_").alias("tokens")).select(F.split("path_", SEPARATOR, -1).alias("names"), "tokens").checkpoint()
    total, n_leaves = leaves.agg(F.sum("tokens"), F.count("*")).first()
    everywhere = F.broadcast if n_leaves <= BROADCAST_LEAVES else lambda table: table
    plan = (budgets(leaves, len(levels), weights, F.lit(float((total or 0) * share)), epochs)
            .withColumn("whole", F.expr("cast(if(tokens > 0, floor(budget / tokens + 1e-9), 0) as int)"))
            .withColumn("rest", F.expr("greatest(0D, budget - whole * tokens)")).select(F.col("path").alias("path_"), "whole", "rest")).checkpoint()

    last = (docs.select("path_", "tokens_", "doc_id", "text").join(everywhere(plan.where("rest >= 1")), "path_")
            .select("path_", "tokens_", "rest", place("whole").alias("place")).withColumn("part", F.expr(f"place div {(1 << 63) // _PLACES}")))
    upto = Window.partitionBy("path_").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = (last.groupBy("path_", "part").agg(F.sum("tokens_").alias("tokens"), F.first("rest").alias("rest")).withColumn("end", F.sum("tokens").over(upto))
             .where("end > rest").groupBy("path_").agg(F.min_by(F.struct("part", F.expr("rest - end + tokens").alias("left")), "part").alias("at"))
             .select("path_", "at.*"))
    inside = Window.partitionBy("path_").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cut = (last.join(everywhere(parts), ["path_", "part"]).withColumn("end", F.sum("tokens_").over(inside))
           .groupBy("path_", "part").agg(F.max(F.expr("if(end - tokens_ / 2 <= left, place, null)")).alias("cut"))
           .select("path_", F.expr(f"coalesce(cut, part * {(1 << 63) // _PLACES} - 1)").alias("cut")))
    plan = plan.join(cut, "path_", "left").select("path_", "whole", F.expr("if(rest < 1, -1, coalesce(cut, 9223372036854775807))").alias("cut"))
    taken = F.expr("sequence(0, whole)"), place("whole")
    return (docs.join(everywhere(plan), "path_").withColumn("epochs_", F.when(taken[1] <= F.col("cut"), taken[0]).otherwise(F.slice(taken[0], F.lit(1), F.col("whole"))))
            .select(*[c for c in columns if c != "epoch"], F.explode("epochs_").alias("epoch")))
