"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, 64-bit hashes); root is one node of its component.

    Each round moves every node to its smallest neighbour and the links with it. Nodes are hashes, in no
    order along the links, so a round leaves a fraction of the nodes and a few rounds end even long chains.
    Every round is checkpointed, so a lost executor costs no more than the round under way.
    """
    shared_dir(links.sparkSession)
    links = links.where("a != b").select("a", "b").distinct().checkpoint()
    moved = None
    while True:
        up = (links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
              .agg(F.least(F.min("b"), F.col("node")).alias("root"))).checkpoint()
        if moved is None:
            moved = up
        else:
            step = up.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = moved.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        if links.isEmpty():
            return moved
        links = (links.join(up.select(F.col("node").alias("a"), F.col("root").alias("up_a")), "a")
                 .join(up.select(F.col("node").alias("b"), F.col("root").alias("up_b")), "b")
                 .where("up_a != up_b").select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
                 .distinct().checkpoint())
