"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns a, b): node, root.

    Every round each node takes the smallest root among its neighbours, then
    that root's own root, until nothing changes. Each round is checkpointed in
    the shared folder. Rows with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a is not null and b is not null")
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near, roots["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("next")
        )
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        new = closer.join(jump, "next", "left").select("node", "old", F.least("next", "far").alias("root")).checkpoint()
        changed = not new.where("root <> old").isEmpty()
        roots = new.select("node", "root")
        if not changed:
            return roots
