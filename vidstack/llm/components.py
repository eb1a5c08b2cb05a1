"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vidstack.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Root of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats,
    self-links and rows with a NULL end don't matter.  Returns ``node`` and
    ``root``, one row per node with a link; nodes share a root exactly if they
    are connected.  No links: an empty table.

    Every round sends each node to the neighbour (or itself) that a
    round-specific hash ranks first, then relabels and de-duplicates the links.
    A star or a clique collapses in one round and a long chain about halves, so
    the number of rounds is logarithmic in the nodes.  Nodes are aggregated on
    the map side, so a node with very many links is no single task's load, and
    no round's state reaches the driver.
    """
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = F.xxhash64(F.lit(len(steps)), F.col("b"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("node"))).alias("near"))
        own = F.struct(F.xxhash64(F.lit(len(steps)), F.col("a")).alias("rank"), F.col("a").alias("node"))
        step = written(first.select(F.col("a").alias("node"), F.least("near", own)["node"].alias("root")), "roots")
        steps.append(step)
        ends = [step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        links = written(links.join(ends[0], "a").join(ends[1], "b").where("a_root <> b_root")
                        .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                        .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = step.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return written(found, "components")
