"""Depth-first ordering of reply trees of any depth and width, using only DataFrame operations.

A message's position is its parent's position, plus one, plus its earlier siblings' subtree sizes.
Subtree sizes and path sums are computed by pointer jumping, which doubles the distance covered
on each iteration. No task has to hold a full conversation or path in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.llm.tasks import materialize_compacted
from barloom.operators.running import with_running_sums

NODE_KEY = ["tree", "node"]


def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Compute the zero-based ``position`` and ``depth`` of each ``(tree, node, parent)`` row.

    Nodes with a null parent are roots. Roots and siblings are ordered by ``node``. Every
    referenced parent must exist, and the graph must be acyclic.
    """
    ancestor_tables = _build_ancestor_tables(nodes)
    sizes = nodes.select(*NODE_KEY, lit(1).alias("size"))
    for ancestors in ancestor_tables:
        propagated = sizes.join(ancestors, NODE_KEY).select("tree", "ancestor", "size")
        sizes = materialize_compacted(
            sizes.union(propagated).groupBy(NODE_KEY).agg(F.sum("size").alias("size"))
        )

    siblings = with_running_sums(
        nodes.join(sizes, NODE_KEY),
        ["tree", "parent"],
        ["node"],
        {"reach": col("size")},
    )
    has_parent = col("parent").isNotNull().cast("long")
    offset = col("reach") - col("size") + has_parent
    positions = siblings.select(
        *NODE_KEY, offset.alias("position"), has_parent.alias("depth")
    )
    for ancestors in ancestor_tables:
        inherited = ancestors.join(
            positions.withColumnRenamed("node", "ancestor"), ["tree", "ancestor"]
        )
        sums = (F.sum(name).alias(name) for name in ("position", "depth"))
        positions = materialize_compacted(
            positions.union(inherited.select(positions.columns))
            .groupBy(NODE_KEY)
            .agg(*sums)
        )
    return positions


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build tables of each node's ``ancestor`` at distance 1, 2, 4, ... until none remain."""
    ancestors = nodes.filter("parent IS NOT NULL").select(
        *NODE_KEY, col("parent").alias("ancestor")
    )
    ancestor_tables = []
    while (ancestors := materialize_compacted(ancestors)).count():
        ancestor_tables.append(ancestors)
        next_hop = ancestors.toDF("tree", "ancestor", "further")
        ancestors = (
            ancestors.join(next_hop, ["tree", "ancestor"])
            .select(*NODE_KEY, "further")
            .toDF(*ancestors.columns)
        )
    return ancestor_tables
