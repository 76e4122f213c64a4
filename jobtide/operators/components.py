"""Connected components of a link table, and joins that survive hot keys.

Components are found by contraction. Each round every node joins the
neighbour (or itself) with the smallest hash, the joined nodes become one, and
links inside a joined group disappear. A constant share of the nodes goes in
every round, whatever the shape of the graph, so a chain of n links takes about
log(n) rounds and the rounds together cost little more than the first. Nodes are
never gathered into one group: a node with links to a third of all others is a
partial aggregate plus a broadcast row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import stored

# A key is hot when it holds more than this share of a table's rows; there can
# be at most 1 / HOT_SHARE such keys, which bounds what is broadcast.
HOT_SHARE = 0.001


def lookup_join(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join with a table unique on ``key``, whatever the key's skew in ``big``.

    Rows of hot keys meet a broadcast of at most ``1 / HOT_SHARE`` rows, the
    others a shuffled join. ``big`` is read three times, so pass a stored table.
    """
    rows = big.count()
    hot = (big.groupBy(key).count().where(F.col("count") > rows * HOT_SHARE)
           .select(key))
    hot_small = small.join(F.broadcast(hot), key, "left_semi")
    return (big.join(F.broadcast(hot_small), key)
            .unionByName(big.join(F.broadcast(hot), key, "left_anti").join(small, key)))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``.

    ``component`` is the least id reachable. Links have no direction; repeated
    links, links of an id to itself and links with a null end are allowed (an id
    linked only to itself is its own component, a null end drops the link).
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    nodes = both.select(F.col("a").alias("id")).distinct()
    current = both.where(F.col("a") != F.col("b"))
    steps: list[DataFrame] = []
    while not current.isEmpty():
        salt = F.lit(len(steps))
        near = F.min(F.struct(F.xxhash64("b", salt).alias("h"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a", salt).alias("h"), F.col("a").alias("id"))
        step = stored(current.groupBy("a").agg(near.alias("near"))
                      .select("a", F.least(own, "near")["id"].alias("into")), "contraction")
        steps.append(step)
        half = stored(lookup_join(current, step, "a").select(F.col("into").alias("c"),
                                                             F.col("b").alias("a")), "links")
        current = stored(lookup_join(half, step, "a").select(F.col("c").alias("a"),
                                                             F.col("into").alias("b"))
                         .where(F.col("a") != F.col("b")).distinct(), "links")
    if not steps:
        return nodes.select("id", F.col("id").alias("component"))
    # A node that was joined in the last round, or left over in an earlier one, is a root.
    groups = steps[-1].select(F.col("a").alias("into"), F.col("into").alias("root"))
    for step in reversed(steps[:-1]):
        ends = step.select("into").distinct().join(groups, "into", "left") \
            .select("into", F.coalesce("root", "into").alias("root"))
        groups = stored(lookup_join(step, ends, "into")
                        .select(F.col("a").alias("into"), "root"), "groups")
    least = groups.groupBy("root").agg(F.min("into").alias("component"))
    named = lookup_join(groups, least, "root").select(F.col("into").alias("id"), "component")
    alone = nodes.join(named, "id", "left_anti").select("id", F.col("id").alias("component"))
    return named.unionByName(alone)
