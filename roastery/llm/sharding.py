"""Shards by a hierarchical weighted hash tree: region, rack, shard.

A row's id draws a hash for each region, goes to the one with the earliest
arrival (an exponential time, sooner for more weight), and descends likewise
to a rack and a shard. A shard that is added later competes with the draw at
the root, so it takes rows only into itself; all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.session import cut_lineage

#: Weights of shards in racks in regions.
Tree = tuple[tuple[tuple[float, ...], ...], ...]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards: so many regions, racks in each, and shards in each rack."""
    return (((1.0,) * shards,) * racks,) * regions


def _weight(node) -> float:
    return float(sum(map(_weight, node))) if isinstance(node, tuple) else float(node)


def _leaves(node) -> int:
    return sum(map(_leaves, node)) if isinstance(node, tuple) else 1


def _arrival(key: Column, path: str, weight: float) -> Column:
    """When a row arrives at a node: exponential with the node's weight as its rate; never without weight."""
    if weight <= 0:
        return F.lit(float("inf"))
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(draw) / F.lit(weight)


def _first(key: Column, node: tuple, path: str) -> Column:
    """The earliest arrival among a node's children, as struct (at, child)."""
    arrivals = [F.struct(_arrival(key, f"{path}/{k}", _weight(child)).alias("at"), F.lit(k).alias("child"))
                for k, child in enumerate(node)]
    return F.array_min(F.array(*arrivals))


def _descend(key: Column, node, path: str, before: int) -> Column:
    """The shard below a node: draw a child, then descend in it. ``before`` shards lie left of the node."""
    if not isinstance(node, tuple):
        return F.lit(before)
    drawn, found = _first(key, node, path)["child"], None
    for k, child in enumerate(node):
        below = _descend(key, child, f"{path}/{k}", before)
        found = F.when(drawn == k, below) if found is None else found.when(drawn == k, below)
        before += _leaves(child)
    return found


def tree_shard(key: Column, tree: Tree, added: tuple[float, ...] = ()) -> Column:
    """The shard of a key, numbered along the tree, then along the weights of shards ``added`` since it was built."""
    shard, size = _descend(key, tree, "", 0), _leaves(tree)
    if not added:
        return shard
    late = [F.struct(_arrival(key, f"added/{k}", w).alias("at"), F.lit(size + k).alias("child")) for k, w in enumerate(added)]
    first = F.array_min(F.array(_first(key, tree, ""), *late))
    return F.when(first["child"] >= size, first["child"]).otherwise(shard)


def number_in_order(df: DataFrame, group: str, *order: str, to: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, by ``order``, without gathering a group in one task.

    Rows are sorted over all tasks and stored; each stored part counts its
    rows per group, and those counts (parts + groups rows) give its first number.
    """
    ordered = cut_lineage(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.min("_at").alias("_low"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_n")
    return (placed.join(parts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(to, F.col("_at") - F.col("_low") + F.col("_before")).drop("_part", "_at", "_group", "_of", "_low", "_before"))


def assign_shards(docs: DataFrame, tree: Tree, added: tuple[float, ...] = (1.0,)) -> DataFrame:
    """Shard, slot and size of every document, and its shard once the shards ``added`` have joined.

    Only the id and the tree decide. Slots are gapless in a shard and keep equal
    texts together. Size is the text's UTF-8 bytes plus 16; a null text has
    none and the checksum 0. Rows that repeat an id share its shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         tree_shard(F.col("doc_id"), tree).alias("shard"), tree_shard(F.col("doc_id"), tree, added).alias("grown_shard"))
    return number_in_order(placed, "shard", "text_crc32", "doc_id", to="slot")
