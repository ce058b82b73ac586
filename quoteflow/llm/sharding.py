"""Shards by descending a weighted tree of regions, racks and shards.

At each level a document draws one hash per child, stretched by the child's
weight, and follows the best draw.  A document's draws at one node do not
depend on any other node, so changing weights moves documents only in the
subtrees that hold the change; a shard added as a region of its own takes
documents only into itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables


class Node(NamedTuple):
    """A region, rack or shard; a shard has no children."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def node(name: str, children: list[Node]) -> Node:
    return Node(name, sum(c.weight for c in children), tuple(children))


def layout(shards: int, per_rack: int = 4, racks: int = 2) -> Node:
    """Equal shards in full regions, for a first placing; those left over become regions of their own.

    Add shards to a layout in use with ``grown``.
    """
    leaf = [Node(f"shard-{i}", 1.0, (), i) for i in range(shards)]
    size = per_rack * racks
    full = shards // size * size
    regions = [node(f"region-{r}", [node(f"rack-{r}-{k}", leaf[r + k * per_rack:r + (k + 1) * per_rack])
                                    for k in range(racks)]) for r in range(0, full, size)]
    return node("all", regions + [node(f"region-{i}", [node(f"rack-{i}-0", [leaf[i]])])
                                  for i in range(full, shards)])


def grown(tree: Node, shards: int = 1) -> Node:
    """``tree`` with more shards, each a region of its own: documents move only into these.

    Regions that stand are never regrouped, whatever the number of shards.
    """
    def last(n: Node) -> int:
        return n.shard if n.shard is not None else max(map(last, n.children), default=-1)

    first = last(tree) + 1
    return node(tree.name, [*tree.children, *[node(f"region-{i}", [node(f"rack-{i}-0", [Node(f"shard-{i}", 1.0, (), i)])])
                                              for i in range(first, first + shards)]])


def place(tree: Node, key: Column) -> Column:
    """The shard that ``key`` descends to."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(tree.children[0], key)

    def draw(child: Node) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(child.name), key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return -F.log(uniform) / F.lit(child.weight)

    best = F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(i).alias("child"))
                                 for i, c in enumerate(tree.children)]))["child"]
    if all(c.shard is not None for c in tree.children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in tree.children]), best + 1)
    found = F.lit(None)
    for i, c in enumerate(tree.children):
        found = F.when(best == i, place(c, key)).otherwise(found)
    return found


def shard(docs: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """Each document's shard under ``tree`` and under ``grown``, with its slot in the shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.  The
    size is the text's UTF-8 bytes plus 1; a null text has none.  A null id
    is a key like any other, and repeated rows share a shard.  Slots count
    from 0 without gaps, in hashed order of the ids.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), place(tree, docs["doc_id"]).alias("shard"),
        place(grown, docs["doc_id"]).alias("grown_shard"), F.lit(1).alias("one"))
    return tables.running_sum(placed, "shard", "one", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
