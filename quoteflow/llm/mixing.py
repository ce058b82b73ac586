"""Mixing sources to target weights by proportionate fair scheduling.

Each source's documents are cut into blocks of equal size.  A source of
weight w releases its block number i at time i/w (rounded down) and wants it
out by (i+1)/w (rounded up); the earliest deadline among released blocks
goes next.  Each source then stays within one block of its exact share at
every moment.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Text bytes in a block.
BLOCK = 64 << 10
#: The weight name that all sources without a weight of their own share.
REST = "*"


def period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one period, which has as many slots as the weights' sum.

    Weights are whole, so that the schedule repeats: at a period's end each
    source has had exactly its weight in blocks.
    """
    total = sum(weights.values())
    slots: dict[str, list[int]] = {name: [] for name in weights}
    waiting = [(0, name) for name in weights]  # when each source releases its next block
    ready: list[tuple[int, str]] = []
    for now in range(total):
        while waiting and waiting[0][0] <= now:
            name = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[name]) + 1) * total // weights[name]), name))
        name = heapq.heappop(ready)[1]
        slots[name].append(now)
        if len(slots[name]) < weights[name]:
            heapq.heappush(waiting, (len(slots[name]) * total // weights[name], name))
    return slots


def all_weights(docs: DataFrame, weights: dict[str, int], other: int) -> dict[str, int]:
    """A weight for every source that the documents name: its own in ``weights``, or else ``other``."""
    names = [r["source"] for r in docs.select("source").where("source IS NOT NULL").distinct().collect()]
    return {name: weights.get(name, other) for name in sorted(names)}


def schedule(docs: DataFrame, weights: dict[str, int], block: int = BLOCK) -> DataFrame:
    """``row`` (the document), ``stream, start, slot``; sorted by slot and start, it is the mixture.

    ``weights`` gives positive whole weights by source, under ``REST`` that of
    all other sources together, null among them.  Every document comes once:
    a source that runs out leaves its slots empty, and the others go on in
    their proportions.  A document belongs to the block in which it starts.
    Within a source the order is by a hash of the id; repeated rows follow
    one another.
    """
    slots = period({REST: 1, **weights})
    of = F.create_map(*[x for s, at in slots.items() for x in (F.lit(s), F.array(*map(F.lit, at)))])
    total = sum(map(len, slots.values()))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"),
                       F.when(docs["source"].isin(list(weights)), docs["source"])
                       .otherwise(F.lit(REST)).alias("stream"),
                       (F.octet_length(F.coalesce(docs["text"], F.lit(""))) + 1).cast("long").alias("size"))
    placed = tables.running_sum(rows, "stream", "size", ["id"], "start")
    number = F.floor(F.col("start") / block)
    mine = of[F.col("stream")]
    return placed.select("row", "stream", "size", "start", (
        F.floor(number / F.size(mine)) * total + F.get(mine, (number % F.size(mine)).cast("int"))
    ).cast("long").alias("slot"))


def mixed(docs: DataFrame, weights: dict[str, int]) -> DataFrame:
    """The documents in the order of the mixture, over files that follow one another."""
    return schedule(docs, weights).repartitionByRange("slot", "start") \
        .sortWithinPartitions("slot", "start").select("row.*")
