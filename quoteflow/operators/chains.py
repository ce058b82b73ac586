"""Following pointer chains (a loan's top-up chain) to their origin, distributed.

Every node points to at most one next node.  Walking from a node, the walk
stops at a node with no pointer (the origin, reached normally), at a
pointer that leaves the node set (the unknown reference is the origin), or
at a pointer back to a node already visited (a cycle; the last node reached
is the origin).

The walk is computed for all nodes at once by **pointer doubling**: each
round joins every unresolved node with the state of the node it currently
jumps to, which doubles the distance covered, so chains of any length
resolve in a logarithmic number of joins.  State is written to the shared
checkpoint folder after every round, which cuts the lineage and lets a lost
executor recompute one round instead of the whole chain.

Nodes still unresolved after enough rounds to cover any simple path lie
on, or lead into, a cycle.  Doubling also finds each cycle's length and the
node where a walk enters it, so these too take a logarithmic number of joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import runtime

STATE = ("node", "jump", "dist", "done", "origin", "known")


def _initial(edges: DataFrame) -> DataFrame:
    """State of every node from its pointer ``next`` (NULL when it has none)."""
    known_nodes = edges.select(F.col("node").alias("_k"))
    e = edges.join(known_nodes, edges["next"] == known_nodes["_k"], "left")
    inside = F.col("_k").isNotNull()
    nxt = F.col("next")
    return e.select(
        "node",
        F.when(inside & (nxt != F.col("node")), nxt).alias("jump"),
        F.when(nxt.isNull() | (nxt == F.col("node")), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("dist"),
        (nxt.isNull() | ~inside | (nxt == F.col("node"))).alias("done"),
        F.when(nxt.isNull() | (nxt == F.col("node")), F.col("node"))
        .when(~inside, nxt).alias("origin"),
        F.when(nxt.isNull(), F.lit(True))
        .when(~inside | (nxt == F.col("node")), F.lit(False)).alias("known"),
    )


def _double(state: DataFrame) -> DataFrame:
    """One doubling round: unresolved nodes take over the state of their jump target."""
    target = state.select(*[F.col(c).alias(f"t_{c}") for c in STATE])
    pending = state.where(~F.col("done"))
    moved = pending.join(target, pending["jump"] == target["t_node"])
    fin = F.col("t_done")
    moved = moved.select(
        "node",
        F.when(fin, F.lit(None)).otherwise(F.col("t_jump")).alias("jump"),
        (F.col("dist") + F.col("t_dist")).alias("dist"),
        fin.alias("done"),
        F.when(fin, F.col("t_origin")).alias("origin"),
        F.when(fin, F.col("t_known")).alias("known"),
    )
    return state.where(F.col("done")).unionByName(moved)


def _doubled(state: DataFrame, rounds: int) -> DataFrame:
    """Double until every node is resolved, for ``rounds`` rounds at most."""
    for _ in range(rounds):
        if state.where(~F.col("done")).isEmpty():
            break
        state = runtime.written(_double(state), "chain-state")
    return state


def _round_cycles(edges: DataFrame, stuck: DataFrame, rounds: int) -> DataFrame:
    """Origins of nodes that lead into a cycle.

    ``stuck`` nodes have jumped further than there are nodes, so what they
    jump to are exactly the nodes on cycles.  Doubling gives each of these
    its cycle's least node, and so the cycle's length.  The other nodes are
    then resolved as chains that end where they enter a cycle; the walk goes
    once round and stops before the entry.
    """
    ring = runtime.written(edges.join(stuck.select(F.col("jump").alias("node")).distinct(), "node"), "rings")
    least = ring.select("node", F.col("next").alias("jump"), F.least("node", "next").alias("least"))
    for _ in range(rounds):
        ahead = least.select(F.col("node").alias("jump"), F.col("jump").alias("further"),
                             F.col("least").alias("ahead"))
        least = runtime.written(least.join(ahead, "jump").select(
            "node", F.col("further").alias("jump"), F.least("least", "ahead").alias("least")), "ring-state")
    lengths = least.groupBy("least").agg(F.count(F.lit(1)).alias("length"))
    entries = (ring.select(F.col("next").alias("entry"), F.col("node").alias("before"))
               .join(least.select(F.col("node").alias("entry"), "least"), "entry")
               .join(lengths, "least").select("entry", "before", "length"))
    on_ring = F.col("_ring").isNotNull()
    tails = (stuck.select("node").join(edges, "node")
             .join(ring.select(F.col("node").alias("_ring")), F.col("node") == F.col("_ring"), "left")
             .select("node", F.when(~on_ring, F.col("next")).alias("jump"),
                     F.when(on_ring, 0).otherwise(1).cast("bigint").alias("dist"), on_ring.alias("done"),
                     F.when(on_ring, F.col("node")).alias("origin"), F.lit(False).alias("known")))
    entered = _doubled(runtime.written(tails, "ring-tails"), rounds).withColumnRenamed("origin", "entry")
    return entered.join(entries, "entry").select(
        "node", F.col("before").alias("origin"), (F.col("dist") + F.col("length") - 1).alias("dist"), "known")


def chain_origins(edges: DataFrame) -> DataFrame:
    """For each node: ``node, origin, depth, known`` from pointer table ``edges(node, next)``.

    ``edges`` has one row per node; ``next`` may be NULL or name a value that
    is not a node.
    """
    edges = runtime.written(edges.select("node", "next"), "chain-edges")
    n = edges.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    state = _doubled(runtime.written(_initial(edges), "chain-state"), rounds)
    resolved = state.where(F.col("done")).select(
        "node", "origin", F.col("dist"), "known")
    stuck = state.where(~F.col("done"))
    if not stuck.isEmpty():
        resolved = resolved.unionByName(_round_cycles(edges, stuck, rounds))
    return resolved.select("node", "origin", F.col("dist").cast("int").alias("depth"),
                           F.col("known"))
