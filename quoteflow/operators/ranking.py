"""Top-1 per group, expressed as an aggregation.

Picking one row per key is written as ``max`` (or ``min``) of a struct
whose leading fields are the ranking terms and whose remaining fields are
the payload.  Unlike a ``row_number`` window, an aggregation is combined
map-side before the shuffle, so a key that holds a large share of all
rows is reduced to one row per input partition before it moves, and a
hot key never has to be sorted in one task.

Ranking terms are ``(column, direction)`` pairs.  Direction ``"desc"``
means greater values win and NULL loses to any value; ``"asc"`` means
smaller values win and NULL still loses (it ranks last).  Further ties are
broken by the payload itself, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.runtime import built_once

Rank = Sequence[tuple[str, str]]


def _terms(order: Rank, direction: str) -> list[Column]:
    """Struct fields that sort the winning row first under ``max`` ("desc") or ``min`` ("asc")."""
    terms = []
    for i, (name, how) in enumerate(order):
        if how != direction:
            raise ValueError("all ranking terms must share one direction")
        col = F.col(name)
        # A NULL must lose: under max its flag is false, under min its flag is true.
        flag = col.isNotNull() if direction == "desc" else col.isNull()
        terms += [flag.alias(f"_n{i}"), col.alias(f"_v{i}")]
    return terms


def top_per_key(df: DataFrame, keys: Sequence[str], order: Rank,
                payload: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value: the best row by ``order``.

    All ranking terms must share one direction; that covers every ranking
    used here ("latest": all ``desc``; "earliest": all ``asc``).
    """
    direction = order[0][1]
    payload = [c for c in (payload or df.columns) if c not in keys]
    agg, fields = _best_row(tuple(order), tuple(payload), direction)
    best = df.groupBy(*keys).agg(agg)
    return best.select(*keys, *fields)


def _best_row(order: tuple, payload: tuple, direction: str) -> tuple[Column, list[Column]]:
    """The top-1 aggregate and the payload fields read back from it, built once per context."""
    def build():
        ranked = F.struct(*_terms(order, direction), *[F.col(c).alias(c) for c in payload])
        agg = F.max(ranked) if direction == "desc" else F.min(ranked)
        return agg.alias("_best"), [F.col("_best")[c].alias(c) for c in payload]

    return built_once(("best_row", order, payload, direction), build)


def earliest_value(value: str, order: Rank, name: str) -> Column:
    """Aggregate: ``value`` of the earliest row by ``order`` (all ``asc``), NULL value rows included."""
    terms = _terms(order, "asc")
    return F.min(F.struct(*terms, F.col(value).alias("_x")))["_x"].alias(name)


def earliest_present_value(value: str, order: Rank, name: str) -> Column:
    """Aggregate: ``value`` of the earliest row by ``order`` among rows where it is not NULL."""
    terms = _terms(order, "asc")
    key = F.when(F.col(value).isNotNull(), F.struct(*terms, F.col(value).alias("_x")))
    return F.min(key)["_x"].alias(name)
