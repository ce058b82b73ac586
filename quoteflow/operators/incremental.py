"""High-water marks and keyed upserts for incrementally maintained tables.

A mark is the greatest value of a column in the stored target table.  It
is kept as a scalar subquery, so Catalyst evaluates it once and pushes the
resulting literal into the filter on the new rows; nothing is collected
to the driver.

An upsert keeps every stored row whose key is not among the new rows and
adds all new rows.  Keys match NULL-safely, so a NULL key is replaced like
any other rather than copied again on every run.  Repeats inside the new
rows are kept, so the key checks can still report them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, column: str) -> Column:
    """The greatest ``column`` value of ``target`` (NULL when it has none), as a scalar."""
    return target.agg(F.max(column)).scalar()


def admit_after(delta: DataFrame, column: str, mark: Column, *,
                inclusive: bool = False) -> DataFrame:
    """Rows of ``delta`` past the mark; every row when the mark is NULL.

    With ``inclusive`` rows equal to the mark are admitted too.  A NULL
    ``column`` value never passes a non-NULL mark.
    """
    col = F.col(column)
    past = col >= mark if inclusive else col > mark
    return delta.where(mark.isNull() | F.coalesce(past, F.lit(False)))


def keyed_upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``delta``, plus every row of ``delta``."""
    incoming = delta.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(incoming[f"_new_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(incoming, cond, "left_anti")
    return kept.unionByName(delta.select(*target.columns))
