"""Reading a corpus table, and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import runtime

#: Text handled at once inside a task, in bytes; a longer document is a slice of its own.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and a table used several times is computed once.
    """
    path = runtime.new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``SLICE_BYTES`` of the text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(start, end - start)


class Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists them."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


def hashed_words(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and each text's number of words.

    Words are runs of characters other than ASCII white space; ``lower``
    folds A-Z only.  A null text has no words.
    """
    split = [(t or "").encode() for t in texts]
    split = [(t.lower() if lower else t).split() for t in split]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(counts.sum(), dtype=object)
    at = 0
    for part in split:
        words[at:at + len(part)] = part
        at += len(part)
    return (pd.util.hash_array(words, categorize=False) if at else np.empty(0, np.uint64)), counts


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sum(df: DataFrame, group: str, size: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the group's earlier rows, for groups of any size.

    The rows of a group are ordered by a hash of the ``order`` columns, then
    by those columns.  The hash's leading bits deal each group over up to
    65,536 buckets; a window runs inside each bucket, and the buckets' totals
    (at most 65,536 rows a group) give each bucket its start.
    """
    from pyspark.sql import Window

    rows = df.withColumn("_hash", F.xxhash64(*order)) \
        .withColumn("_bucket", F.shiftright("_hash", 48))
    starts = rows.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")) \
        .agg(F.sum(size).alias("_total")) \
        .withColumn("_start", F.sum("_total").over(
            Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_total")).drop("_total")
    inside = Window.partitionBy(group, "_bucket").orderBy("_hash", *order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_inside", F.sum(size).over(inside) - F.col(size))
    return rows.join(starts, (rows[group] == starts["_group"]) & (rows["_bucket"] == starts["_at"])) \
        .withColumn(out, F.col("_start") + F.col("_inside")) \
        .drop("_hash", "_bucket", "_group", "_at", "_start", "_inside")
