"""Hard negatives: rows of another label that score close to an anchor's positives.

A stated set of anchors is compared with all rows, block by block.  Every
vector is cut into segments, and each segment is summed up by its mean and
deviation.  The product of two segments is that of their means, give or take
that of their deviations, which bounds the score.  Coarse segments rule out
pairs first, finer ones more of them, and only what is left is scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Components are rounded down to this part of one, so that scores are whole and equal scores truly tie.
SCALE = 256
#: Components in a segment, coarse segments first.
SEGMENTS = (16, 4)
#: Rows and anchors in a block.
BLOCK, ANCHORS = 4096, 256
#: Positives of an anchor, negatives of a positive, and the range of a negative's score in percent of the positive's.
POSITIVES, NEGATIVES, RANGE = 5, 10, (30, 90)

#: Smallest type first: the components of a block are stored in the first that holds them.
_KINDS = ("<i2", "<i4", "<f8")
_BLOCK = "ids binary, labels binary, kind string, vectors binary"
#: An anchor's positives, for which a block of anchors has room: ids and scores.
_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The rounded vectors as equally long rows, and which rows have only finite components.

    Missing components at a vector's end count as zero.
    """
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    width = -(-max(int(sizes.max(initial=0)), 1) // SEGMENTS[0]) * SEGMENTS[0]
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    sound = np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0
    out = np.zeros((len(sizes), width))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(SCALE * values)
    return out, sound


def _packer(size: int):
    """Rows as blocks; the positives of anchors go along if there are any."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sound = _matrix(batch.column("vector"))
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            if "positives" in batch.schema.names:
                room = np.full((len(ids), 2 * POSITIVES), _NONE)
                for i, found in enumerate(batch.column("positives").to_pylist()):
                    room[i, :len(found)] = [p["score"] for p in found]
                    room[i, POSITIVES:POSITIVES + len(found)] = [p["id"] for p in found]
            rows = np.flatnonzero(sound)
            for at in range(0, len(rows), size):
                part = rows[at:at + size]
                top = np.abs(vectors[part]).max()
                kind = next(k for k in _KINDS if k == "<f8" or top <= np.iinfo(k).max)
                columns = {"ids": ids[part].astype("<i8").tobytes(), "labels": labels[part].astype("<i8").tobytes(),
                           "kind": kind, "vectors": vectors[part].astype(kind).tobytes()}
                if "positives" in batch.schema.names:
                    columns["positives"] = room[part].astype("<i8").tobytes()
                yield pa.RecordBatch.from_pylist([columns])
    return pack


class _Block:
    """A block's vectors and, per level, its segments' means and deviations."""

    def __init__(self, row: dict, prefix: str):
        self.ids, self.labels = (np.frombuffer(row[prefix + c], "<i8") for c in ("ids", "labels"))
        self.vectors = np.frombuffer(row[prefix + "vectors"], row[prefix + "kind"]).reshape(len(self.ids), -1) \
            .astype(np.float64)

    def summary(self, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations, scaled so that products of segments need no factor."""
        cut = self.vectors[:, :width].reshape(len(self.ids), -1, length)
        return cut.mean(axis=2) * length ** 0.5, cut.std(axis=2) * length ** 0.5


def _scored(anchors: _Block, rows: _Block, open_: np.ndarray,
            wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The scores of the pairs in question; minus infinity where ``open_`` or the bounds rule a pair out.

    ``wanted`` takes the scores' lower and upper bounds and the pairs still
    in question, and says which of them may matter.
    """
    width = min(anchors.vectors.shape[1], rows.vectors.shape[1])
    for length in SEGMENTS:
        (mean, spread), (means, spreads) = anchors.summary(length, width), rows.summary(length, width)
        middle, reach = mean @ means.T, spread @ spreads.T
        reach += 1 + 1e-9 * (np.abs(middle) + reach)  # rounding never rules a pair out
        open_ = open_ & wanted(middle - reach, middle + reach, open_)
    if 16 * np.count_nonzero(open_) > open_.size:
        return np.where(open_, anchors.vectors[:, :width] @ rows.vectors[:, :width].T, -np.inf)
    out = np.full(open_.shape, -np.inf)
    a, r = np.nonzero(open_)
    out[a, r] = np.einsum("ij,ij->i", anchors.vectors[a, :width], rows.vectors[r, :width])
    return out


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th greatest score, or minus infinity if it has fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.full(len(scores), -np.inf)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's first ``k`` scores: greatest first, ties by smaller id."""
    a, r = np.nonzero((scores >= _kth(scores, k)[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[r], -scores[a, r], a))
    a, r = a[order], r[order]
    keep = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[keep], r[keep]


def _positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first rows with an anchor's label within each pair of blocks."""
    for row in (r for batch in batches for r in batch.to_pylist()):
        anchors, rows = _Block(row, "a_"), _Block(row, "")
        alike = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
        scores = _scored(anchors, rows, alike, lambda low, high, open_: high >= _kth(
            np.where(open_, low, -np.inf), POSITIVES)[:, None])
        a, r = _first(scores, rows.ids, POSITIVES)
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[a]), pa.array(rows.ids[r]), pa.array(
            scores[a, r].astype(np.int64))], names=["anchor_id", "id", "score"])


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first rows in range for each positive of an anchor, within each pair of blocks."""
    for row in (r for batch in batches for r in batch.to_pylist()):
        anchors, rows = _Block(row, "a_"), _Block(row, "")
        score, name = np.frombuffer(row["a_positives"], "<i8").reshape(len(anchors.ids), 2, -1).transpose(1, 2, 0)
        low, high = (np.where(score > 0, score * float(p) / 100, np.where(score == 0, 0, side * np.inf))[..., None]
                     for p, side in zip(RANGE, (1, -1)))

        def wanted(least: np.ndarray, most: np.ndarray, open_: np.ndarray) -> np.ndarray:
            out = np.zeros_like(open_)
            for lo, hi in zip(low, high):
                sure = _kth(np.where(open_ & (least >= lo + 1) & (most <= hi - 1), least, -np.inf), NEGATIVES)
                out |= (most >= np.maximum(lo - 1, sure[:, None])) & (least <= hi + 1)
            return out

        scores = _scored(anchors, rows, anchors.labels[:, None] != rows.labels, wanted)
        for positive, its in zip(name, score):
            whole = np.where(scores > -np.inf, scores, 0).astype(np.int64) * 100
            inside = (scores > -np.inf) & (RANGE[0] * its[:, None] <= whole) & (whole <= RANGE[1] * its[:, None]) \
                & (its != _NONE)[:, None]
            a, r = _first(np.where(inside, scores, -np.inf), rows.ids, NEGATIVES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.ids[a]), pa.array(positive[a]), pa.array(its[a]), pa.array(rows.ids[r]),
                 pa.array(scores[a, r].astype(np.int64))],
                names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _against(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows."""
    return anchors.select([F.col(c).alias("a_" + c) for c in anchors.columns]).crossJoin(blocks)


def mine(vectors: DataFrame, anchors: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the chosen anchors.

    ``vectors`` holds ``id, label, vector``, and ``anchors`` is a condition
    on them that chooses a small share.  A score is the inner product of two
    rounded vectors, exact below 2^53.  An anchor's positives are the first
    ``POSITIVES`` other rows of its label; for each, the first ``NEGATIVES``
    rows of other labels are returned whose scores lie within ``RANGE``
    percent of the positive's.  Greater scores come first, ties by smaller id.

    Rows without an id, a label or a vector, or with a component that is null
    or not finite, take no part.  A row with the anchor's own id is never its
    positive.  Of several rows with one anchor's id, the least by label and
    vector is the anchor; elsewhere repeated rows count each.
    """
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")) \
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    chosen = tables.saved(
        vectors.where(anchors).select(F.col("id").cast("long"), F.col("label").cast("long"),
                                      F.col("vector").cast("array<double>"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound)
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    blocks = tables.saved(rows.mapInArrow(_packer(BLOCK), _BLOCK), "vector-blocks")

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = _against(chosen.mapInArrow(_packer(ANCHORS), _BLOCK), blocks) \
        .mapInArrow(_positives, "anchor_id long, id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= POSITIVES) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    paired = chosen.join(positives, chosen["id"] == positives["anchor_id"]).drop("anchor_id")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return _against(tables.saved(paired.mapInArrow(_packer(ANCHORS), _BLOCK + ", positives binary"), "positives"), blocks) \
        .mapInArrow(_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, "
                    "negative_score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
