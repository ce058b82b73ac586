"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class, given the words before it, times
that of the word within its class.  Classes are predicted by a softmax over
hashed features: the last word, the last two together, and words skipped to
further back.  Within a class, words follow their counts in all training
text.

Words and their counts are exchanged as packed numpy arrays: every document
sends its rare words to the bucket of their hash, where the training
occurrences are counted and the logarithms looked up, and gets one sum back
per bucket.  Frequent words would make hot buckets; they are counted by
every task and summed instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Classes (a power of two), rows of hashed features, and features of a position besides the bias.
CLASSES, ROWS, FEATURES = 32, 1 << 14, 4
#: Positions in one gradient step, which begins small and grows to this, and the learning rate.
STEP, RATE = 8192, 0.15
#: Uses that a row of weights must outweigh: features seen less often are drawn towards none.
PRIOR = 100
#: Documents of which the frequent words are found, and how many of these there are at most.
#: Which words count as frequent decides how they travel, not what is counted.
SAMPLE, FREQUENT = 20_000, 1 << 15
#: Word occurrences in a bucket, about.
BUCKET = 500_000
#: Distinct words of documents that a task gathers before it sends them on.
GATHER = 4_000_000
#: The token that ends every document, and what stands before its first.
END, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(1)


class Model(NamedTuple):
    """Softmax weights, bias last, and the frequent words (sorted hashes) with their training counts."""

    weights: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    tokens: int


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of the texts, each text with its end, and the texts' lengths."""
    words, counts = tables.hashed_words(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _features(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rows of the weights that speak at each position."""
    at = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = []
    for back in (1, 2, 3):
        shifted = np.full(len(tokens), START)
        shifted[back:] = tokens[:-back]
        before.append(np.where(at >= back, shifted, START))
    keys = [before[0], before[1] * np.uint64(3), before[2] * np.uint64(5),
            before[0] + tables.mixed(before[1])]
    return np.stack([tables.mixed(k) >> np.uint64(50) for k in keys], axis=1).astype(np.int64)


def _classes(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(59)).astype(np.int64)


def _chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probability of each class at each position."""
    z = weights[rows[:, 0]]
    for i in range(1, FEATURES):
        z += weights[rows[:, i]]
    z += weights[ROWS]
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


def _learner(frequent: np.ndarray):
    """A pass over one partition's training text: gradient steps, and counts of frequent words.

    Emits blocks of sums that are added up over all tasks: each row of the
    weights times its number of uses, those numbers, and the counts.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((ROWS + 1, CLASSES), np.float32)
        slope = np.full(ROWS + 1, 1e-3, np.float32)
        uses = np.zeros(ROWS + 1)
        counts = np.zeros(len(frequent) + 1)
        for batch in tables.slices(batches, "text"):
            tokens, lengths = _tokens(batch.column("text").to_pylist())
            at = np.searchsorted(frequent, tokens)
            at[at == len(frequent)] = 0
            counts[:-1] += np.bincount(at[frequent[at] == tokens], minlength=len(frequent))
            counts[-1] += len(tokens)
            rows, classes = _features(tokens, lengths), _classes(tokens)
            i = 0
            while i < len(tokens):
                size = min(STEP, 256 + int(uses[ROWS]) // 8)
                r, c = rows[i:i + size], classes[i:i + size]
                i += size
                error = _chances(weights, r)
                error[np.arange(len(c)), c] -= 1
                flat = np.append(r, np.full((len(c), 1), ROWS), axis=1).ravel()
                now = np.bincount(flat, minlength=ROWS + 1)
                used = np.flatnonzero(now)
                gradient = np.stack([np.bincount(flat, np.repeat(e, FEATURES + 1), ROWS + 1)[used]
                                     for e in np.ascontiguousarray(error.T)], axis=1)
                slope[used] += (gradient ** 2).mean(axis=1)
                weights[used] -= RATE * gradient / np.sqrt(slope[used])[:, None]
                uses += now
        blocks = {0: counts, 1: uses} | {
            2 + i // 1024: (weights[i:i + 1024] * uses[i:i + 1024, None]).ravel() for i in range(0, ROWS + 1, 1024)}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()), pa.array([b.astype("<f8").tobytes() for b in blocks.values()])],
            names=["block", "sums"])
    return learn


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up arrays by block, one at a time."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(part, "<f8")
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()])],
            names=["block", "sums"])


def _frequent(docs: DataFrame) -> np.ndarray:
    """Hashes of words that are common in a sample of about ``SAMPLE`` documents."""
    share = min(1.0, SAMPLE / max(1, docs.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, "text"):
            words, n = np.unique(tables.hashed_words(batch.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 1].view(np.int64)), pa.array(n[n > 1])],
                                             names=["word", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    top = sample.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([r["word"] for r in top] + [END.view(np.int64)], np.int64).view(np.uint64))


def fit(docs: DataFrame, held_out: Column) -> Model:
    """Train on all documents but the held-out ones, every task on its own, and average by use."""
    frequent = _frequent(docs)
    found = docs.where(~held_out).select("text").mapInArrow(_learner(frequent), "block int, sums binary") \
        .repartition("block").mapInArrow(_added, "block int, sums binary").collect()
    sums = {r["block"]: np.frombuffer(r["sums"], "<f8") for r in found}
    if not sums:
        return Model(np.zeros((ROWS + 1, CLASSES), np.float32), frequent, np.zeros(len(frequent)), 0)
    total = np.concatenate([sums[b] for b in sorted(sums) if b > 1]).reshape(ROWS + 1, CLASSES)
    return Model((total / (sums[1] + PRIOR)[:, None]).astype(np.float32), frequent, sums[0][:-1],
                 int(sums[0][-1]))


PACKED = "place long, kind int, words binary, times binary, rows binary, known binary"
_PACKED = ["place", "kind", "words", "times", "rows", "known"]
_ARROW = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], names=_PACKED)


def _reader(model: Model, buckets: int):
    """Score classes and frequent words of each document, and send off its rare words.

    Documents are gathered into units.  A unit's own row (kind 0) waits for
    it under its number; rows of kind 1 go to the words' buckets.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 24
        logs = np.log10(model.counts + 1)
        ids: list[pa.Array] = []
        sums: list[np.ndarray] = []
        words: list[np.ndarray] = []
        times: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        docs = held = 0

        def sent() -> pa.RecordBatch:
            nonlocal unit, docs, held
            w, t, o = map(np.concatenate, (words, times, owners))
            bucket = (tables.mixed(w) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            at = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, 1, w[p].tobytes(), t[p].tobytes(), o[p].tobytes(), unit.to_bytes(8, "little"))
                    for b in range(buckets) if len(p := order[at[b]:at[b + 1]])]
            about = pa.Table.from_batches(ids).combine_chunks().to_batches()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, about[0].schema) as out:
                out.write_batch(about[0])
            rows.append((unit, 0, sink.getvalue().to_pybytes(), np.concatenate(sums).tobytes(), b"", b""))
            unit, docs, held = unit + 1, 0, 0
            for part in (ids, sums, words, times, owners):
                part.clear()
            return _packed(rows)

        for batch in tables.slices(batches, "text"):
            tokens, lengths = _tokens(batch.column("text").to_pylist())
            rows, classes = _features(tokens, lengths), _classes(tokens)
            chance = np.empty(len(tokens))
            for i in range(0, len(tokens), STEP):
                c = classes[i:i + STEP]
                chance[i:i + STEP] = _chances(model.weights, rows[i:i + STEP])[np.arange(len(c)), c]
            doc = np.repeat(np.arange(len(lengths)), lengths)
            at = np.searchsorted(model.frequent, tokens)
            at[at == len(model.frequent)] = 0
            common = model.frequent[at] == tokens
            n = len(lengths)
            sums.append(np.column_stack([
                lengths, np.bincount(doc, np.log10(np.maximum(chance, 1e-30)), n),
                np.bincount(doc[common], logs[at[common]], n),
                np.bincount(doc[common], model.counts[at[common]] > 0, n),
                np.bincount(doc * CLASSES + classes, minlength=n * CLASSES).reshape(n, CLASSES)]))
            key, owner = tokens[~common], doc[~common]
            order = np.lexsort((key, owner))
            key, owner = key[order], owner[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            starts = np.flatnonzero(new)
            train = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            words.append(key[starts])
            times.append((np.diff(np.append(starts, len(key))) * 2 + train[owner[starts]]).astype("<u4"))
            owners.append((owner[starts] + docs).astype("<u4"))
            ids.append(batch.select(["doc_id", "held_out"]))
            docs, held = docs + n, held + len(starts)
            if held >= GATHER:
                yield sent()
        if docs:
            yield sent()
    return read


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bucket's words in training text, and send every unit its documents' sums.

    A row of kind 2 holds how many words of each class the bucket knows, and
    how often they occur.
    """
    def answered(parts: list[dict]) -> pa.RecordBatch:
        words = np.concatenate([np.frombuffer(p["words"], "<u8") for p in parts])
        times = np.concatenate([np.frombuffer(p["times"], "<u4") for p in parts]).astype(np.int64)
        distinct, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, (times >> 1) * (times & 1), len(distinct))
        times >>= 1
        value, known = np.log10(counts + 1)[at] * times, (counts > 0)[at] * times
        rows, start = [], 0
        for p in parts:
            owner = np.frombuffer(p["rows"], "<u4")
            end = start + len(owner)
            new = np.flatnonzero(np.diff(owner.astype(np.int64), prepend=-1))
            rows.append((int.from_bytes(p["known"], "little"), 1, b"",
                         np.add.reduceat(value[start:end], new).astype("<f8").tobytes(), owner[new].tobytes(),
                         np.add.reduceat(known[start:end], new).astype("<u4").tobytes()))
            start = end
        classes = _classes(distinct[counts > 0])
        rows.append((parts[0]["place"], 2, b"", np.bincount(classes, counts[counts > 0], CLASSES).tobytes(), b"",
                     np.bincount(classes, minlength=CLASSES).astype("<u8").tobytes()))
        return _packed(rows)

    waiting: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["kind"] == 0:
                yield _packed([tuple(row[c] for c in _PACKED)])
                continue
            if waiting and waiting[0]["place"] != row["place"]:
                yield answered(waiting)
                waiting = []
            waiting.append(row)
    if waiting:
        yield answered(waiting)


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, class_logs double, " \
    "class_tokens array<double>, class_words array<double>"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a unit's own row and the buckets' answers together.

    Rows without a token number carry the buckets' words by class instead.
    """
    def rows(about: dict | None, answers: list[dict]) -> pa.RecordBatch:
        with pa.ipc.open_stream(about["words"]) as stream:
            ids = stream.read_all().combine_chunks()
        sums = np.frombuffer(about["times"]).reshape(len(ids), -1).copy()
        for a in answers:
            at = np.frombuffer(a["rows"], "<u4")
            sums[at, 2] += np.frombuffer(a["times"], "<f8")
            sums[at, 3] += np.frombuffer(a["known"], "<u4")
        return _scored(ids.column("doc_id").combine_chunks(), ids.column("held_out").combine_chunks(), sums[:, 0],
                       sums[:, 3], sums[:, 2], sums[:, 1], list(sums[:, 4:]), [None] * len(ids))

    about, answers, place = None, [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["kind"] == 2:
                yield _scored([None], [None], [None], [None], [None], [None],
                              [np.frombuffer(row["times"])], [np.frombuffer(row["known"], "<u8").astype(float)])
                continue
            if row["place"] != place and place is not None:
                yield rows(about, answers)
                about, answers = None, []
            place = row["place"]
            if row["kind"] == 0:
                about = row
            else:
                answers.append(row)
    if place is not None:
        yield rows(about, answers)


def _scored(*columns) -> pa.RecordBatch:
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.list_(pa.float64()), pa.list_(pa.float64())]
    whole = [c.astype(np.int64) if i in (2, 3) and isinstance(c, np.ndarray) else c for i, c in enumerate(columns)]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(whole, types)],
        names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "class_logs", "class_tokens", "class_words"])


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Both scores are log10 probabilities of the whole text and its end:
    ``base_score`` by word counts with one added, ``score`` by the model,
    trained on the documents for which ``held_out`` does not hold.  A null
    or empty text is one end token.  Repeated rows are scored each, and
    count each in training.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"],
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit(docs, F.col("held_out"))
    buckets = max(8, model.tokens // BUCKET)
    found = tables.saved(
        docs.mapInArrow(_reader(model, buckets), PACKED)
        .repartition("place").sortWithinPartitions("place").mapInArrow(_looked_up, PACKED)
        .repartition("place", F.when(F.col("kind") == 2, 1)).sortWithinPartitions("place").mapInArrow(_summed, SCORED),
        "language-scores")
    rare = found.where("n_tokens IS NULL").select(F.posexplode(F.arrays_zip("class_tokens", "class_words"))) \
        .groupBy("pos").agg(F.sum("col.class_tokens").alias("n"), F.sum("col.class_words").alias("v")).collect()
    seen = model.counts > 0
    frequent = _classes(model.frequent[seen])
    mass = np.bincount(frequent, model.counts[seen] + 1, CLASSES) + 1
    vocabulary = int(seen.sum())
    for r in rare:
        mass[r["pos"]] += r["n"] + r["v"]
        vocabulary += int(r["v"])
    spread = F.aggregate(F.zip_with("class_tokens", F.array(*[F.lit(float(x)) for x in np.log10(mass)]),
                                    lambda n, log: n * log), F.lit(0.0), lambda a, b: a + b)
    whole = float(np.log10(model.tokens + vocabulary + 1))
    return found.where("n_tokens IS NOT NULL").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("logs") + F.col("class_logs") - spread).alias("score"))
