"""Near-duplicate documents by a parity-sketch join.

A document is its set of five-word shingles.  Each shingle toggles one word
of the document's sketch (XOR with the shingle's hash), so two sketches
differ in no more words than the sets differ in shingles.  Documents of one
size band whose sets differ little enough to be linked must therefore agree
on some sketch words: the join is on those, a second sketch of single bits
rules out most chance meetings, and the sets themselves decide.

Sketch words travel as packed numpy arrays.  Sets that are equal count as one
node throughout, and documents that meet in a group are first compared with
one pivot; only members that this leaves apart are compared further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables
from quoteflow.llm.components import components

#: Words in a shingle.  Sets are linked when 100 * intersection >= 75 * union.
WIDTH = 5
#: The ratio between a size band's ends.
BAND = 1.6
#: Bits of the second sketch at least; a larger set has as many as shingles, rounded up to a power of two.
BITS = 1024
#: Further pivots of a group that the first one does not connect.
PIVOTS = 2
#: One in so many groups is compared in full before all are.
FEW = 32
#: Sketch words in a bucket, about, and how many a task gathers before it sends them on.
BUCKET, GATHER = 2_000_000, 8_000_000
#: Members compared at once; larger groups are cut into cells.
CELL = 1000
#: Documents sampled for frequent shingles, and how many of these are set apart at most.
#: Any choice leaves the result the same.
SAMPLE, FREQUENT = 20_000, 1 << 16


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than five words are one shingle."""
    words, counts = tables.hashed_words(texts)
    ends = np.cumsum(counts)
    rolled = words.copy()
    for i in range(1, WIDTH):
        rolled = tables.mixed(rolled[:-1]) + words[i:] if len(rolled) > 1 else rolled[:0]
    rolled = tables.mixed(rolled)
    out = []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= WIDTH:
            found = np.sort(rolled[start:end - WIDTH + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for word in words[start:end]:
                whole = tables.mixed(whole) + word
            out.append(whole)
    return out


def node_of(shingles: np.ndarray) -> int:
    """The 64-bit name of a set."""
    return int(np.bitwise_xor.reduce(tables.mixed(shingles + np.uint64(len(shingles)))).view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches, "text"):
        rows = []
        for s in shingle_sets(batch.column("text").to_pylist()):
            size = max(BITS, 1 << (len(s) - 1).bit_length())
            parity = np.bincount((s % np.uint64(size)).astype(np.int64), minlength=size) & 1
            rows.append((len(s), node_of(s) if len(s) else None, np.packbits(parity.astype(np.uint8)).tobytes()))
        n, node, bits = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bits)],
            names=["doc_id", "n", "node", "data"])


def _frequent(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents of a sample share, such as those of licences."""
    share = min(1.0, SAMPLE / max(1, docs.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist())
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])],
                                             names=["shingle", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) < int(share * (1 << 52)))
    top = sample.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle") \
        .agg(F.sum("n").alias("n")).where("n >= 20").orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()
    return np.sort(np.array([r["shingle"] for r in top], np.int64).view(np.uint64))


def _band_ends() -> np.ndarray:
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND)))
    return np.array(ends)


_ENDS = _band_ends()


def sketch_words(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The sketch words by which a set can meet the sets it is linked with, one hash each.

    Linked sets of sizes a and b differ in at most (a + b) / 7 shingles.  A
    sketch has so many more words that some stay equal, and words that no
    rare shingle toggles are left out.  If so many are left out that they
    could be the equal ones, the sketch of the whole set is added.
    """
    n = len(shingles)
    own = int(np.searchsorted(_ENDS, n, "right")) - 1
    bands = [own] + [own + 1] * (4 * n >= 3 * int(_ENDS[own + 1]))
    at = np.searchsorted(frequent, shingles)
    at[at == len(frequent)] = 0
    rare = shingles[frequent[at] != shingles] if len(frequent) else shingles
    out = []
    for band in bands:
        top = int(_ENDS[band + 1]) - 1
        words = 2 * top // 7 + 2 + top // 25
        differ = (n + min(top, 4 * n // 3)) // 7
        for family, toggling in enumerate((rare, shingles)):
            place = (toggling % np.uint64(words)).astype(np.int64)
            sketch = np.zeros(words, np.uint64)
            np.bitwise_xor.at(sketch, place, tables.mixed(toggling))
            used = np.zeros(words, bool)
            used[place] = True
            short = words - int(used.sum()) >= words - differ
            keep = np.flatnonzero(used) if not (short and family) else np.arange(words)
            salt = np.uint64((band * 2 + family) << 40)
            out.append(tables.mixed(sketch[keep] + tables.mixed(keep.astype(np.uint64) + salt)))
            if not short:
                break
    return np.concatenate(out)


def _sender(frequent: np.ndarray, buckets: int):
    """Sketch words of every distinct set, packed by bucket: words, nodes, and words per node."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        nodes: list[int] = []
        words: list[np.ndarray] = []
        size = 0

        def sent() -> pa.RecordBatch:
            nonlocal nodes, words, size
            owner = np.repeat(np.arange(len(nodes)), [len(w) for w in words])
            word, names = np.concatenate(words), np.array(nodes, np.int64)
            bucket = (word % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            at = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in range(buckets):
                part = order[at[b]:at[b + 1]]
                if len(part):
                    own, n = np.unique(owner[part], return_counts=True)
                    rows.append((b, (word[part] >> np.uint64(32)).astype("<u4").tobytes(),
                                 names[own].tobytes(), n.astype("<u4").tobytes()))
            nodes, words, size = [], [], 0
            bucket, *packed = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *map(pa.array, packed)],
                                              names=["bucket", "words", "nodes", "counts"])

        for batch in tables.slices(batches, "text"):
            for s in shingle_sets(batch.column("text").to_pylist()):
                if len(s) and (node := node_of(s)) not in done:
                    done.add(node)
                    nodes.append(node)
                    words.append(sketch_words(s, frequent))
                    size += len(words[-1])
            if size >= GATHER:
                yield sent()
        if size:
            yield sent()
    return send


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the pairs of a pivot and a member, and the members of groups of three or more.

    A pair has no ``word``; a member has its group's word and no ``b``.
    """
    def met(parts: list[dict]) -> pa.RecordBatch | None:
        word = np.concatenate([np.frombuffer(p["words"], "<u4") for p in parts])
        node = np.concatenate([np.repeat(np.frombuffer(p["nodes"], "<i8"), np.frombuffer(p["counts"], "<u4"))
                               for p in parts])
        order = np.argsort(word, kind="stable")
        word, node = word[order], node[order]
        again = word[1:] == word[:-1]
        shared = np.append(again, False) | np.insert(again, 0, False)
        word, node = word[shared], node[shared]
        order = np.lexsort((node, word))
        word, node = word[order], node[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (node[1:] != node[:-1])
        word, node = word[new], node[new]
        if not len(word):
            return None
        starts = np.flatnonzero(np.diff(word.astype(np.int64), prepend=-1))
        size = np.diff(np.append(starts, len(word)))
        group = np.repeat(np.arange(len(starts)), size)
        # all groups rank their members alike, so near copies that meet in many groups have one pivot in most of them
        pivot = node[np.lexsort((tables.mixed(node.view(np.uint64)), group))[starts]][group]
        apart = pivot != node
        pairs = np.unique(np.column_stack([pivot[apart], node[apart]]), axis=0)
        many = np.repeat(size > 2, size)
        names = (np.int64(parts[0]["bucket"]) << 32) + word[many].astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([pairs[:, 0], node[many]])),
             pa.array([*pairs[:, 1].tolist(), *[None] * len(names)], pa.int64()),
             pa.array([*[None] * len(pairs), *names.tolist()], pa.int64())], names=["a", "b", "word"])

    waiting: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if waiting and waiting[0]["bucket"] != row["bucket"]:
                if (out := met(waiting)) is not None:
                    yield out
                waiting = []
            waiting.append(row)
    if waiting and (out := met(waiting)) is not None:
        yield out


def _could_link(n: np.ndarray, m: int, differ: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` with so many differences at least can be linked."""
    return (7 * differ <= n + m) & (4 * np.minimum(n, m) >= 3 * np.maximum(n, m))


def _bits(rows: list[dict], size: int) -> np.ndarray:
    """The sketches of sets, folded to ``size`` bytes each; sketches of that size or a multiple of it."""
    bits = np.frombuffer(b"".join(r["data"] for r in rows), np.uint64)
    return np.bitwise_xor.reduce(bits.reshape(len(rows), -1, size // 8), axis=1)


def _by_bits(head: dict, members: list[dict]) -> np.ndarray:
    n, sizes = np.array([m["n"] for m in members]), np.array([len(m["data"]) for m in members])
    differ = np.zeros(len(members), np.int64)
    for size in np.unique(sizes):
        at, common = np.flatnonzero(sizes == size), min(int(size), len(head["data"]))
        differ[at] = np.bitwise_count(_bits([members[i] for i in at], common) ^ _bits([head], common)).sum(axis=1)
    return _could_link(n, head["n"], differ)


def _by_sets(head: dict, members: list[dict]) -> np.ndarray:
    mine = np.frombuffer(head["data"], np.uint64)
    out = []
    for m in members:
        other = np.frombuffer(m["data"], np.uint64)
        at = np.searchsorted(mine, other)
        at[at == len(mine)] = 0
        common = int((mine[at] == other).sum())
        out.append(100 * common >= 75 * (len(mine) + len(other) - common))
    return np.array(out, bool)


def _compared(pairs: DataFrame, data: DataFrame, test: Callable[[dict, list[dict]], np.ndarray]) -> DataFrame:
    """The pairs ``a, b`` that pass ``test`` on their nodes' ``n`` and ``data``.

    The partners of one node are cut into cells of about ``CELL``, and each
    cell gets its own copy of that node's data.
    """
    cells = pairs.groupBy("a").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    members = pairs.join(cells, "a").select(
        "a", F.pmod(F.hash("b"), "cells").alias("cell"), F.col("b").alias("node"), F.lit(1).alias("member"))
    heads = cells.select("a", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
                         F.col("a").alias("node"), F.lit(0).alias("member"))
    rows = members.union(heads).join(data, "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, waiting = None, []

        def passed() -> pa.RecordBatch:
            chosen = np.array([m["node"] for m in waiting], np.int64)[test(head, waiting)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(chosen), head["node"], np.int64)), pa.array(chosen)], names=["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if not row["member"] or len(waiting) >= CELL:
                    if waiting:
                        yield passed()
                        waiting = []
                if row["member"]:
                    waiting.append(row)
                else:
                    head = row
        if waiting:
            yield passed()

    return rows.repartition("a", "cell").sortWithinPartitions("a", "cell", "member") \
        .mapInArrow(compare, "a long, b long")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches, "text"):
        found = [s for s in shingle_sets(batch.column("text").to_pylist()) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([node_of(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()),
             pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "n", "data"])


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The linked ones of the pairs: bits first, then the sets of one document per node."""
    pairs = tables.saved(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    close = tables.saved(_compared(pairs, nodes.select("node", "n", "data"), _by_bits), "close-pairs")
    if close.isEmpty():
        return close
    needed = close.select("a").union(close.select("b")).distinct().withColumnRenamed("a", "node")
    ids = nodes.join(needed, "node").select(F.col("first").alias("doc_id")).distinct()
    sets = docs.select("doc_id", "text").join(ids, "doc_id").select("text").mapInArrow(
        _sets, "node long, n long, data binary").dropDuplicates(["node"])
    return tables.saved(_compared(close, sets, _by_sets), "links")


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within a cell that are not yet connected and whose bits allow a link.

    A cell holds the members of one or of two parts of the groups of a pivot.
    """
    def pairs(rows: list[dict]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r["n"])
        node = np.array([r["node"] for r in rows], np.int64)
        label, n = np.array([r["label"] for r in rows]), np.array([r["n"] for r in rows])
        sizes = np.array([len(r["data"]) for r in rows])
        a, b = [node[:0]], [node[:0]]
        for size in np.unique(sizes):
            # a set's partners with more shingles have sketches of the same size or of twice that
            start, end = np.searchsorted(sizes, [size, 2 * size + 1])
            alike = groupby(rows[start:end], lambda r: len(r["data"]))
            bits = np.concatenate([_bits(list(same), int(size)) for _, same in alike])
            for i in range(start, np.searchsorted(sizes, size, "right")):
                rest = np.arange(i + 1, min(end, np.searchsorted(n, 4 * n[i] // 3, "right")))
                rest = rest[label[rest] != label[i]]
                differ = np.bitwise_count(bits[rest - start] ^ bits[i - start]).sum(axis=1, dtype=np.int64)
                rest = rest[_could_link(n[rest], n[i], differ)]
                a.append(np.minimum(node[rest], node[i]))
                b.append(np.maximum(node[rest], node[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    waiting: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if waiting and (waiting[0]["pivot"], waiting[0]["cell"]) != (row["pivot"], row["cell"]):
                if len(waiting) > 1:
                    yield pairs(waiting)
                waiting = []
            waiting.append(row)
    if len(waiting) > 1:
        yield pairs(waiting)


def _more_pivots(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of further pivots and members that are not connected with them yet, in groups that are still open."""
    rows = groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    pivots = rows.groupBy("word").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.array(*[
        F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(salt))) for salt in range(PIVOTS)
    ]).alias("pivots")).where("low != high").select("word", F.explode("pivots").alias("pivot"))
    return rows.join(pivots, "word").where("pivot.label != label") \
        .select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct()


def _left_apart(groups: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs still to compare in groups whose members are not all connected yet.

    Sets that share a passage meet in very many groups of nearly the same
    members.  Groups with one pivot are merged, so that each of their members
    travels, and each pair is compared, once for all of them.
    """
    rows = groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    pivots = rows.groupBy("word").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                      F.min_by("node", F.xxhash64("node")).alias("pivot")).where("low != high")
    members = tables.saved(rows.join(pivots, "word").select("pivot", "node", "label").distinct(), "open-groups")
    parts = members.groupBy("pivot").agg(F.ceil(F.count("*") / CELL).cast("int").alias("parts"))
    part = F.pmod(F.hash("node"), "parts")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda i: F.least(i, part) * F.col("parts") + F.greatest(i, part))
    return members.join(parts, "pivot").select("pivot", "node", "label", F.explode(cells).alias("cell")) \
        .join(nodes.select("node", "n", "data"), "node") \
        .repartition("pivot", "cell").sortWithinPartitions("pivot", "cell") \
        .mapInArrow(_apart, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    The component is named by the smallest ``doc_id`` that links reach.
    Without words (null text among them) a document is alone.  Rows that
    repeat an id share its component; a null id is never a component's name
    unless all its ids are null.
    """
    docs = docs.select("doc_id", "text")
    signed = tables.saved(docs.mapInArrow(
        _signatures, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, node long, data binary"),
        "set-signatures")
    nodes = signed.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("data").alias("data"))
    total = signed.agg(F.sum("n")).first()[0] or 0
    met = tables.saved(
        docs.mapInArrow(_sender(_frequent(docs), max(8, int(0.7 * total) // BUCKET)),
                        "bucket int, words binary, nodes binary, counts binary")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meet, "a long, b long, word long"),
        "sketch-meetings")
    links = _verified(met.where("b IS NOT NULL").select("a", "b").distinct(), nodes, docs)
    groups = met.where("b IS NULL").select(F.col("a").alias("node"), "word")
    labels = components(links)
    # near copies meet in most of their groups: a few groups connect them, and the others then have little left to compare
    few = groups.where(F.pmod(F.xxhash64("word"), F.lit(FEW)) == 0)
    for further in (lambda: _more_pivots(groups, labels), lambda: _left_apart(few, labels, nodes),
                    lambda: _left_apart(groups, labels, nodes)):
        more = _verified(further(), nodes, docs)
        if not more.isEmpty():
            links = links.union(more)
            labels = components(links)
    named = signed.select("doc_id", "n", "node").join(labels, "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    smallest = named.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a near duplicate with a smaller id stands for.

    Rows that share an id but not their text are documents of their own;
    rows without an id come last.  Rows that are equal in both stay together.
    """
    def key(df: DataFrame) -> Column:
        return F.struct(df["doc_id"].isNull().alias("unnamed"), df["doc_id"].alias("id"),
                        F.xxhash64(df["text"]).alias("version"))

    gone = near_duplicates(docs.select(key(docs).alias("doc_id"), "text")).where("doc_id != component_id") \
        .select(F.col("doc_id.id").alias("_id"), F.col("doc_id.version").alias("_version")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_version"]),
                     "left_anti")
