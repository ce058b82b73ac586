"""Which tokens of two tokenizers stand for each other, counted over a corpus.

Both tokenizers' tokens of a text are laid over its bytes.  Where two tokens
end at the same byte they are linked, and these common ends cut the text into
the smallest groups that both tokenizers can express.

Links are counted by external merging.  Tasks sort their (pair, document)
records by the second tokenizer's id, cut them into partitions by its leading
bits and keep each part as a compressed run.  A heap then merges a
partition's runs, a bounded number at a time, which adds up every pair; as
all pairs of a second token follow one another, its most frequent partner is
known as soon as they have passed.  Counts return to the documents along the
same runs.

Of two linked tokens one ends with the other, so the vocabularies alone bound
the number of different pairs (about half a million for vocabularies of
50,000 and 32,000), whatever the corpus: the merged counts can be sent to
every task.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The mark that stands for a space in the second vocabulary's pieces.
SPACE = "▁"
#: Ids of the second vocabulary in one partition.
RADIX = 1 << 10
#: Runs that one task merges at once, about.
FAN_IN = 512
#: Different words whose tokens a worker remembers.
MEMORY = 1 << 19

#: A space after white space, or at the start: there a word is not simply what stands between two spaces.
_ODD_SPACE = re.compile(r"(?<!\S) ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


class _Words:
    """Tokens, links and groups of words, each distinct word being encoded once.

    A word is a space and what follows it up to the next space.  No token of
    either vocabulary holds a space after another character, so a text's
    tokens are those of its words, and both vocabularies' tokens end together
    at every word's end.
    """

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.first_bytes = {i: token for token, i in merges.items()}
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace(SPACE, " ").encode()
                             for i, n in enumerate(names)]
        self.lone_space = self.second.piece_to_id(SPACE)
        self.forget()

    def forget(self) -> None:
        self.numbers = tables.Numbers()
        self.groups: list[str] = []  # the word's groups as text; empty if its tokens don't spell it
        self.sizes = np.empty((0, 3), np.int64)  # tokens of either kind, and links
        self.pairs = np.empty(0, np.int64)  # the links of all words in a row: second id << 32 | first id
        self.starts = np.zeros(1, np.int64)

    def learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        new, self.numbers.new = self.numbers.new, []
        first = [self.first.encode_ordinary(" " + w) for w in new]
        second = self.second.encode(new, num_threads=1)
        pairs, sizes = [], []
        for word, a, b in zip(new, first, second):
            b = b if word else [self.lone_space]
            left, right = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
            spelled = (" " + word).encode()
            if b"".join(left) != spelled or b"".join(right) != spelled:
                self.groups.append("")
                sizes.append((0, 0, 0))
                continue
            ends = {end: i for i, end in enumerate(accumulate(map(len, left)), 1)}
            groups, i, j = [], 0, 0
            for k, end in enumerate(accumulate(map(len, right)), 1):
                if (to := ends.get(end)) is not None:
                    groups.append(f"{','.join(map(str, a[i:to]))}|{','.join(map(str, b[j:k]))}")
                    pairs.append(b[k - 1] << 32 | a[to - 1])
                    i, j = to, k
            self.groups.append(";".join(groups))
            sizes.append((len(a), len(b), len(groups)))
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64).reshape(-1, 3)])
        self.pairs = np.concatenate([self.pairs, np.array(pairs, np.int64)])
        self.starts = np.append(0, np.cumsum(self.sizes[:, 2]))

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words in a row, and how many each text has; none if it can't be spelled."""
        if len(self.numbers) > MEMORY:
            self.forget()
        words = [[] if not t or SPACE in t else
                 [w[1:] for w in _WORD_START.split(" " + t)] if _ODD_SPACE.search(t) else t.split(" ") for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if self.numbers.new:
            self.learn()
        doc = np.repeat(np.arange(len(texts)), counts)
        lost = np.isin(np.arange(len(texts)), doc[self.sizes[at, 2] == 0])
        return at[~lost[doc]], np.where(lost, 0, counts)


_LOADED: dict[tuple[str, str], _Words] = {}


def _packed(*columns: np.ndarray) -> bytes:
    """Integer columns of one length as a compressed run."""
    return zstandard.compress(np.concatenate([c.astype("<i8") for c in columns]).view(np.uint8)
                              .reshape(-1, 8).T.tobytes(), 3)


def _unpacked(run: bytes, columns: int) -> np.ndarray:
    plain = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(plain.T).view("<i8").reshape(columns, -1)


def _spread(starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the entries of all ``at`` in a row, and how many each has."""
    sizes = starts[at + 1] - starts[at]
    ends = np.cumsum(sizes)
    return np.repeat(starts[at] - ends + sizes, sizes) + np.arange(sizes.sum()), sizes


def _encoder(ranks: str, pieces: str):
    """Each slice of documents as one row: their measures, their words, and their records as runs."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _LOADED.get((ranks, pieces)) or _LOADED.setdefault((ranks, pieces), _Words(ranks, pieces))
        parts = -(-coder.second.vocab_size() // RADIX)
        number = TaskContext.get().partitionId() << 33
        for batch in tables.slices(batches, "text"):
            at, counts = coder.look_up(batch.column("text").to_pylist())
            doc = np.repeat(np.arange(len(counts)), counts)
            known, word = np.unique(at, return_inverse=True)
            places, sizes = _spread(coder.starts, known)
            pairs, local = np.unique(coder.pairs[places], return_inverse=True)
            links, each = _spread(np.append(0, np.cumsum(sizes)), word)
            record, times = np.unique(local[links] * len(counts) + np.repeat(doc, each), return_counts=True)
            pair, owner = np.divmod(record, len(counts))
            totals = np.zeros(len(pairs), np.int64)
            np.add.at(totals, pair, times)
            cut = np.searchsorted(pairs, np.arange(parts + 1) * RADIX << 32)
            inside = np.searchsorted(pair, cut)
            measures = np.zeros((len(counts), 3), np.int64)
            np.add.at(measures, doc, coder.sizes[at])
            columns = [
                pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.column("doc_id").type)),
                pa.array([_packed(*measures.T, counts)]), pa.array([_packed(word)]),
                pa.array([zstandard.compress("\n".join(coder.groups[w] for w in known).encode(), 3)]),
                pa.array([[_packed(pairs[a:b], totals[a:b]) if a < b else None for a, b in zip(cut, cut[1:])]]),
                pa.array([[_packed(pair[a:b] - first, owner[a:b], times[a:b]) if a < b else None
                           for a, b, first in zip(inside, inside[1:], cut)]])]
            yield pa.RecordBatch.from_arrays(
                columns, names=["slice", "doc_ids", "measures", "words", "groups", "pairs", "records"])
            number += 1
    return encode


def _entries(run: bytes) -> Iterator[tuple[int, int]]:
    pairs, totals = _unpacked(run, 2)
    return zip(pairs.tolist(), totals.tolist())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each partition and group into one, adding up equal pairs."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (part, group), runs in groupby(rows, itemgetter("part", "group")):
        merged = heapq.merge(*[_entries(r["run"]) for r in runs])
        pairs, totals = zip(*[(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))])
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([group], pa.int64()),
             pa.array([_packed(np.array(pairs), np.array(totals))])], names=["part", "slice", "run"])


def pair_counts(slices: DataFrame, fan_in: int = FAN_IN) -> np.ndarray:
    """Every linked pair in rising order, its links, and whether no other pair of its second id has more.

    ``fan_in`` bounds the runs merged at once: more are merged in rounds.
    """
    runs = slices.select("slice", F.posexplode("pairs").alias("part", "run")).where("run IS NOT NULL")
    waiting = slices.count()
    while True:
        groups = max(1, -(-waiting // fan_in))
        runs = tables.saved(
            runs.withColumn("group", F.pmod(F.xxhash64("slice"), F.lit(groups))).select("part", "group", "run")
            .repartition("part", "group").sortWithinPartitions("part", "group")
            .mapInArrow(_merge, "part int, slice long, run binary"), "merged-runs")
        if groups == 1:
            break
        waiting = groups
    merged = [_unpacked(r["run"], 2) for r in runs.orderBy("part").collect()]
    pairs, totals = np.concatenate(merged, axis=1) if merged else np.empty((2, 0), np.int64)
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    most = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(pairs)))) if len(pairs) else totals
    return np.stack([pairs, totals, totals == most])


def align(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``, the ids of
    the byte-level vocabulary before those of the piece vocabulary.  A link's
    count is how often the whole corpus links its two ids; ``count_sum`` adds
    up the counts of a document's links, and ``n_best`` is the number of
    those that no other partner of their piece exceeds.

    Both vocabularies encode a space and the text, and strings of special
    tokens are ordinary text.  A text that is null, empty or not spelled by
    its tokens has none: zeros and an empty ``groups``.  Repeated rows are
    counted and returned each.

    ``ranks`` and ``pieces`` are the vocabularies' files, by default those in
    the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    kind = docs.schema["doc_id"].dataType.simpleString()
    slices = tables.saved(docs.select("doc_id", "text").mapInArrow(
        _encoder(ranks or f"{folder}/byte_bpe_50k.tiktoken", pieces or f"{folder}/piece_bpe_32k.model"),
        f"slice long, doc_ids array<{kind}>, measures binary, words binary, groups binary, "
        "pairs array<binary>, records array<binary>"), "token-slices")
    shared = docs.sparkSession.sparkContext.broadcast(pair_counts(slices))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "doc_ids"}
                n_a, n_b, n_links, counts = _unpacked(row["measures"], 4)
                n_best, count_sum = np.zeros_like(n_a), np.zeros_like(n_a)
                for run, records in zip(row["pairs"], row["records"]):
                    if run is not None:
                        at = np.searchsorted(pairs, _unpacked(run, 2)[0])
                        pair, owner, times = _unpacked(records, 3)
                        np.add.at(count_sum, owner, times * totals[at][pair])
                        np.add.at(n_best, owner, times * best[at][pair])
                names = zstandard.decompress(row["groups"]).decode().split("\n")
                words = list(map(names.__getitem__, _unpacked(row["words"], 1)[0].tolist()))
                ends = np.cumsum(counts).tolist()
                groups = [";".join(words[end - n:end]) for end, n in zip(ends, counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, *map(pa.array, (n_a, n_b, n_links, n_links, n_best, count_sum)),
                     pa.array(groups, pa.string())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return slices.select("doc_ids", "measures", "words", "groups", "pairs", "records").mapInArrow(
        finish, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups string")
