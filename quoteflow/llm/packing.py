"""Packing documents into training sequences, in order.

A partition's documents form one stream of tokens.  Dynamic programming
chooses where to cut it into windows: every document's and sentence's end is
a possible cut, and the cost is the padding plus a penalty for text that is
cut.  A queue with rising costs keeps the best start of the next window, so
each possible cut is handled once.
"""

from __future__ import annotations

import os
import unicodedata
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quoteflow.llm import tables

#: Tokens in a sequence, and the id that ends every document.
WINDOW, END = 2048, 1
#: Padding tokens that a cut is worth: at a sentence's end, and inside a sentence.
SENTENCE_CUT, INNER_CUT = 8, 64
#: Tokens between possible cuts inside a long sentence.
STEP = 256
#: Tokens that are packed together; the last window goes on into the next part.
PART = 1 << 20
#: Words whose ids a worker remembers.
MEMORY = 1 << 20

#: Marks that may follow a word, each a token of its own there.
MARKS = frozenset(".,;:!?")
SENTENCE_ENDS = frozenset(".!?。！？")
#: What the vocabulary writes at the end of a token that ends a word.
WORD_END = "</w>"


#: Byte-level vocabularies write a byte as its Latin-1 character, and those that don't print as 256 and up.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def _plain(word: str) -> bool:
    """Whether the tokenizer changes no more than the case of a word, letter by letter."""
    return unicodedata.is_normalized("NFC", word) and len(word.lower()) == len(word) and "\u03a3" not in word


class WordIds:
    """The ids of texts, each distinct word being encoded once.

    The tokenizer never joins characters across a space or a line break, so
    a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {m: self._ids(m)[0] for m in MARKS}
        self.letters, self.ends = self._letters()
        self.forget()

    def forget(self) -> None:
        self.numbers = tables.Numbers()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.closes = np.empty(0, bool)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """An encoder of words that end in a line break, and which ids end a word.

        The vocabulary marks a token that ends a word, and its ids rise in the
        order of its merges, with the single characters that end a word first.
        With a line break for that mark, plain merging by rank gives the same ids.
        """
        byte_of = {chr(_BYTE_LETTERS.get(b, b)): b for b in range(256)}
        ranks, closing = {}, []
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            body = token.removesuffix(WORD_END) or token
            if all(c in byte_of for c in body) and not (token.startswith("<|") and token.endswith("|>")):
                ranks[bytes(byte_of[c] for c in body) + b"\n" * (body != token)] = i
                closing += [i] * (body != token)
        ends = np.zeros(max(ranks.values()) + 1, bool)
        ends[closing] = True
        return tiktoken.Encoding("letters", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={}), ends

    def _learn(self) -> None:
        """Encode the new words: all words of letters at once, and a mark after letters as a token of its own."""
        new, self.numbers.new = self.numbers.new, []
        stems = tables.Numbers()
        entry, mark = np.empty(len(new), np.int64), np.zeros(len(new), np.int64)
        slow = []
        for i, word in enumerate(new):
            marked = word[-1:] in MARKS
            stem = word[:-1] if marked else word
            if stem.isalpha() and (stem.isascii() or _plain(stem)):
                entry[i] = stems[stem]
                if marked:
                    mark[i] = self.marks[word[-1]] + 1
            else:
                entry[i] = -1
                slow.append(self._ids(word))
        ids = self.letters.encode_to_numpy("\n".join([*stems, ""]).lower()) if stems else np.empty(0, np.uint32)
        starts = np.append(0, np.flatnonzero(self.ends[ids]) + 1)
        starts = np.append(starts, starts[-1] + np.cumsum(np.fromiter(map(len, slow), np.int64, len(slow))))
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(slow), np.uint32)])
        entry[entry < 0] = len(stems) + np.arange(len(slow))
        lengths = np.diff(starts)[entry]
        ends = np.cumsum(lengths + (mark > 0))
        found = np.empty(ends[-1], np.uint32)
        found[ends[mark > 0] - 1] = mark[mark > 0] - 1
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found[np.repeat(ends - (mark > 0) - lengths, lengths) + inside] = ids[np.repeat(starts[entry], lengths) + inside]
        self.ids = np.concatenate([self.ids, found])
        self.closes = np.concatenate([self.closes, [w[-1:] in SENTENCE_ENDS for w in new]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, the number of ids of each text, and the places after a sentence."""
        if len(self.numbers) > MEMORY:
            self.forget()
        words = [t.replace("\n", " ").split(" ") for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if self.numbers.new:
            self._learn()
        lengths = np.diff(self.starts)[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts), ends[self.closes[at]]


_LOADED: dict[str, WordIds] = {}


def cuts(ends: np.ndarray, penalty: np.ndarray, window: int = WINDOW) -> list[int]:
    """The positions, out of the rising ``ends``, at which the cheapest windows end.

    A window costs its padding and the penalty at its end.  ``ends`` may not
    lie further apart than a window; the last of them always ends one.
    """
    position, price = [0, *ends.tolist()], [0, *penalty.tolist()]
    back = [0]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(position)):
        while position[queue[0][1]] < position[j] - window:
            queue.popleft()
        best, start = queue[0]
        best += window - position[j] + price[j]
        back.append(start)
        value = best + position[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    out, j = [], len(position) - 1
    while j:
        out.append(position[j])
        j = back[j]
    return out[::-1]


def _breaks(lengths: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a stream of documents, and what each costs."""
    docs = np.cumsum(lengths)
    price = np.full(docs[-1] + 1, -1, np.int16)
    price[sentences] = SENTENCE_CUT
    price[docs] = 0
    price[0] = -1
    ends = np.flatnonzero(price >= 0)
    gaps = np.diff(ends, prepend=0)
    for end, gap in zip(ends[gaps > STEP], gaps[gaps > STEP]):
        price[np.arange(end - gap + STEP, end, STEP)] = INNER_CUT
    ends = np.flatnonzero(price >= 0)
    return ends, price[ends]


def _packer(path: str, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _LOADED.get(path) or _LOADED.setdefault(path, WordIds(path))
        sequence = TaskContext.get().partitionId() << 33
        ids: list[np.ndarray] = []  # what waits to be packed: ids, and per piece (doc_id, start, length, whole)
        waiting: list[tuple] = []
        sentences: list[np.ndarray] = []
        size = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, waiting, sentences, size, sequence
            stream = np.concatenate(ids)
            ends, price = _breaks(np.array([w[2] for w in waiting]), np.concatenate(sentences))
            chosen = cuts(ends, price, window)
            if not last and len(chosen) > 1:
                chosen.pop()
            rows, at, begin, rest = [], 0, 0, []
            pieces = iter(waiting)
            piece = next(pieces, None)
            for end in chosen:
                offset = 0
                while piece is not None and at < end:
                    doc, start, length, whole = piece
                    n = min(length, end - at)
                    rows.append((doc, start, n, stream[at:at + n].tobytes(), whole, sequence, offset))
                    at, offset = at + n, offset + n
                    piece = (doc, start + n, length - n, whole) if n < length else next(pieces, None)
                begin, sequence = end, sequence + 1
            if piece is not None:
                rest = [piece, *pieces]
            marks = np.concatenate(sentences) - begin
            ids, waiting, sentences, size = [stream[begin:]], rest, [marks[marks > 0]], len(stream) - begin
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in tables.slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found, counts, after = coder.encode(texts)
            stops = np.cumsum(counts)
            ids.append(np.insert(found, stops, END).astype("<u4"))
            sentences.append(size + after + np.searchsorted(stops, after, "left"))
            waiting += [(d, 0, n + 1, n + 1) for d, n in zip(batch.column("doc_id").to_pylist(), counts.tolist())]
            size += len(ids[-1])
            if size >= PART:
                yield from packed(False)
        if waiting:
            yield from packed(True)
    return pack


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids, four bytes each, lowest byte first.
    A sequence is its pieces' ids in the order of ``offset``.
    Documents keep their order, and no row is shuffled: each partition packs
    its own stream, and only its last sequence may be far from full.
    ``tokenizer`` is the tokenizer's file, by default the word vocabulary in
    the folder that TOKENIZER_DIR names.  A null or empty text is one end
    token; repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _packer(path, window), "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")
