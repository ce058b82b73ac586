from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteflow.llm import token_alignment
from tests.llm.conftest import ODD_TEXTS

#: Made up for the tests: spaces and marks in unusual places.
ODD_SPACES = ["a  b", " a", "a ", "  ", "a \n b\t c", "▁", "x ▁y", "isn't <|endoftext|> <s> <0x0A>", "\x1c a\x85 b"]


def plain(texts: list[str | None]) -> list[tuple]:
    """The same measures from whole texts, tokenised and compared byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor()
    first.encode_special_tokens = True
    second.load(f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if b not in shown)}

    def spelled(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, count = [], Counter()
    for text in texts:
        x = " " + (text or "")
        a, b = first.encode(x, add_special_tokens=False).ids if text else [], second.encode(text or "")
        left, right = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [spelled(i) for i in b]
        if b"".join(left) != x.encode() or b"".join(right) != x.encode():
            rows.append(([], [], [], ""))
            continue
        a_ends = list(accumulate(map(len, left)))
        groups, links, i, at, j = [], [], 0, 0, 0
        where = {end: k for k, end in enumerate(a_ends)}
        for k, token in enumerate(right):
            at += len(token)
            if at in where:
                to = where[at]
                groups.append(",".join(map(str, a[i:to + 1])) + "|" + ",".join(map(str, b[j:k + 1])))
                links.append((a[to], b[k]))
                i, j = to + 1, k + 1
        count.update(links)
        rows.append((a, b, links, ";".join(groups)))
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(links), len(links), sum(count[p] == most[p[1]] for p in links),
             sum(count[p] for p in links), groups) for a, b, links, groups in rows]


def test_same_as_whole_texts(docs, corpus):
    texts = ODD_TEXTS + ODD_SPACES + [r["text"] for r in corpus.collect()]
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align(docs(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts)


def test_merging_in_rounds_counts_the_same(spark, docs, monkeypatch):
    texts = [f"one two, {i % 7} three {'x' * (i % 5)}" for i in range(60)]
    rows = docs(texts).repartition(12)
    expected = sorted(map(tuple, token_alignment.align(rows).collect()))
    whole = token_alignment.pair_counts
    monkeypatch.setattr(token_alignment, "pair_counts", lambda slices: whole(slices, 2))
    assert sorted(map(tuple, token_alignment.align(rows).collect())) == expected


@pytest.mark.parametrize("rows", [[], [(None, None)], [(3, "a b"), (3, "a b"), (None, "a b")]])
def test_odd_tables(docs, rows):
    found = token_alignment.align(docs(rows)).collect()
    assert sorted(map(str, [r["doc_id"] for r in found])) == sorted(str(i) for i, _ in rows)
    assert all(r["count_sum"] == 2 * len(rows) for r in found if r["n_links"])
