from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quoteflow.llm import packing, queries
from tests.llm.conftest import ODD_TEXTS


def test_every_token_lies_in_one_piece(docs, corpus):
    """Pieces put together give back each document's tokens, in full and gapless sequences."""
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD_TEXTS + ["İstanbul isn't <|endoftext|> a.., ''s", "ΑΣ, ΑΣ. x\ty\r\nz", "e\u0301té, x³y ²!"]
    texts += [r["text"] for r in corpus.collect()]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs(texts)).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert np.array_equal(np.frombuffer(r["ids"], "<u4"), ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    filled = []
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.WINDOW
        filled.append(at)
    assert sum(filled) > 0.95 * packing.WINDOW * (len(filled) - 8)


def test_query_sums_up_the_ids(spark, small):
    def rows(df):
        return sorted((r["doc_id"], r["start"], r["length"], r[3]) for r in df.collect())

    packed = rows(packing.pack(spark.read.parquet(os.path.join(small, "documents.parquet"))))
    assert rows(queries.pack_documents(spark, small)) == [(*r[:3], zlib.crc32(r[3])) for r in packed]


def test_cuts_cost_as_little_as_any():
    def least(ends, prices, window):
        at, cost = [0, *ends], [0]
        for j in range(1, len(at)):
            cost.append(min(cost[i] + window - at[j] + at[i] + prices[j - 1]
                            for i in range(j) if at[j] - at[i] <= window))
        return cost[-1]

    rng = np.random.default_rng(3)
    for _ in range(30):
        ends, prices = np.cumsum(rng.integers(1, 20, 60)), rng.integers(0, 12, 60)
        chosen = packing.cuts(ends, prices, 40)
        price = dict(zip(ends.tolist(), prices.tolist()))
        assert chosen[-1] == ends[-1]
        assert sum(40 - n for n in np.diff([0, *chosen])) + sum(price[c] for c in chosen) == least(
            ends.tolist(), prices.tolist(), 40)


def test_empty_table(docs):
    assert packing.pack(docs([])).count() == 0
