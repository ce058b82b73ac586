from __future__ import annotations

import random

from quoteflow.llm import parity_join
from tests.llm.conftest import ODD_TEXTS


def plain(rows):
    """Components by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 75 * (len(a) + len(b) - both):
                    parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def check(df):
    rows = [(r["doc_id"], r["text"]) for r in df.collect()]
    assert sorted(tuple(r) for r in parity_join.near_duplicates(df).collect()) == plain(rows)


def edited(words, share, rng):
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)


def test_edits_around_the_threshold(docs):
    """Groups whose members are linked only in part, with a passage that all documents share."""
    rng = random.Random(5)
    passage = " ".join(f"licence{i}" for i in range(60))
    texts = []
    for n in (3, 6, 9, 14, 30, 80, 200, 600, 3000):
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        texts += [edited(base, share, rng) for share in (0, 0.005, 0.01, 0.02, 0.02, 0.03, 0.03, 0.04, 0.06)]
        texts += [" ".join(base[:-max(1, n // k)]) for k in (3, 4, 5, 8)]
        texts += [passage + " " + " ".join(f"v{rng.randrange(5000)}" for _ in range(n)) for _ in range(6)]
    rng.shuffle(texts)
    check(docs(texts))


def test_odd_texts(docs):
    check(docs(ODD_TEXTS + ODD_TEXTS))


def test_empty_table(docs):
    assert parity_join.near_duplicates(docs([])).count() == 0


def test_corpus(corpus):
    check(corpus)


def test_one_document_of_each_group_stays(docs):
    df = docs(["a b c d e f g h i j", "A b c d e f g h i j", "other words", None, None])
    left = parity_join.one_of_each(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 4]


def test_rows_that_share_an_id_are_judged_each(docs):
    text = "a b c d e f g h i j"
    df = docs([(1, text), (2, text.upper()), (2, "another text"), (3, "one more"), (3, "One more"),
               (None, text.title()), (None, "no id here")])
    left = sorted((r["doc_id"] or 0, r["text"].lower()) for r in parity_join.one_of_each(df).collect())
    assert left == [(0, "no id here"), (1, text), (2, "another text"), (3, "one more")]
