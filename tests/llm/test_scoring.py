"""The language model and toxicity."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from quoteflow.llm import maxent_lm, queries, toxicity
from tests.llm.conftest import ODD_TEXTS


def test_base_score_counts_every_training_word(docs):
    rows = list(enumerate(ODD_TEXTS * 3 + ["The cat sat", "the dog sat down"] * 10)) + [(None, "null id")]
    held = {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = [[*(t or "").encode().lower().split(), None] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, tokens) if i not in held for w in ws)
    total = sum(counts.values())
    expected = sorted((str(i), i in held, len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 4)) for (i, _), ws in zip(rows, tokens))
    found = maxent_lm.score(docs(rows), queries.held_out(7)).collect()
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_model_beats_word_counts_on_held_out_text(corpus):
    held = maxent_lm.score(corpus, queries.held_out(7)).where("held_out") \
        .agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_no_training_text(docs):
    assert maxent_lm.score(docs([]), queries.held_out(7)).count() == 0
    assert maxent_lm.score(docs(["a b"]), F.lit(True)).first()["n_known"] == 0


def test_toxicity_learns_stems_and_leaves_other_documents_alone(spark, docs):
    """Made-up words: documents with a form of one stem are labelled toxic."""
    rng = random.Random(2)
    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(5))

    rows, labels = [], []
    for i in range(600):
        words, toxic = [word() for _ in range(rng.randrange(10, 80))], i % 6 == 0
        if toxic:
            words[rng.randrange(len(words))] = "zorgel" + rng.choice(["", "en", "ist", "heit"])
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels + [(9999, None)], "doc_id long, toxic int")
    df = docs(rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)])
    model = toxicity.fit(df, labels, ~queries.held_out(4))
    found = {r["row"]["doc_id"]: r["score"] for r in toxicity.score(df, model).collect()}
    assert all((found[i] >= toxicity.TOXIC) == (i % 6 == 0) for i in range(600))
    assert all(found[1000 + i] < toxicity.TOXIC for i in range(len(ODD_TEXTS)))


def test_grammar_weighs_clauses():
    stems = {"idiot": 5.0}
    plain = toxicity.clause_score("an idiot", stems)
    assert toxicity.clause_score("you are an idiot", stems) > plain
    assert toxicity.clause_score("this is not an idiot", stems) < plain
    assert toxicity.clause_score("the man said an idiot came", stems) < plain
    assert toxicity.clause_score("we kill weeds", stems) < 0.5 < toxicity.clause_score("you we will kill", stems)


def test_threats_find_their_target_on_either_side():
    assert toxicity.clause_score("i will kill you", {}) == toxicity.clause_score("you i will kill", {}) == 1.0
    assert toxicity.clause_score("i will be killing you", {}) == toxicity.clause_score("ich töte dich", {}) == 1.0
    assert toxicity.clause_score("i will not kill you", {}) < 0.5
    far = "you " + "and so on " * 100 + "idiot"
    assert toxicity._features([far], {"idiot": 5.0})[0, 0] == math.log1p(7.5)
    assert toxicity._features(["you, " + far[4:]], {"idiot": 5.0})[0, 0] == math.log1p(5.0)


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    df = docs(["a", None])
    assert [r["score"] < 0.3 for r in toxicity.score(df, toxicity.fit(df, labels, F.lit(True))).collect()] == [True] * 2
