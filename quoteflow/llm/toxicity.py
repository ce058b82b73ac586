"""Toxicity by a weighted grammar of clauses.

Insults are word stems learned from labelled documents.  A clause with an
insult or a threat runs through a chain of small finite-state transducers
(negation, reported speech, target), each of which re-weighs what the
clause says; the document's score comes from its clauses.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Labelled documents that the grammar is fitted on, at most; chosen by a hash of their ids.
SAMPLE = 20_000
#: A stem has 4 to 10 letters and stands in so many toxic documents of the sample.
STEM, SUPPORT = range(4, 11), 5
#: Stems in the lexicon, at most: those with the strongest evidence.
LEXICON = 5_000
#: From this score on a document counts as toxic.
TOXIC = 0.3

#: The grammar's closed word classes in English, German, French and Spanish.
CLASSES = {
    "N": "not never no isn't aren't nicht kein keine keinen nie pas jamais aucun nunca ningún ninguna",
    "R": "said says wrote called quoted claimed reported sagte schrieb nannte zitierte dit écrit appelé "
         "cité dijo escribió llamó citó",
    "T": "you your you're he him she her they them du dich dir ihr euch ihn sie tu toi vous ils elle "
         "usted ustedes ellos ella",
}
#: Stems of verbs that threaten, with the endings they take.
THREATS = {
    "kill hurt destroy shoot murder": ("", "s", "ed", "ing"),
    "stab": ("", "s", "bed", "bing"),
    "töt umbring erschieß verletz": ("e", "en", "est", "et", "t"),
    "tu frapp": ("er", "e", "es", "ez", "ent", "erai", "era", "é"),
    "détrui": ("re", "s", "t", "rai", "ra"),
    "mat golpe": ("ar", "o", "as", "an", "aré", "ará", "ando"),
    "destru": ("ir", "yo", "ye", "iré", "irá", "yendo"),
}
CLASS_OF = {word: kind for kind, words in CLASSES.items() for word in words.split()}
CLASS_OF |= {stem + ending: "H" for stems, endings in THREATS.items() for stem in stems.split() for ending in endings}
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
CLAUSE_ENDS = ".!?;:,\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")


class Transducer(NamedTuple):
    """``moves`` maps (state, symbol) to (next state, weight); other symbols pass unchanged."""

    moves: dict[tuple[int, str], tuple[int, float]]

    def weigh(self, symbols: list[str], weights: list[float]) -> list[float]:
        state, out = 0, []
        for symbol, weight in zip(symbols, weights):
            state, factor = self.moves.get((state, symbol), (state, 1.0))
            out.append(weight * factor)
        return out


#: A negation reaches the next two words.
NEGATION = Transducer({(0, "N"): (1, 1.0), (1, "w"): (2, 1.0), (2, "w"): (0, 1.0), (2, "N"): (1, 1.0),
                       (1, "I"): (0, 0.3), (2, "I"): (0, 0.3), (1, "H"): (0, 0.1), (2, "H"): (0, 0.1)})
#: What follows a verb of speech is somebody else's, to the clause's end.
SPEECH = Transducer({(0, "R"): (1, 1.0), (1, "I"): (1, 0.5), (1, "H"): (1, 0.5)})
#: An insult weighs more when someone is addressed; a threat without a target is next to nothing.
#: The target may stand on either side, so this one also reads the clause from its end.
TARGET = Transducer({(0, "T"): (1, 1.0), (1, "I"): (1, 1.5), (1, "H"): (1, 1.0), (0, "H"): (0, 0.1)})
GRAMMAR = (NEGATION, SPEECH)


class Model(NamedTuple):
    """Insult stems with their weights, and the logistic curve over a document's clause scores."""

    stems: dict[str, float]
    curve: tuple[float, float, float]


def clause_score(clause: str, stems: dict[str, float]) -> float:
    """The weight of the insults and threats that a clause, in lower case, makes."""
    symbols, weights = [], []
    for word in WORD.findall(clause):
        insult = max((stems[word[:n]] for n in STEM if n <= len(word) and word[:n] in stems), default=0.0)
        symbols.append("I" if insult else CLASS_OF.get(word, "w"))
        weights.append(insult or float(symbols[-1] == "H"))
    for transducer in GRAMMAR:
        weights = transducer.weigh(symbols, weights)
    return sum(map(max, TARGET.weigh(symbols, weights), TARGET.weigh(symbols[::-1], weights[::-1])[::-1]))


def _features(texts: list[str | None], stems: dict[str, float]) -> np.ndarray:
    """Per text, the logarithms of its strongest clause and of all clauses together."""
    finder = ahocorasick.Automaton()
    for stem in {*stems, *(word for word, kind in CLASS_OF.items() if kind == "H")}:
        finder.add_word(stem, len(stem))
    finder.make_automaton()
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        text, scores, done = (text or "").lower(), [], 0
        for last, n in finder.iter(text):
            start = last - n + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            first = max(done, *(text.rfind(mark, done, start) + 1 for mark in CLAUSE_ENDS))
            after = CLAUSE_END.search(text, start)
            done = after.start() if after else len(text)
            scores.append(clause_score(text[first:done], stems))
        if scores:
            out[i] = math.log1p(max(scores)), math.log1p(sum(scores))
    return out


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({w[:n] for w in words for n in STEM if n <= len(w)})
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), *(pa.array([counts[k][s] for s in stems], pa.int64()) for k in (0, 1))],
        names=["stem", "clean", "toxic"])


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Stems that toxic documents hold far more often than chance would have it.

    The evidence must outweigh the number of stems that were tried.  Of a
    stem and a longer one that covers the same documents the longer stays.
    """
    n_toxic, n = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n:
        return {}
    base = n_toxic / n
    counts = tables.saved(sample.mapInArrow(_stem_counts, "stem string, clean long, toxic long")
                          .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                          .where(F.col("toxic") >= SUPPORT), "toxic-stems")
    tried = counts.count()
    total = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (total * base)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (total * (1 - base)))).otherwise(0.0)
    best = counts.where((F.col("toxic") > total / 2) & (evidence > math.log(tried + 1) + 5)) \
        .orderBy(evidence.desc(), "stem").limit(LEXICON).collect()
    toxic = {r["stem"]: r["toxic"] for r in best}
    covered = {s[:k] for s, c in toxic.items() for k in range(STEM[0], len(s)) if c >= 0.95 * toxic.get(s[:k], c + 1e9)}
    return {r["stem"]: math.log((r["toxic"] + 0.5) / (r["clean"] + 0.5) * (1 - base) / base)
            for r in best if r["stem"] not in covered}


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton's method, the intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3, 1.0, 1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Model:
    """Learn from at most ``SAMPLE`` labelled documents for whose ``doc_id`` the condition holds.

    Rows without a label are left out.  With no labelled rows, or only one
    kind, there is no lexicon and every document scores the same.
    """
    chosen = labels.where(learn_from & F.col("toxic").isin(0, 1)) \
        .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(SAMPLE)
    sample = tables.saved(docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic"), "labelled-sample")
    stems = _lexicon(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, "text"):
            x = _features(batch.column("text").to_pylist(), stems)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")],
                                             names=["strongest", "all", "toxic"])

    rows = sample.mapInArrow(features, "strongest double, all double, toxic int").collect()
    if not rows:
        return Model({}, (-5.0, 0.0, 0.0))
    x = np.array(rows, dtype=float)
    return Model(stems, _curve(x[:, :2], x[:, 2]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` as the struct ``row``, and the ``score`` from 0 to 1.

    A null or empty text has no clauses and gets the lowest score.
    """
    stems, (level, strongest, together) = model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, "text"):
            x = _features(batch.column("text").to_pylist(), stems)
            p = 1 / (1 + np.exp(-(level + x @ np.array([strongest, together]))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(p)], names=["row", "score"])

    rows = docs.select(docs["text"], F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double")
