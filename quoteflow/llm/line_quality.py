"""Quality rules that clean line by line before judging the document.

Each line is held against punctuation, navigation and boilerplate rules.
A line without punctuation is judged by what follows it: it may be a heading
or a wrapped part of a sentence.  Lines that fail are removed; a document that loses too much of its text
that way, or fails the rules on its words, is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteflow.llm import tables

#: A document needs so many words, and at most this share of them in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: A document is rejected if its lines lose more than this share of their characters.
MAX_LOST = 0.5

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Separators of navigation bars and of table rows.
BARS = re.compile(r"\s[|»›•·>]\s")
#: A sentence, a heading that announces one, or a quotation ends in such a mark, and then perhaps in closers.
MARKS, CLOSERS = frozenset(".!?…:;,。！？：；，、؟؛،۔।።။។"), "\"'”’»)]」』"
#: Up to so many words a line is short: a comma inside does not tell it from a link's title.
SHORT = 20
#: Signs of running text inside a short line, and inside a longer one; Thai and Lao write no full stops.
SENTENCE = re.compile(r"[.!?]\s|[。！？؟۔।።။។\u0e00-\u0eff]")
PAUSE = re.compile(r"[.!?,;]\s|[。！？，；、؟؛،۔।።။។\u0e00-\u0eff]")
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|copyright ©|terms of (?:use|service)|privacy policy|cookie policy|"
    r"accept (?:all )?cookies|enable javascript|skip to (?:main )?content)")
#: Prompts to the reader. Prose holds these words too, so they count at a sentence's start or in a line of few words.
PROMPT = r"(?:click here|read more|sign (?:in|up)|log ?in|subscribe to|share (?:this|on)|back to top|follow us)\b"
PROMPT_FIRST, PROMPT_ANYWHERE, FEW_WORDS = re.compile(rf"(?:^|[.!?:|»›•·>]\s*){PROMPT}"), re.compile(rf"\b{PROMPT}"), 6


def failing_rule(line: str) -> str | None:
    """The rule that a line with words fails whatever stands around it: navigation, boilerplate, symbols; or None."""
    line = line.strip(SPACE)
    words = line.count(" ") + 1
    if len(BARS.findall(line)) >= 3:
        return "navigation"
    low = line.lower()
    if words <= 25 and (BOILERPLATE.search(low) or (PROMPT_ANYWHERE if words <= FEW_WORDS else PROMPT_FIRST).search(low)):
        return "boilerplate"
    if sum(map(line.count, SYMBOLS)) > words / 2:
        return "symbols"
    return None


def _short(line: str) -> bool:
    return line.strip(SPACE).count(" ") < SHORT


def punctuated(line: str) -> bool:
    """Whether the line ends like a sentence or holds the marks of running text."""
    line = line.rstrip(SPACE)
    return line.rstrip(CLOSERS)[-1:] in MARKS or bool((SENTENCE if _short(line) else PAUSE).search(line))


def failing_rules(lines: list[str]) -> list[str | None]:
    """For each line with words of a document, in order, the rule that it fails, or None.

    A repeated line counts as boilerplate from its second time on.  A line
    without punctuation passes as part of a wrapped sentence or, if it is
    short and prose follows, as a heading.  Other short ones are navigation.
    """
    seen: set[str] = set()
    rules: list[str | None] = []
    for line in lines:
        rules.append("boilerplate" if line in seen else failing_rule(line))
        seen.add(line)
    width = max(map(len, lines), default=0)
    after, prose = None, False  # the next line if it passes, and whether it is prose
    for i in range(len(lines) - 1, -1, -1):
        line = lines[i]
        if rules[i] is None and not punctuated(line):
            word = after.split(None, 1)[0] if after else ""
            if word and (prose and word[0].islower() or len(line) + len(word) >= width):
                prose = True
            elif prose and _short(line):
                prose = False
            else:
                rules[i] = "navigation" if _short(line) else "punctuation"
        else:
            prose = True
        after = line if rules[i] is None else None
        prose = prose and after is not None
    return rules


def clean(text: str | None) -> tuple[str, int, int]:
    """The text without failing lines; the characters of lines with words before and after."""
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    left = [line for line, rule in zip(lines, failing_rules(lines)) if rule is None]
    return "\n".join(left), sum(map(len, lines)), sum(map(len, left))


def repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, its words inside three-word windows that occur twice or more in it."""
    doc = np.repeat(np.arange(len(counts)), counts)
    covered = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        same = doc[2:] == doc[:-2]
        key = tables.mixed(hashes[:-2] + tables.mixed(hashes[1:-1] + tables.mixed(
            hashes[2:] + tables.mixed(doc[2:].astype(np.uint64)))))
        at = np.flatnonzero(same)
        order = at[np.argsort(key[at])]
        equal = key[order][1:] == key[order][:-1]
        again = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
        for shift in range(3):
            covered[again + shift] = True
    return np.bincount(doc[covered], minlength=len(counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches, "text"):
        texts = batch.column("text").to_pylist()
        hashes, n_words = tables.hashed_words(texts, lower=False)
        repeated = repeated_words(hashes, n_words)
        rows = []
        for text, n, again in zip(texts, n_words.tolist(), repeated.tolist()):
            text = text or ""
            lines = [x for x in text.split("\n") if x.strip(SPACE)]
            cleaned, before, after = clean(text)
            failed = n < MIN_WORDS or again > MAX_REPEATED * n
            rows.append((n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), again, failed,
                         not failed and before - after <= MAX_LOST * before, before - after, cleaned))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, zip(*rows))],
            names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                   "base_failed", "kept", "lost_chars", "cleaned"])


def judge(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, verdict and cleaned text, from one pass without a shuffle.

    ``cleaned`` is the text without the lines that fail, for rejected documents too.
    A null or empty text has no words and is rejected.  Repeated rows are
    judged each on their own; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, "
        "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
        "lost_chars long, cleaned string")
