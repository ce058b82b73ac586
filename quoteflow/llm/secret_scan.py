"""Secret scanning over an incremental ledger of blobs.

Every version of every document is addressed by the SHA-256 of its text.
The ledger holds one row per (blob, version of the rules) that was scanned;
a run scans only pairs that the ledger lacks, and findings reach all
documents that hold the blob by joining them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Raise this whenever a rule changes: blobs are then scanned anew.
RULES_VERSION = 2

LEDGER = "blob string, rules int, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)

#: What stands between the lines of a key, also when it is quoted in source code or JSON.
_GAP = r"""(?:[\s"'+,]|\\[nr])*+"""
#: A private key up to its END line or, without one, up to the end of its headers and base64 lines, the last of
#: which may be short.  The search for END stops at any five dashes, so no text is read again from a later BEGIN.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[\w ,-]{{1,80}})*+(?:{_GAP}[A-Za-z0-9+/=]{{20,}}+)*+"
    r"""(?:(?:["'+, \t\r]|\\r)*+(?:\n|\\n)[ \t"']*+[A-Za-z0-9+/=]++(?![^\s\\"']))?+)""")

#: Rules whose every match counts, in the order in which equal starts are listed.
RULES = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "private_key": re.compile(_PRIVATE_KEY),
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    "url_login": re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]++:[^\s:/@]{3,}+@"),
}
BASE = ("assign", "access", "hex")


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then by kind as listed above."""
    found = [(m.start(), 0, m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for rank, (kind, pattern) in enumerate(RULES.items(), 1):
        if kind != "url_login" or "://" in text:
            found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each blob at the first of its copies that the task meets."""
    seen: set[bytes] = set()
    for batch in tables.slices(batches, "text"):
        rows = []
        for blob, text in zip(batch.column("blob").to_pylist(), batch.column("text").to_pylist()):
            if (key := bytes.fromhex(blob)) in seen:
                continue
            seen.add(key)
            found = find_secrets(text)
            listed = [f"{kind}:{start}:{end}" for start, end, kind in found]
            base = ",".join(x for x, (_, _, kind) in zip(listed, found) if kind in BASE)
            kinds = [kind for _, _, kind in found]
            rows.append((blob, RULES_VERSION, *map(kinds.count, BASE),
                         hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["blob", "rules", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def address(text: Column) -> Column:
    """The blob id of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the blobs of ``docs`` that ``ledger`` lacks under the present rules."""
    blobs = docs.select(address(docs["text"]).alias("blob"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    return blobs.mapInArrow(_scan, LEDGER).dropDuplicates(["blob"])


def findings(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per document with its blob's findings under the present rules.

    Repeated rows each get their blob's findings; other columns are ignored.
    """
    paths = docs.select("doc_id", address(docs["text"]).alias("blob"))
    return paths.join(ledger.where(F.col("rules") == RULES_VERSION).drop("rules"), "blob") \
        .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "blob")


def scan(docs: DataFrame) -> DataFrame:
    """Findings of every document, from a new ledger kept in the shared folder."""
    return findings(docs, tables.saved(scan_unseen(docs), "secret-ledger"))
