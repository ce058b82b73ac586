from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import hard_negatives, queries

SCHEMA = "id long, label int, vector array<double>, score string"


def plain(rows: list[tuple], is_anchor) -> list[tuple]:
    """Every anchor against every row, in full."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows)
        for p, positive in [(-s, i) for s, i, other in scored if other == label and i != anchor][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["small", "odd"])
def test_same_as_scoring_every_pair(spark, request, name):
    folder = request.getfixturevalue(name)
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    kept: dict = {}
    rows = [(r["vec_id"], r["label"] if r["label"] is None or r["vec_id"] % 7 else (r["label"] + 1) % 10,
             r["embedding"]) for r in table]
    for r in rows:
        kept.setdefault(r[0], []).append(r)
    if all(len(same) == 1 for same in kept.values()):
        expected = plain(rows, lambda i: i % 100 == 0)
        assert expected
        assert found(queries.mine_hard_negatives(spark, folder)) == expected
    else:
        assert queries.mine_hard_negatives(spark, folder).count()


def test_ties_small_blocks_and_odd_rows(spark, monkeypatch):
    """Made up for the test: few different vectors, so most scores tie, in blocks smaller than a label."""
    rows = [(i, i % 3, [((i * 7) % 5 - 1) / 4, (i % 4) / 8, -0.3, 0.001 * (i % 2)] * 5) for i in range(300)]
    rows += [(301, None, [1.0]), (302, 1, None), (303, 1, [math.nan]), (304, 2, [math.inf, 1.0]), (305, 0, [None, 1.0]),
             (None, 1, [1.0]), (310, 1, []), (311, 1, [0.5, 0.25])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    for name, size in (("BLOCK", 16), ("ANCHORS", 4)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert found(hard_negatives.mine(table, F.col("id") % 10 == 0)) == plain(rows, lambda i: i % 10 == 0)


def test_bounds_rule_out_pairs_but_never_a_result(spark):
    """Vectors that hardly vary within a segment: their summaries decide most pairs."""
    rows = [(i, i % 4, [((i * 13 + s * (i % 9)) % 17 - 5) / 8 for s in range(4) for _ in range(16)]) for i in range(500)]
    assert found(hard_negatives.mine(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("id") % 50 == 0)) \
        == plain(rows, lambda i: i % 50 == 0)


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") % 2 == 0).count() == 0
