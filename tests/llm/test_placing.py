"""Sharding and mixing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from quoteflow.llm import mixing, queries, sharding
from tests.llm.conftest import ODD_TEXTS


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(docs):
    rows = sharding.shard(docs(ODD_TEXTS * 200), sharding.layout(16), sharding.layout(17)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        text = (ODD_TEXTS[r["doc_id"] % len(ODD_TEXTS)] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r["grown_shard"] == 16 for r in rows) < len(rows) / 8


@pytest.mark.parametrize("shards", [1, 7, 16, 23])
def test_every_further_shard_takes_rows_only_into_itself(spark, shards):
    from pyspark.sql import functions as F

    tree = sharding.layout(shards)
    trees = [tree, sharding.grown(tree), sharding.grown(sharding.grown(tree))]
    rows = spark.range(4000).select(*[sharding.place(t, F.col("id")) for t in trees]).collect()
    assert all(b in (a, shards) and c in (b, shards + 1) for a, b, c in rows)
    n = Counter(r[2] for r in rows)
    assert set(n) == set(range(shards + 2)) and max(n.values()) < 2 * min(n.values())


def test_weights_draw_their_share_and_changes_stay_in_their_subtree(spark):
    from pyspark.sql import functions as F

    def tree(weight):
        leaves = [sharding.Node(f"s{i}", w, (), i) for i, w in enumerate([1.0, 3.0, weight, 2.0])]
        racks = [sharding.node("r0", leaves[:2]), sharding.node("r1", leaves[2:])]
        return sharding.Node("all", 1.0, (sharding.Node("a", 1.0, (racks[0],)), sharding.Node("b", 1.0, (racks[1],))))

    rows = spark.range(8000).select(sharding.place(tree(2.0), F.col("id")).alias("a"),
                                    sharding.place(tree(6.0), F.col("id")).alias("b")).collect()
    n = Counter(r["a"] for r in rows)
    assert 2.5 < n[1] / n[0] < 3.6 and 0.85 < n[2] / n[3] < 1.15
    assert all(r["a"] == r["b"] or (r["a"], r["b"]) == (3, 2) for r in rows)


def test_each_source_stays_within_a_block_of_its_share():
    weights = {"a": 50, "b": 33, "c": 10, "d": 6, "e": 1}
    slots = mixing.period(weights)
    assert sorted(x for s in slots.values() for x in s) == list(range(100))
    for name, weight in weights.items():
        for now in range(101):
            assert abs(sum(x < now for x in slots[name]) - now * weight / 100) < 1


def test_sources_without_a_listed_weight_are_mixed_too(spark, tmp_path):
    from pyspark.sql import functions as F

    spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 9999).alias("text"), F.when(
        F.col("id") < 600, "news").when(F.col("id") < 750, "books").otherwise("code").alias("source")) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.mix_sources(spark, str(tmp_path)).orderBy("slot", "start").collect()
    early = Counter(r["source"] for r in rows[:300])
    assert len(rows) == 900 and all(85 < early[s] < 115 for s in ("news", "books", "code"))


def test_mixture_holds_every_document_once_in_order(docs):
    df = docs(["x" * 999] * 400 + ODD_TEXTS + [(None, "null id"), (3, "again")])
    mixed = mixing.mixed(df, {"src0": 1, "src1": 2})
    assert mixed.columns == df.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, df.collect()))
    rows = mixing.schedule(df, {"src0": 1, "src1": 2}, block=1000).orderBy("slot", "start").collect()
    early = Counter(r["stream"] for r in rows[:120])
    assert abs(early["src1"] - 2 * early["src0"]) <= 3
    assert mixing.schedule(docs([]), {"src0": 1}).count() == 0
