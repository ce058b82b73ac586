"""The corpus jobs with their production settings: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import runtime
from quoteflow.llm import (exact_dedup, hard_negatives, line_quality, list_changes, maxent_lm, mixing, packing,
                           parity_join, secret_scan, sharding, token_alignment, toxicity, url_filter, warc)
from quoteflow.llm.tables import read

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SHARDS = 16
#: For four blocks of the largest source, five come from each other one, and one from documents without a source.
SOURCE_WEIGHTS, OTHER_WEIGHT = {"src0": 4}, 5


def held_out(parts: int) -> Column:
    """One in ``parts`` documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def compare_url_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed host, the pages that the second version of the URL lists newly blocks or allows."""
    return list_changes.list_changes(read(spark, folder, "pages"), read(spark, folder, "url_lists"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of the packed sequences, with a checksum in place of their token ids."""
    return packing.pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    tree = sharding.layout(SHARDS)
    return sharding.shard(read(spark, folder, "documents"), tree, sharding.grown(tree))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the mixture, to be sorted by slot and start."""
    docs = read(spark, folder, "documents")
    return mixing.schedule(docs, mixing.all_weights(docs, SOURCE_WEIGHTS, OTHER_WEIGHT)) \
        .select("row.doc_id", "row.source", "size", "start", "slot")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    return maxent_lm.score(read(spark, folder, "documents"), held_out(7))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    model = toxicity.fit(docs, read(spark, folder, "labels"), ~held_out(4))
    return toxicity.score(docs.select("doc_id", "text"), model).select("row.doc_id", "score") \
        .select("doc_id", held_out(4).alias("held_out"), "score",
                (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts, without the cleaned texts."""
    return line_quality.judge(read(spark, folder, "documents")).drop("cleaned")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return parity_join.near_duplicates(read(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan(read(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token counts and link measures, with a digest in place of its groups."""
    return token_alignment.align(read(spark, folder, "documents")).select(
        "*", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")).drop("groups")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector.  Every seventh one is moved to the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, and read each page's record back."""
    archives = runtime.new_workspace(spark, "archives")
    warc.write(read(spark, folder, "pages"), archives)
    return warc.page_captures(spark, archives).select(
        "page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        "refers_to")
