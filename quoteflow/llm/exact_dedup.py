"""Exact duplicates by sorting the corpus on its content.

Sampled splitters deal the normalised texts over range partitions, each
partition is sorted (spilling to disk where it must), equal texts end up as
neighbours, and every neighbour is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Characters of the text that decide its range; the splitters sampled on Spark's driver stay short.
PREFIX = 32


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space made one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in, the same rows with the head and size of their run of equal texts out.

    The rows of the open run are held back without their text until it
    ends.  The partition's first and last runs may go on in its neighbours:
    they are marked as ``border``.
    """
    held: list[pa.RecordBatch] = []
    last = None
    first = True

    def closed(rows: pa.RecordBatch, starts: np.ndarray, border: np.ndarray) -> pa.RecordBatch:
        size = np.diff(np.append(starts, rows.num_rows))
        at = np.repeat(starts, size)
        head = np.zeros(rows.num_rows, bool)
        head[starts] = True
        return pa.RecordBatch.from_arrays(
            [*rows.columns, rows.column("id").take(pa.array(at)), pa.array(np.repeat(size, size)),
             pa.array(head), pa.array(np.repeat(border, size))],
            names=[*rows.schema.names, "keep", "n", "head", "border"])

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        body = batch.column("body")
        rows = batch.drop_columns(["body"])
        new = np.ones(batch.num_rows, bool)
        new[0] = last is None or body[0].as_py() != last
        new[1:] = pc.not_equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
        last = body[-1].as_py()
        starts = np.flatnonzero(new)
        if not len(starts):
            held.append(rows)
            continue
        if starts[0]:
            held.append(rows.slice(0, starts[0]))
        if held:
            yield closed(joined(held), np.array([0]), np.array([first]))
            first = False
        if len(starts) > 1:
            border = np.zeros(len(starts) - 1, bool)
            border[0], first = first, False
            yield closed(rows.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0], border)
        held = [rows.slice(starts[-1])]
    if held:
        yield closed(joined(held), np.array([0]), np.array([True]))


def exact_duplicates(docs: DataFrame, carry: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their texts are after each run of ASCII white
    space became one space; a null text is empty, and empty texts are equal.
    Of equal documents the row with the smallest ``doc_id`` stays; a null id
    comes last, and of rows that repeat an id one stays.  ``carry`` adds the
    whole input row as the struct ``row``.

    A group of copies of any size is dealt over partitions by id.  Only the
    runs at partition borders are joined up afterwards, through a table of at
    most two rows a partition.
    """
    body = normalised(F.col("text"))
    keyed = docs.select(F.col("doc_id").alias("id"), body.alias("body"), F.sha2(body, 256).alias("sha"),
                        *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []))
    order = [F.substring("body", 1, PREFIX), F.col("sha")]
    ranged = keyed.repartitionByRange(*order, F.asc_nulls_last("id")) \
        .sortWithinPartitions(*order, "body", F.asc_nulls_last("id")) \
        .withColumn("part", F.spark_partition_id())
    kept = [f for f in ranged.schema.fields if f.name != "body"]
    schema = "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in kept) \
        + ",keep:" + docs.schema["doc_id"].dataType.simpleString() + ",n:bigint,head:boolean,border:boolean>"
    runs = tables.saved(ranged.mapInArrow(_runs, _schema(schema)), "content-runs")
    across = runs.where("border AND head").groupBy(F.col("sha").alias("border_sha")).agg(
        F.sum("n").alias("all_n"), F.min_by("keep", "part").alias("all_keep"), F.min("part").alias("all_part"))
    return runs.join(F.broadcast(across), runs["border"] & (runs["sha"] == across["border_sha"]), "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("border"), F.col("all_keep")).otherwise(F.col("keep")).alias("keep_id"),
        F.when(F.col("border"), F.col("all_n")).otherwise(F.col("n")).alias("group_size"),
        (F.col("head") & (~F.col("border") | (F.col("part") == F.col("all_part")))).alias("kept"),
        F.col("sha").alias("text_sha256"), *(["row"] if carry else []))


def _schema(text: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(text)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return exact_duplicates(docs, carry=True).where("kept").select("row.*")
