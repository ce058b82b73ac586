"""Raw loading and table storage: header checks, missing files, create/append rules,
versioned replacement and configured multi-feed loads."""

from __future__ import annotations

import csv
import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quoteflow import runtime
from quoteflow.plans import incremental, models, refresh
from quoteflow.schema import CSV_HEADERS
from quoteflow.sources.warehouse import  Warehouse
from tests.conftest import spark_rows
from tests.golden import BEN, LOAD_1, LOAD_2, raw_frame, sample_rows

T0 = datetime(2024, 5, 1, 6, 0, tzinfo=timezone.utc)


def _write_csv(path: str, headers, rows) -> None:
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write(",".join(headers) + "\r\n")
        for r in rows:
            f.write(",".join(r) + "\r\n")


def _row(n: int):
    # a made-up quote row in file order
    return [f"QT{n:05d}", "C1", "Null", "Null", "New", "Null", "100", "0", "10", "AB1",
            "07000000000", "Tallow", "1000", "12", "Null", "Null", "Null", "Null", "Null",
            "Null", "Null", f"{n}/1/2024 10:00"]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="quoteflow-sources-")


def test_versioned_table_ignores_uncommitted_versions(spark, folder):
    wh = Warehouse(spark, folder)
    df = spark.range(3).withColumn("x", F.lit("a"))
    wh.publish("m.t", df)
    wh.publish("m.t", df.withColumn("x", F.lit("b")))
    os.makedirs(os.path.join(folder, "m", "t", "version=000009"))
    assert wh.versions("m.t") == [1, 2]
    assert {r["x"] for r in wh.read("m.t").collect()} == {"b"}
    assert {r["x"] for r in wh.read("m.t", 1).collect()} == {"a"}


def test_tables_are_stored_with_zstd(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    wh.write_raw_batch("raw.numbers", spark.range(10), "first")
    stored = [wh.publish("numbers", spark.range(10)), wh.read_raw("raw.numbers")]
    assert all(file.endswith(".zstd.parquet") for df in stored for file in df.inputFiles())


def test_an_update_writes_only_the_periods_it_changes(spark, folder):
    wh = Warehouse(spark, folder)
    days = [raw_frame(spark, sample_rows()[:6], LOAD_1), raw_frame(spark, sample_rows()[8:], LOAD_2 + timedelta(days=40))]
    wh.publish_by_period(refresh.STAGING, models.stg_loans(days[0].unionByName(days[1])))
    later = raw_frame(spark, [sample_rows()[9] | {"quote_time": "1/10/2020 9:00"}], T0)
    after = refresh.update_staging(wh, later, 1)
    folders = wh.periods(refresh.STAGING, 2)
    assert {period: path.split("/")[0] for period, path in folders.items()} == {
        "2020-10": "version=000001", "2020-11": "version=000002", "2024-05-01": "version=000002"}
    expected = incremental.stg_loans_incremental(wh.read(refresh.STAGING, 1), later)
    assert spark_rows(after) == spark_rows(expected)
    empty = refresh.update_staging(wh, later.where("false"), 2)
    assert spark_rows(empty) == spark_rows(after)
    assert wh.periods(refresh.STAGING, 3) == folders


def test_feeds_with_one_load_time_all_reach_the_models(spark, folder):
    """Two feeds of one warehouse; the run is repeated, and then tried with one feed alone."""
    os.makedirs(os.path.join(folder, "in"), exist_ok=True)
    _write_csv(os.path.join(folder, "in", "a.csv"), CSV_HEADERS, [_row(i) for i in range(1, 5)])
    _write_csv(os.path.join(folder, "in", "b.csv"), CSV_HEADERS, [_row(i) for i in range(11, 17)])
    configured = [Row(feed_name=name, database_path="/wh", schema_name="raw", file_path=f"/in/{name}.csv",
                      table_name=name, enabled=enabled) for name, enabled in (("a", None), ("b", True), ("c", False))]
    checks = spark.createDataFrame([(1, "stg_loans", "unique", "quote_ref")],
                                   "check_id long, model_name string, check_type string, column_name string")
    for _ in range(2):
        [wh] = refresh.run_feeds(spark, configured, checks, T0, root=folder)
        assert wh.read(refresh.STAGING).count() == wh.read(refresh.FACT).count() == 10
        assert refresh.finished_tables(wh) == dict.fromkeys(
            [*refresh.MODEL_TABLES.values(), refresh.QUARANTINE, refresh.CHECK_REPORT], 1)
    with pytest.raises(ValueError, match="run all feeds together"):
        refresh.run_feeds(spark, configured[:1], checks, T0, root=folder)


def test_purged_customers_are_gone_from_every_table(spark, folder):
    wh = Warehouse(spark, f"{folder}/old")
    refresh.seed_warehouse(wh, raw_frame(spark, sample_rows(), LOAD_1).unionByName(
        raw_frame(spark, [r for r in sample_rows() if r["customer_ref"] == BEN][:1], T0)))
    for i in range(2):
        wh = refresh.purge_customers(wh, LOAD_2, f"{folder}/new{i}")
        rows = wh.read_raw(refresh.RAW).collect()
        assert {r["customer_ref"] for r in rows} == {None, BEN} and len(rows) == 8
        for table in refresh.MODEL_TABLES.values():
            assert len(wh.versions(table)) == 1
            if "customer_ref" in wh.read(table).columns:
                assert {r[0] for r in wh.read(table).select("customer_ref").collect()} == {BEN}


def test_only_own_workspaces_are_removed(spark, folder):
    with pytest.raises(ValueError):
        runtime.remove_workspace(spark, folder)
    assert os.path.isdir(folder)
