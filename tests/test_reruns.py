"""Repeated and interrupted writes lose nothing and publish nothing twice.

All requests and candles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from marketbars.plans import history
from marketbars.session import folder_tag
from marketbars.sources.history import read_history_files
from marketbars.sources.outbox import publish_once, published_messages
from marketbars.sources.requests import list_elements
from marketbars.streaming.jobs import ingest_stream
from tables import history_rows, write_tables

UPDATE = ("symbol string, interval string, ts timestamp, open double, high double, low double, close double, "
          "volume double, fetched_at timestamp, response_id long, idx int")


def candle(spark, hour):
    ts = dt.datetime(2025, 6, 1, hour)
    return spark.createDataFrame([("A/USDT", "1h", ts, 1.0, 2.0, 1.0, 1.5, 9.0, ts, hour, 0)], UPDATE)


def test_wide_history_files_are_read_whole(spark, scratch):
    names = [f"extra{i}" for i in range(20)] + ["timestamp", "symbol", "open", "high", "low", "close", "volume"]
    with open(f"{scratch}/AUSDT_ohlcv.csv", "w") as f:
        f.write(",".join(names) + "\n" + ",".join(["x"] * 20 + ["2025-06-01T00:00:00", "A/USDT", "1", "2", "1", "1", "5"]))
    assert [r.volume for r in read_history_files(spark, scratch).collect()] == ["5"]


def test_a_rerun_publishes_nothing_again_into_a_folder_given_as_uri(spark, scratch):
    rows = spark.createDataFrame([("r1", 0, b"A", b"{}")], "request_id string, idx int, key binary, value binary")
    assert [publish_once(spark, rows.select("request_id"), rows, f"file:{scratch}/outbox") for _ in range(2)] == [1, 0]
    assert published_messages(spark, f"file:{scratch}/outbox").count() == 1
    assert folder_tag("s3://bucket/a") != folder_tag("s3://bucket/b")


def test_rejects_are_stored_once_when_the_first_run_fails_to_publish(spark, scratch):
    rows = spark.createDataFrame([("r1", 0, b"A", b"{}")], "request_id string, idx int, key binary, value binary")
    rejects = spark.createDataFrame([("r1", 1, "A", "made up")], "request_id string, index long, symbol string, error string")
    failing = rows.withColumn("value", F.raise_error(F.lit("made up for the test")).cast("binary"))
    with pytest.raises(Exception, match="made up for the test"):
        publish_once(spark, rows.select("request_id"), failing, f"{scratch}/outbox", rejects)
    assert publish_once(spark, rows.select("request_id"), rows, f"{scratch}/outbox", rejects) == 1
    assert spark.read.parquet(f"{scratch}/outbox/quarantine").count() == 1


def test_a_retry_in_a_later_batch_is_ingested_once(spark, scratch):
    body = json.dumps({"timestamp": "2025-06-01T00:00:00", "symbol": "A/USDT", "open": 1, "high": 2, "low": 1,
                       "close": 1, "volume": 5})
    schema = "request_id string, route string, received_at timestamp, body string"
    for minute in (1, 2):
        spark.createDataFrame([("r1", "/ohlcv/add", dt.datetime(2025, 6, 1, 0, minute), f"\n\t{body}")], schema).coalesce(
            1).write.mode("append").parquet(f"{scratch}/in")
        requests = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        ingest_stream(requests, f"{scratch}/out", f"{scratch}/state")
    assert spark.read.parquet(f"{scratch}/out/candles").count() == 1


def test_half_a_surrogate_pair_does_not_fail_the_job(spark):
    body = '{"data": [{"symbol": "\\ud800A", "open": 1.50}]}'
    requests = spark.createDataFrame([("r1", "/ohlcv/batch", body)], "request_id string, route string, body string")
    row = list_elements(requests, as_written=True).first()
    assert row.symbol.endswith("A") and row.open == "1.50"


def test_exported_history_keeps_empty_symbols(spark, scratch):
    rows = [row for name, symbol in (("A_ohlcv.csv", ""), ("B_ohlcv.csv", "B/USDT"))
            for row in history_rows(name, [1.0, 2.0], symbol=symbol)]
    folder = write_tables(spark, scratch, price_history=rows)
    got = history.export_history_by_symbol(spark, folder, os.path.join(scratch, "csv"))
    want = history.read_history_csv(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
