"""Tables kept by streams: late candles, repeats and restarts give what one batch gives."""

from __future__ import annotations

import json
import os
import time

import pytest
from marketbars.plans import model, streams
from marketbars.sources import tables
from marketbars.sources.outbox import producer_options
from marketbars.streaming import bar_features, jobs, relay, sinks


def land(df, source, name):
    """Land rows as one more file of a stream source."""
    df.coalesce(1).write.parquet(f"{source}-{name}")
    part = next(f for f in os.listdir(f"{source}-{name}") if f.endswith(".parquet"))
    os.makedirs(source, exist_ok=True)
    os.link(f"{source}-{name}/{part}", f"{source}/{name}.parquet")


def files(spark, source, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_a_late_bar_reaches_over_empty_months(spark):
    counts = spark.createDataFrame(
        [("a", "2025-01", 9), ("a", "2025-03", 10), ("a", "2025-06", 5), ("a", "2025-07", 14), ("a", "2025-09", 1),
         ("b", "2024-01", 1)], "symbol string, month string, bars long")
    touched = spark.createDataFrame([("a", "2025-06")], "symbol string, month string")
    assert sorted(bar_features.months_within_reach(counts, touched)) == [
        "2025-01", "2025-03", "2025-06", "2025-07", "2025-09"]
    assert sorted(bar_features.months_within_reach(counts, touched, 10)) == ["2025-03", "2025-06", "2025-07"]


def message(offset, symbol="A/USDT", close="1.5", ts="2025-06-01T00:00:00", **extra):
    body = {"timestamp": ts, "symbol": symbol, "open": 1, "high": 2, "low": -1, "close": close, "volume": 5, **extra}
    return (None, bytearray(json.dumps(body), "utf-8"), "ohlcv", 0, offset, None)


MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_a_relayed_candle_is_sent_once_however_late_it_repeats(spark, scratch):
    source, out, ck = (f"{scratch}/{n}" for n in ("source", "out", "ck"))
    first = [message(0), message(1, close=1.50, note="x"), message(2, ts="2025-06-01 00:00Z"), message(3, close="3")]
    later = [message(0), message(4), message(5, symbol="a/USDT"), message(6, close=1.25), message(7, close=0.0),
             message(8, close=-0.0)]
    for i, rows in enumerate((first, later, later)):
        land(spark.createDataFrame(rows, MESSAGES), source, f"m{i}")
        relay.relay_stream(files(spark, source, spark.createDataFrame([], MESSAGES).schema), out, ck)
    sent = sinks.read_batches(spark, f"{out}/{jobs.OUTBOX}", relay.RELAYED_SCHEMA).collect()
    assert sorted((r["symbol"], r["close"]) for r in sent) == [
        ("A/USDT", 0.0), ("A/USDT", 1.25), ("A/USDT", 1.5), ("a/USDT", 1.5)]
    assert all(json.loads(r["value"])["close"] == r["close"] and r["key"] == r["symbol"].encode() for r in sent)


def test_a_relay_from_the_latest_offset_skips_what_was_there(spark, scratch):
    table = f"{scratch}/{tables.CANDLE_MESSAGES}.parquet"
    run = f"{scratch}/run"
    land(spark.createDataFrame([message(0)], MESSAGES), table, "old")
    assert streams.relay_clean_candles(spark, scratch, "latest", run=run).isEmpty()
    time.sleep(0.05)
    land(spark.createDataFrame([message(0), message(1, close=1.25)], MESSAGES), table, "new")
    # The old candle comes again after the start, so it counts now.
    for _ in range(2):
        assert streams.relay_clean_candles(spark, scratch, "latest", run=run).count() == 2
    with pytest.raises(ValueError):
        streams.relay_clean_candles(spark, scratch, "middle", run=run)


def test_messages_are_confirmed_and_retried_unless_set_otherwise():
    options = producer_options({"kafka.bootstrap.servers": "broker:9092", "kafka.retries": "5"})
    assert options == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1", "kafka.retries": "5"}
    assert producer_options({})["kafka.retries"] == "3"
