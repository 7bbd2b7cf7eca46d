"""A clean second topic: each valid candle of the candle topic exactly once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.schemas import CANDLE_COLUMNS, NUMBER_FIELDS
from marketbars.session import path_exists
from marketbars.sources import topic
from marketbars.sources.outbox import encode_candles, producer_options
from marketbars.streaming.jobs import OUTBOX
from marketbars.streaming.sinks import run_available, write_batch

CLEAN_TOPIC = "ohlcv_clean"
RELAYED_SCHEMA = ("ts timestamp, symbol string, open double, high double, low double, close double, "
                  "volume double, key binary, value binary, topic string")


def landed_since_start(spark: SparkSession, records: DataFrame, source: str, start: str,
                       output: str) -> DataFrame:
    """The records of a file stream that count from the start offset.

    `earliest` keeps all of them. `latest` keeps what lands after the first
    start, which is remembered in `output`, so a restart goes on from there.
    With a broker, set `startingOffsets` instead; it too counts once.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be earliest or latest, not {start!r}")
    if start == "earliest":
        return records
    written = F.col("_metadata.file_modification_time")
    remembered = os.path.join(output, "start")
    if not path_exists(spark, f"{remembered}/_SUCCESS"):
        (spark.read.schema(records.schema).parquet(source).agg(F.max(written).alias("newest"))
         .write.mode("overwrite").parquet(remembered))
    newest = spark.read.parquet(remembered).first()["newest"]
    return records.where(written > F.lit(newest)) if newest else records


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates()


def relay_stream(records: DataFrame, output: str, checkpoint: str, kafka: dict | None = None,
                 topic_name: str = CLEAN_TOPIC, once: bool = True):
    """Send each distinct valid candle once to a second topic.

    Two candles are the same when time, exact symbol and all five numbers
    are equal. The stream's state remembers every candle sent, for good, so
    a repeat is dropped however late it comes; use the RocksDB state store
    for long-lived topics. Repeats within an Arrow batch are dropped before
    the shuffle, so a candle re-sent without end does not fill one task.
    Messages land in the outbox, one partition per micro-batch, and go to the
    broker when `kafka` names one.
    """
    # Adding 0 turns -0.0 into 0.0, which are equal numbers with different bytes.
    candles = topic.valid_candles(records).select(
        "ts", "symbol", *[(F.col(f) + F.lit(0.0)).alias(f) for f in NUMBER_FIELDS])
    fresh = candles.mapInPandas(_without_repeats, candles.schema).dropDuplicates(CANDLE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = encode_candles(batch).withColumn("topic", F.lit(topic_name))
        folder = os.path.join(output, OUTBOX)
        write_batch(messages, folder, batch_id)
        if kafka:
            (batch.sparkSession.read.schema(RELAYED_SCHEMA).parquet(f"{folder}/batch_id={batch_id}")
             .select("key", "value", "topic").write.format("kafka")
             .options(**producer_options(kafka)).save())

    return run_available(fresh, handle, checkpoint, once=once)
