"""Streaming jobs run over landed tables, and batch views of their results.

Each job reads a landed table as a stream, processes what is available
with a checkpoint in a run folder under the shared checkpoint folder, and
returns the table it maintains. Passing the same `run` folder again
resumes from the checkpoint and adds nothing for input already handled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.plans import klines, model, topic
from marketbars.schemas import CANDLE_COLUMNS, INDICATORS
from marketbars.session import run_dir, use_utc
from marketbars.sources import tables
from marketbars.sources import topic as topic_src
from marketbars.streaming import bar_features, jobs, relay, sinks, upload_results

DECODED_SCHEMA = ("partition int, offset bigint, ts timestamp, symbol string, open double, "
                  "high double, low double, close double, volume double, broker_ts timestamp")
INGESTED_SCHEMA = ("request_id string, idx int, ts timestamp, symbol string, open double, "
                   "high double, low double, close double, volume double")
BAR_SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, "
              "close double, volume double, candles bigint")
STATS_SCHEMA = ("symbol string, window_start timestamp, num_messages bigint, avg_close double, "
                "avg_volume double, price_range double, total_volume double, last_close double")
FEATURES_SCHEMA = ("partition int, offset bigint, symbol string, ts timestamp, "
                   + ", ".join(f"{n} double" for n in INDICATORS))
LATEST_SCHEMA = ("symbol string, ts timestamp, current_price double, predicted_price double, "
                 "expected_change_pct double, trading_signal string")


def _folders(spark: SparkSession, job: str, run: str | None) -> tuple[str, str]:
    use_utc(spark)
    folder = run or run_dir(spark, job)
    return os.path.join(folder, "output"), os.path.join(folder, "checkpoint")


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.table_stream(spark, data_dir, tables.CANDLE_MESSAGES)


def decode_candle_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Decode the candle topic as a stream; undecodable records are quarantined."""
    out, ck = _folders(spark, "decode_candle_stream", run)
    jobs.decode_stream(_topic_stream(spark, data_dir), out, ck)
    return sinks.read_batches(spark, os.path.join(out, jobs.CANDLES), DECODED_SCHEMA).drop(
        "batch_id")


def hourly_bars_from_stream(spark: SparkSession, data_dir: str,
                            run: str | None = None) -> DataFrame:
    """Hourly bars per symbol maintained from the candle topic stream."""
    out, ck = _folders(spark, "hourly_bars_from_stream", run)
    jobs.hourly_bars_stream(_topic_stream(spark, data_dir), out, ck)
    return sinks.current_rows(spark, os.path.join(out, jobs.BARS), BAR_SCHEMA, jobs.BAR_KEY)


def stream_window_statistics(spark: SparkSession, data_dir: str, size: str = "1 hour",
                             watermark: str | None = None, run: str | None = None) -> DataFrame:
    """Statistics and last close per symbol over tumbling event-time windows."""
    out, ck = _folders(spark, "stream_window_statistics", run)
    jobs.window_statistics_stream(_topic_stream(spark, data_dir), out, ck, size, watermark)
    return sinks.current_rows(spark, os.path.join(out, jobs.STATS), STATS_SCHEMA, jobs.STATS_KEY)


def stream_latest_signals(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          run: str | None = None) -> DataFrame:
    """Each symbol's latest valid topic candle with the model's forecast and signal."""
    fitted = model.load_or_train(spark, data_dir, model_path)
    out, ck = _folders(spark, "stream_latest_signals", run)
    jobs.latest_signals_stream(_topic_stream(spark, data_dir), fitted, out, ck)
    return sinks.current_rows(spark, os.path.join(out, jobs.LATEST), LATEST_SCHEMA, jobs.LATEST_KEY)


def stream_ingest(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Posted candles validated as a stream: valid ones (also sent to the topic
    outbox), with rejects written to a quarantine table."""
    out, ck = _folders(spark, "stream_ingest", run)
    requests = sinks.table_stream(spark, data_dir, tables.API_REQUESTS)
    jobs.ingest_stream(requests, out, ck)
    return sinks.read_batches(spark, os.path.join(out, jobs.CANDLES), INGESTED_SCHEMA).drop(
        "batch_id")


def ingested_candles_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows `stream_ingest` produces, computed as one batch job."""
    use_utc(spark)
    requests = tables.read_table(spark, data_dir, tables.API_REQUESTS)
    return jobs.valid_ingest(jobs.typed_ingest(requests))


def stream_technical_features(spark: SparkSession, data_dir: str,
                              run: str | None = None) -> DataFrame:
    """The ten indicators per valid topic candle, carried across micro-batches."""
    out, ck = _folders(spark, "stream_technical_features", run)
    jobs.technical_features_stream(_topic_stream(spark, data_dir), out, ck)
    return sinks.read_batches(spark, os.path.join(out, jobs.FEATURES), FEATURES_SCHEMA).drop(
        "batch_id")


def stream_signals(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   run: str | None = None) -> DataFrame:
    """One result document per non-empty micro-batch of the candle topic."""
    fitted = model.load_or_train(spark, data_dir, model_path)
    out, ck = _folders(spark, "stream_signals", run)
    jobs.signals_stream(_topic_stream(spark, data_dir), fitted, out, ck)
    return jobs.read_results(spark, out)


def stream_result_history(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          run: str | None = None) -> DataFrame:
    """Run the signal stream and read every result document back in batch order."""
    return stream_signals(spark, data_dir, model_path, run)


def stream_bar_features(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Hourly bars of the candle topic with the ten indicators, kept up to
    date as messages arrive; a late candle also corrects the bars after its own."""
    out, ck = _folders(spark, "stream_bar_features", run)
    bar_features.bar_features_stream(_topic_stream(spark, data_dir), out, ck)
    return sinks.current_rows(spark, os.path.join(out, jobs.FEATURES), bar_features.FEATURE_SCHEMA,
                              jobs.BAR_KEY)


def relay_clean_candles(spark: SparkSession, data_dir: str, start: str = "earliest",
                        kafka: dict | None = None, run: str | None = None) -> DataFrame:
    """Relay the candle topic to a clean second topic that carries each valid
    candle once, from the `earliest` or `latest` offset of the first start."""
    out, ck = _folders(spark, "relay_clean_candles", run)
    records = relay.landed_since_start(
        spark, _topic_stream(spark, data_dir), tables.table_path(data_dir, tables.CANDLE_MESSAGES),
        start, out)
    relay.relay_stream(records, out, ck, kafka)
    return sinks.read_batches(spark, os.path.join(out, jobs.OUTBOX), relay.RELAYED_SCHEMA).select(
        *CANDLE_COLUMNS)


def stream_upload_results(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          run: str | None = None) -> DataFrame:
    """Answer each candle batch upload as it arrives: statistics of its valid
    candles, the latest one, the saved model's forecast and the signal.
    Fails without a saved model."""
    fitted = model.saved_model(spark, data_dir, model_path)
    out, ck = _folders(spark, "stream_upload_results", run)
    requests = sinks.table_stream(spark, data_dir, tables.API_REQUESTS)
    upload_results.upload_results_stream(requests, fitted, out, ck)
    return sinks.read_batches(spark, os.path.join(out, upload_results.ANSWERS),
                              upload_results.ANSWER_SCHEMA).drop("batch_id")


def union_candle_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of exchange responses, posted uploads and the topic in one
    table, duplicates kept, with the feed and a source id."""
    cols = ["ts", "symbol", "open", "high", "low", "close", "volume"]
    exchange = klines.decoded_klines(spark, data_dir).select(
        F.lit("exchange").alias("feed"),
        F.concat_ws(":", F.col("response_id").cast("string"), F.col("idx").cast("string"))
        .alias("source_id"), *cols)
    upload = ingested_candles_batch(spark, data_dir).select(
        F.lit("upload").alias("feed"),
        F.concat_ws(":", "request_id", F.col("idx").cast("string")).alias("source_id"), *cols)
    published = topic_src.decode_messages(topic.messages(spark, data_dir)).select(
        F.lit("topic").alias("feed"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("source_id"), *cols)
    return exchange.unionByName(upload).unionByName(published)
