"""Structured Streaming jobs over the candle topic and the ingest log.

Each job takes a streaming DataFrame of landed records, an output folder
and a checkpoint folder. Restarting from the checkpoint neither loses nor
repeats rows: sources resume from the committed offsets, and every sink
replaces a replayed micro-batch (see `sinks`).
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.functions.columns import round_half_up
from marketbars.operators import bars as bar_ops
from marketbars.operators import series
from marketbars.operators.stats import statistic_columns
from marketbars.operators.validation import candle_error, type_candles, where_parsed
from marketbars.schemas import INDICATORS, STAT_FIELDS, WIRE_FIELDS
from marketbars.sources import requests as rq
from marketbars.sources import topic
from marketbars.sources.outbox import TOPIC, encode_candles
from marketbars.streaming.sinks import read_batches, run_available, write_batch, write_changes

TOPIC_ORDER = ("ts", "broker_ts", "partition", "offset")

CANDLES, QUARANTINE, BARS, STATS, LATEST, FEATURES, CARRIED, RESULTS, OUTBOX = (
    "candles", "quarantine", "bars", "window_stats", "latest", "features", "carried", "results",
    "outbox")

# Keys of the tables that micro-batches update.
BAR_KEY, STATS_KEY, LATEST_KEY = ["symbol", "ts"], ["symbol", "window_start"], ["symbol"]

CARRIED_COLUMNS = ["partition", "offset", "symbol", "ts", "open", "high", "low", "close", "volume"]
CARRIED_SCHEMA = ("partition int, offset bigint, symbol string, ts timestamp, open double, "
                  "high double, low double, close double, volume double, nth int")


def _out(output: str, name: str) -> str:
    return os.path.join(output, name)


def decode_stream(records: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Decode topic records: accepted candles to `candles`, the rest with
    their raw value and reason to `quarantine`."""
    def handle(records_batch: DataFrame, batch_id: int) -> None:
        batch = topic.typed_messages(records_batch).persist()
        write_batch(batch.where("schema_ok").select(*topic.DECODED_COLUMNS),
                    _out(output, CANDLES), batch_id)
        write_batch(batch.where(~F.col("schema_ok")).select(
            "partition", "offset", "broker_ts", F.col("raw").alias("value"),
            F.col("schema_error").alias("error")), _out(output, QUARANTINE), batch_id)
        batch.unpersist()

    return run_available(records, handle, checkpoint, once=once)


def hourly_bars_stream(records: DataFrame, output: str, checkpoint: str,
                       interval: str = "1h", once: bool = True, whole_every: int = 100):
    """Keep bars per symbol and bucket up to date: each micro-batch appends
    the buckets it changed, with their full new values, to `bars`.

    There is no watermark, so late candles still update their bucket; the
    state holds one row per symbol and bucket.
    """
    valid = topic.valid_candles(records)
    bars = bar_ops.resample_with_keys(valid, interval, TOPIC_ORDER).select(*bar_ops.BAR_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, _out(output, BARS), batch_id, BAR_KEY, whole_every)

    return run_available(bars, handle, checkpoint, output_mode="update", once=once)


def window_statistics_stream(records: DataFrame, output: str, checkpoint: str,
                             size: str = "1 hour", watermark: str | None = None,
                             once: bool = True):
    """Batch statistics and last close per symbol over tumbling event-time
    windows. Without `watermark` every late row is counted; with one, state
    of windows older than the watermark is dropped."""
    valid = topic.valid_candles(records)
    if watermark:
        valid = valid.withWatermark("ts", watermark)
    order = F.struct(*[F.col(c) for c in TOPIC_ORDER])
    stats = (
        valid.groupBy(F.window("ts", size).alias("w"), "symbol")
        .agg(*statistic_columns(), F.max_by("close", order).alias("last_close"))
        .select("symbol", F.col("w.start").alias("window_start"), *STAT_FIELDS, "last_close")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, _out(output, STATS), batch_id, STATS_KEY)

    return run_available(stats, handle, checkpoint, output_mode="update", once=once)


def latest_signals_stream(records: DataFrame, model: PipelineModel, output: str,
                          checkpoint: str, once: bool = True):
    """Keep each symbol's latest valid candle with the model's forecast and
    signal; each micro-batch appends the symbols whose latest candle changed."""
    from marketbars.plans.model import score_snapshots

    valid = topic.valid_candles(records)
    row = F.struct(*[F.col(c) for c in ["ts", "open", "high", "low", "close", "volume",
                                        "broker_ts", "partition", "offset"]])
    order = F.struct(*[F.col(c) for c in TOPIC_ORDER])
    latest = valid.groupBy("symbol").agg(F.max_by(row, order).alias("r")).select(
        "symbol", "r.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_snapshots(model, batch, ["symbol", "ts"]).select(
            "symbol", "ts", F.col("close").alias("current_price"), "predicted_price",
            "expected_change_pct", "trading_signal")
        write_changes(scored, _out(output, LATEST), batch_id, LATEST_KEY)

    return run_available(latest, handle, checkpoint, output_mode="update", once=once)


def typed_ingest(requests: DataFrame) -> DataFrame:
    """Posted candles of the ingest routes, typed, with `error` (NULL when
    valid). Works on a table and on a stream; each request id once."""
    reqs = requests.where(F.col("route").isin(rq.ADD, rq.BATCH)).dropDuplicates(["request_id"])
    elements = rq.list_elements(reqs).select("request_id", "idx", *WIRE_FIELDS)
    return type_candles(elements, object_flag=None).withColumn(
        "error", F.when(F.col("idx").isNull(), F.lit("Body holds no candle list"))
        .otherwise(candle_error()))


def valid_ingest(typed: DataFrame) -> DataFrame:
    """The valid candles of `typed_ingest`, keyed by `(request_id, idx)`."""
    return where_parsed(typed, F.col("error").isNull()).select(
        "request_id", F.col("idx").cast("int").alias("idx"),
        "ts", "symbol", "open", "high", "low", "close", "volume")


def ingest_stream(requests: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Validate posted candles continuously and forward the valid ones.

    Single candles (`/ohlcv/add`, idx 0) and batch elements
    (`/ohlcv/batch`) are typed and checked; valid candles go to `candles`
    and, encoded, to the topic `outbox`; rejects and unreadable bodies go
    with their reason to `quarantine`. Each request id is handled once.
    """
    def handle(requests_batch: DataFrame, batch_id: int) -> None:
        batch = typed_ingest(requests_batch).persist()
        good = valid_ingest(batch)
        write_batch(good, _out(output, CANDLES), batch_id)
        write_batch(encode_candles(good).select("request_id", "idx", "key", "value",
                                                F.lit(TOPIC).alias("topic")),
                    _out(output, OUTBOX), batch_id)
        write_batch(batch.where(F.col("error").isNotNull()).select(
            "request_id", F.col("idx").cast("long").alias("index"), "symbol", "error"),
            _out(output, QUARANTINE), batch_id)
        batch.unpersist()

    # The ids seen so far are kept as state, so a retry in a later batch is dropped too.
    return run_available(requests.dropDuplicates(["request_id"]), handle, checkpoint, once=once)


def technical_features_stream(records: DataFrame, output: str, checkpoint: str,
                              once: bool = True):
    """The ten indicators per valid candle, in arrival order per symbol.

    Each micro-batch stores the last 19 candles of every symbol; the next
    one sets them before its own, at times before 1970, and computes the
    indicators with the same chunked windows as the batch jobs.
    """
    def handle(records_batch: DataFrame, batch_id: int) -> None:
        fresh = topic.valid_candles(records_batch).select(
            *CARRIED_COLUMNS, F.lit(True).alias("fresh"),
            F.coalesce("broker_ts", F.timestamp_micros(F.lit(0))).alias("at"))
        carried = read_batches(records_batch.sparkSession,
                               _out(output, f"{CARRIED}/batch_id={batch_id - 1}"), CARRIED_SCHEMA)
        rows = fresh.unionByName(carried.select(
            *CARRIED_COLUMNS, F.lit(False).alias("fresh"),
            F.timestamp_micros(-F.col("nth")).alias("at"))).persist()
        order = ["at", "partition", "offset"]
        featured = series.series_window(rows, ["symbol"], order, "at", series.indicator_columns,
                                        lookahead=0)
        write_batch(featured.where("fresh").select("partition", "offset", "symbol", "ts", *INDICATORS),
                    _out(output, FEATURES), batch_id)
        newest = Window.partitionBy("symbol").orderBy(*[F.col(c).desc() for c in order])
        write_batch(rows.withColumn("nth", F.row_number().over(newest))
                    .where(F.col("nth") <= series.LOOKBACK).select(*CARRIED_COLUMNS, "nth"),
                    _out(output, CARRIED), batch_id)
        rows.unpersist()

    return run_available(records, handle, checkpoint, once=once)


def signals_stream(records: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                   once: bool = True, by: tuple[str, ...] = ()):
    """One result document per non-empty micro-batch: statistics of its
    valid candles, its latest candle, the model's forecast and the signal.

    Statistics and the latest candle come from one aggregate; `by=()` pools
    every symbol, as a single document per batch does. Documents are JSON
    in `results/batch_id=<n>`, replaced when a batch is replayed.
    """
    from marketbars.plans.model import score_snapshots

    def handle(records_batch: DataFrame, batch_id: int) -> None:
        batch = topic.valid_candles(records_batch)
        row = F.struct(*[F.col(c) for c in ["symbol", "open", "high", "low", "close",
                                            "volume"]])
        order = F.struct(*[F.col(c) for c in TOPIC_ORDER])
        grouped = batch.groupBy(*by) if by else batch.groupBy()
        summary = grouped.agg(*statistic_columns(), F.max_by(row, order).alias("last")).where(
            F.col("num_messages") > 0)
        flat = summary.select(*by, *STAT_FIELDS, "last.*")
        scored = score_snapshots(model, flat, [*by, "symbol", *STAT_FIELDS])
        docs = scored.select(
            F.lit(str(batch_id)).alias("batch"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(
                "timestamp"),
            F.struct(F.col("num_messages"),
                     *[round_half_up(c).alias(c) for c in STAT_FIELDS[1:]]).alias(
                "batch_statistics"),
            F.struct(F.col("symbol"),
                     round_half_up("close").alias("current_price"),
                     round_half_up("predicted_price").alias("predicted_price"),
                     round_half_up("expected_change_pct").alias("expected_change_pct"),
                     F.col("trading_signal")).alias("prediction"),
        )
        write_batch(docs, _out(output, RESULTS), batch_id, fmt="json")

    return run_available(records, handle, checkpoint, once=once)


RESULT_SCHEMA = (
    "batch string, timestamp string, "
    "batch_statistics struct<num_messages: bigint, avg_close: double, avg_volume: double, "
    "price_range: double, total_volume: double>, "
    "prediction struct<symbol: string, current_price: double, predicted_price: double, "
    "expected_change_pct: double, trading_signal: string>"
)


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """All result documents in batch order; unreadable records are dropped."""
    from marketbars.streaming.sinks import read_batches

    docs = read_batches(spark, _out(output, RESULTS), RESULT_SCHEMA, fmt="json")
    return docs.where(F.col("batch").isNotNull()).select(
        F.col("batch_id").cast("string").alias("batch_id"), "timestamp", "batch_statistics",
        "prediction").orderBy(F.col("batch_id").cast("long"))


def read_result_files(spark: SparkSession, folder: str,
                      pattern: str = "batch_*.json") -> DataFrame:
    """Result documents kept one pretty-printed JSON file per batch
    (`batch_<id>.json`, with `batch_id` inside), in file-name order.
    Files that do not parse are skipped."""
    schema = RESULT_SCHEMA.replace("batch string", "batch_id string")
    docs = (spark.read.schema(schema + ", _corrupt string")
            .option("multiLine", True).option("pathGlobFilter", pattern)
            .option("columnNameOfCorruptRecord", "_corrupt").json(folder))
    return (docs.where(F.col("_corrupt").isNull() & F.col("batch_id").isNotNull())
            .withColumn("file", F.input_file_name()).orderBy("file").drop("file", "_corrupt"))
