"""Publishing candles to the candle topic.

Messages are UTF-8 JSON candles in wire field order, keyed by symbol so a
pair's candles stay in one topic partition. A publish run first lands its
messages in an outbox table (one Parquet folder, appended once per run)
together with one marker row per handled request; a rerun skips requests
already in the outbox, so each request is published once. The outbox is
what a broker forwarder reads; `forward_to_kafka` is that step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import iso_utc_text
from marketbars.session import folder_tag, path_exists, shared_dir

TOPIC = "ohlcv"
OUTBOX_COLUMNS = ["request_id", "idx", "key", "value", "topic"]


def wire_time(ts: str = "ts"):
    """`yyyy-MM-ddTHH:mm:ss` in UTC, with the fraction only when it is not zero."""
    micros = F.pmod(F.unix_micros(F.col(ts)), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(iso_utc_text(ts), F.coalesce(fraction, F.lit("")))


def encode_candles(candles: DataFrame) -> DataFrame:
    """Typed candles -> `key` (symbol as UTF-8) and `value` (JSON bytes).

    Doubles are written in their shortest round-trip form, so decoding the
    value gives back the same doubles.
    """
    body = F.to_json(F.struct(
        wire_time("ts").alias("timestamp"), F.col("symbol"), F.col("open"), F.col("high"),
        F.col("low"), F.col("close"), F.col("volume")))
    return candles.withColumn("key", F.encode(F.col("symbol"), "UTF-8")).withColumn(
        "value", F.encode(body, "UTF-8"))


def _read_outbox(spark: SparkSession, folder: str) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    try:
        return spark.read.parquet(folder)
    except Exception as err:  # an outbox folder without committed files yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def publish_once(spark: SparkSession, handled: DataFrame, messages: DataFrame,
                 folder: str, rejects: DataFrame | None = None, retry_days: int = 7) -> int:
    """Publish the messages of requests not yet in the outbox `folder`.

    `handled` lists every request id of this run (valid or not), if possible
    with `at`, when it came in; `messages` has `request_id`, `idx`, `key` and `value`;
    `rejects`, if given, goes to the quarantine table beside the outbox.
    Each new request also gets a marker row, which is what later runs check.
    The outbox is kept by day, and a run reads only the markers since
    `retry_days` before its own earliest request: no request may be
    repeated later than that. A run that fails after its rejects are stored
    leaves no marker; the next run then stores only rejects of requests that
    the quarantine lacks. Returns the number of requests newly handled.
    """
    box = os.path.join(folder, "messages")
    done = _read_outbox(spark, box)
    at = F.min("at") if "at" in handled.columns else F.lit(None)
    new_ids = handled.groupBy("request_id").agg(at.cast("date").alias("day"))
    if done is not None:
        first, undated = new_ids.agg(F.date_sub(F.min("day"), retry_days), F.max(F.col("day").isNull())).first()
        if first and not undated:
            done = done.where(F.col("day").isNull() | (F.col("day") >= F.lit(first)))
        new_ids = new_ids.join(done.select("request_id"), "request_id", "left_anti")
    new_ids = new_ids.persist()
    try:
        if rejects is not None:
            quarantine = os.path.join(folder, "quarantine")
            stored = _read_outbox(spark, quarantine)
            rejects = rejects.join(new_ids, "request_id", "left_semi")
            if stored is not None:
                rejects = rejects.join(stored.select("request_id"), "request_id", "left_anti")
            rejects.write.mode("append").parquet(quarantine)
        rows = messages.select("request_id", F.col("idx").cast("int").alias("idx"), "key", "value").join(
            new_ids, "request_id")
        markers = new_ids.select("request_id", F.lit(None).cast("int").alias("idx"),
                                 F.lit(None).cast("binary").alias("key"),
                                 F.lit(None).cast("binary").alias("value"), "day")
        (rows.unionByName(markers).withColumn("topic", F.lit(TOPIC)).hint("rebalance", "day")
         .write.mode("append").partitionBy("day").parquet(box))
        return new_ids.count()
    finally:
        new_ids.unpersist()


def default_outbox(spark: SparkSession, data_dir: str) -> str:
    """The topic outbox of what is landed in `data_dir`, kept across runs."""
    return os.path.join(shared_dir(spark), "outbox", folder_tag(data_dir))


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages in an outbox, without the marker rows."""
    return spark.read.parquet(os.path.join(folder, "messages")).where(
        F.col("value").isNotNull())


def producer_options(kafka: dict) -> dict:
    """Options of a Kafka write: each message is confirmed by the partition's
    leader and sent again up to 3 times, unless `kafka` says otherwise."""
    return {"kafka.acks": "1", "kafka.retries": "3", **kafka}


def forward_to_kafka(spark: SparkSession, folder: str, checkpoint: str, kafka: dict,
                     schema=None):
    """Stream the outbox to the broker (needs the Kafka connector package).

    The stream's checkpoint remembers which outbox files were sent.
    """
    box = os.path.join(folder, "messages")
    src = spark.readStream.schema(schema or spark.read.parquet(box).schema).parquet(box)
    writer = (src.where(F.col("value").isNotNull()).select("key", "value", "topic")
              .writeStream.format("kafka").option("checkpointLocation", checkpoint))
    return writer.options(**producer_options(kafka)).start()
