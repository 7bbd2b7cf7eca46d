"""The candle topic: Kafka-shaped records of JSON candles.

Works the same on a batch table and on a stream. A record has `key`,
`value` (UTF-8 JSON bytes), `topic`, `partition`, `offset` and the broker
`timestamp`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.jsonfields import STRICT, is_object
from marketbars.operators.validation import filter_valid, type_candles, where_parsed
from marketbars.schemas import WIRE_FIELDS

# Every wire field is read as text: numbers may be posted as JSON numbers
# or as numeric text, and typing happens in `type_candles`.
WIRE_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in WIRE_FIELDS) + ", `_corrupt` string"

DECODED_COLUMNS = ["partition", "offset", "ts", "symbol", "open", "high", "low", "close",
                   "volume", "broker_ts"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Records -> wire fields as text plus `json_object` (the value parsed
    as a JSON object) and `raw` (the value as UTF-8 text)."""
    raw = F.col("value").cast("string")
    parsed = F.from_json(raw, WIRE_TEXT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", **STRICT})
    return (
        messages.select("partition", "offset", F.col("timestamp").alias("broker_ts"),
                        raw.alias("raw"), parsed.alias("j"),
                        F.is_valid_utf8(raw).alias("_utf8"))
        .select("partition", "offset", "broker_ts", "raw",
                (F.col("j").isNotNull() & F.col("j._corrupt").isNull()
                 & is_object(F.col("raw"))
                 & F.col("_utf8")).alias("json_object"),
                *[F.col(f"j.{f}").alias(f) for f in WIRE_FIELDS])
    )


def typed_messages(messages: DataFrame) -> DataFrame:
    """Every record with its typed candle, `schema_ok` and `schema_error`."""
    return type_candles(parse_messages(messages))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted candles, one row per record (re-sent copies kept).

    A record is accepted when its value is a JSON object whose seven wire
    fields are present, the numbers finite and the time an ISO date-time.
    Prices are not range-checked here.
    """
    return where_parsed(typed_messages(messages), F.col("schema_ok")).select(*DECODED_COLUMNS)


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records that do not decode, with the raw value and the reason."""
    return (
        where_parsed(typed_messages(messages), ~F.col("schema_ok"))
        .select("partition", "offset", "broker_ts", F.col("raw").alias("value"),
                F.col("schema_error").alias("error"))
    )


def valid_candles(messages: DataFrame) -> DataFrame:
    """Decoded candles whose close lies in [low, high]."""
    return filter_valid(decode_messages(messages))


def read_topic_stream(spark: SparkSession, source: str, *, kafka: dict | None = None,
                      schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The candle topic as a stream.

    With `kafka` options (`kafka.bootstrap.servers`, `subscribe`, ...) this
    reads the broker; that needs the `spark-sql-kafka-0-10` package on the
    classpath, and `minPartitions` spreads a topic with few partitions
    over more tasks. Otherwise `source` is a folder of landed records in
    Parquet with the same columns, read as new files arrive.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
