"""Answering candle batch uploads as they arrive."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.columns import round_half_up
from marketbars.operators.stats import statistic_columns
from marketbars.operators.validation import candle_error, type_candles, where_parsed
from marketbars.schemas import STAT_FIELDS
from marketbars.sources import requests as rq
from marketbars.streaming.jobs import RESULTS
from marketbars.streaming.sinks import read_batches, run_available, write_batch

ANSWERS = "answers"
ANSWER_SCHEMA = ("request_id string, num_messages bigint, avg_close double, avg_volume double, "
                 "price_range double, total_volume double, symbol string, ts timestamp, "
                 "current_price double, predicted_price double, expected_change_pct double, "
                 "trading_signal string")


def answer_uploads(uploads: DataFrame, model: PipelineModel) -> DataFrame:
    """One answer per upload with a valid candle: the statistics of its valid
    candles, pairs pooled, and the model's view of the latest one (of equal
    times, the later position)."""
    from marketbars.plans.model import score_snapshots

    typed = type_candles(rq.list_elements(uploads), object_flag=None)
    valid = where_parsed(typed, F.col("idx").isNotNull() & candle_error().isNull())
    latest = F.max_by(F.struct("symbol", "ts", "open", "high", "low", "close", "volume"),
                      F.struct("ts", "idx"))
    summary = valid.groupBy("request_id").agg(*statistic_columns(), latest.alias("latest")).select(
        "request_id", *STAT_FIELDS, "latest.*")
    return score_snapshots(model, summary, ["request_id", *STAT_FIELDS, "symbol", "ts"]).select(
        "request_id", *STAT_FIELDS, "symbol", "ts", F.col("close").alias("current_price"),
        "predicted_price", "expected_change_pct", "trading_signal")


def upload_results_stream(requests: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                          once: bool = True):
    """Answer each batch upload once: unrounded rows in `answers`, and one JSON
    document per upload, rounded to 2 places, in `results`. The ids answered
    are kept as state, so retries get no second answer."""
    uploads = requests.where(F.col("route") == rq.BATCH).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(output, ANSWERS)
        write_batch(answer_uploads(batch, model), folder, batch_id)
        answers = read_batches(batch.sparkSession, folder, ANSWER_SCHEMA).where(
            F.col("batch_id") == batch_id)
        rounded = {name: round_half_up(name).alias(name) for name, kind in answers.dtypes if kind == "double"}
        documents = answers.select(
            "request_id",
            F.struct(*[rounded.get(c, c) for c in STAT_FIELDS]).alias("batch_statistics"),
            F.struct("symbol", "ts", *[rounded.get(c, c) for c in (
                "current_price", "predicted_price", "expected_change_pct", "trading_signal")]
            ).alias("prediction"))
        write_batch(documents, os.path.join(output, RESULTS), batch_id, fmt="json")

    return run_available(uploads, handle, checkpoint, once=once)
