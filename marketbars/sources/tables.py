"""Landed tables, one Parquet dataset per name in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed tables this library reads.
CATALOGUE = "pair_catalogue"
COLLECTOR_RUNS = "collector_runs"
KLINE_RESPONSES = "kline_responses"
API_REQUESTS = "api_requests"
CANDLE_MESSAGES = "candle_messages"
PRICE_HISTORY = "price_history"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
