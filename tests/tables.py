"""Writing small landed tables that a test builds itself."""

from __future__ import annotations

import os

SCHEMAS = {
    "api_requests": "request_id string, route string, received_at timestamp, body string",
    "candle_messages": ("key binary, value binary, topic string, partition int, offset bigint, "
                        "timestamp timestamp"),
    "price_history": ("file_name string, line_no bigint, timestamp string, symbol string, "
                      "open string, high string, low string, close string, volume string"),
    "kline_responses": ("response_id bigint, exchange_symbol string, interval string, "
                        "row_limit int, fetched_at timestamp, status_code int, body string"),
    "collector_runs": ("run_id bigint, started_at timestamp, tickers array<string>, "
                       "interval string, row_limit int, publish boolean"),
    "pair_catalogue": "ticker string, exchange_symbol string, symbol string, asset_name string",
}


def write_tables(spark, folder: str, **rows) -> str:
    """Write each `name=[rows]` as `folder/name.parquet` and return `folder`."""
    for name, data in rows.items():
        df = spark.createDataFrame(data, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def history_rows(symbol_file: str, closes, start_hour: int = 0, opens=None, highs=None,
                 lows=None, volumes=None, symbol: str | None = None):
    """History lines of one file: hourly candles from 2025-06-01."""
    out = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        h = highs[i] if highs else max(o, c)
        lo = lows[i] if lows else min(o, c)
        v = volumes[i] if volumes else 1.0
        hour = start_hour + i
        ts = f"2025-06-{1 + hour // 24:02d}T{hour % 24:02d}:00:00"
        out.append((symbol_file, i + 2, ts, symbol, str(o), str(h), str(lo), str(c), str(v)))
    return out
