"""marketbars: market-candle analytics on Spark.

Decodes and validates candle feeds (exchange kline responses, posted ingest
requests, the candle topic and hourly history files), resamples them into
bars, computes per-symbol technical indicators, trains and applies a
gradient-boosted model of the next close, and turns forecasts into trading
signals, over tables and streams, with the DataFrame API, MLlib and
Structured Streaming.
"""

__version__ = "0.1.0"
