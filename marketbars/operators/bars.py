"""Resampling candles into bars of a fixed interval.

Buckets are UTC: epoch-aligned for `1m 5m 15m 30m 1h 4h 1d`, Monday 00:00
for `1w` and the first of the month for `1M`. Open and close are the first
and last candle's values by an order key; high is the max, low the min,
volume the sum. Empty buckets give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schemas import INTERVALS

# Epoch-aligned interval lengths in seconds.
FIXED_SECONDS = {"1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600,
                 "4h": 14400, "1d": 86400}


BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "candles"]


def check_interval(interval: str) -> str:
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}; use one of {' '.join(INTERVALS)}")
    return interval


def bucket_start(ts: Column | str, interval: str) -> Column:
    """The opening time of the bucket holding `ts` (needs a UTC session)."""
    check_interval(interval)
    t = F.col(ts) if isinstance(ts, str) else ts
    if interval == "1w":
        return F.date_trunc("week", t)
    if interval == "1M":
        return F.date_trunc("month", t)
    width = F.lit(FIXED_SECONDS[interval] * 1_000_000)
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def _bars(df: DataFrame, interval: str, by: Sequence[str], first_key: Column,
          last_key: Column, open_: Column, close: Column, count: Column) -> DataFrame:
    return (
        df.groupBy(*by, bucket_start("ts", interval).alias("ts"))
        .agg(
            F.min_by(open_, first_key).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by(close, last_key).alias("close"),
            F.sum("volume").alias("volume"),
            count.alias("candles"),
            F.min(first_key).alias("_first"),
            F.max(last_key).alias("_last"),
        )
    )


def resample_with_keys(candles: DataFrame, interval: str = "1h",
                       order: Sequence[str] = ("ts", "broker_ts", "partition", "offset"),
                       by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bars plus `_first` / `_last`, the order keys of their first and last
    candle, so that coarser bars can be rolled up from them exactly."""
    key = F.struct(*[F.col(c) for c in order])
    return _bars(candles, interval, by, key, key, F.col("open"), F.col("close"),
                 F.count(F.lit(1)))


def rollup_bars(bars: DataFrame, interval: str, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Coarser bars from finer bars of the same series.

    A coarse bucket's first candle is the first candle of its earliest fine
    bar, and fine bars have distinct times within a series, so ordering by
    bar time is exact. With a plain timestamp as the order key the partial
    and final aggregates are hash aggregates.
    """
    return (
        bars.groupBy(*by, bucket_start("ts", interval).alias("_bucket"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("candles").alias("candles"),
        )
        .withColumnRenamed("_bucket", "ts")
    )


def resample_candles(candles: DataFrame, interval: str = "1h",
                     order: Sequence[str] = ("ts", "broker_ts", "partition", "offset"),
                     by: Sequence[str] = ("symbol",)) -> DataFrame:
    """One bar per `(by, bucket)`, `ts` being the bucket's opening time.

    Grouping on `(symbol, bucket)` spreads a hot symbol over its buckets, and
    the partial aggregate before the shuffle sends one row per bucket and
    task, however many candles a pair has.
    """
    check_interval(interval)
    return resample_with_keys(candles, interval, order, by).select(*by, *BAR_COLUMNS[1:])


def multi_interval_bars(candles: DataFrame,
                        order: Sequence[str] = ("ts", "broker_ts", "partition", "offset"),
                        by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Bars of all nine intervals with the code in `interval`.

    Only the `1m` bars read the candles. Every bucket of a coarser interval
    is a union of whole minutes, so the coarser intervals are rolled up from
    the `1m` bars (rolling up fine bars gives the coarse bars by
    construction): each minute bar is tagged with its bucket in each of the
    eight coarser intervals, and one aggregate on `(interval, symbol,
    bucket)` builds them all, ordered by bar time as in `rollup_bars`.
    """
    minutes = resample_candles(candles, "1m", order, by)
    tags = F.array(*[
        F.struct(F.lit(interval).alias("interval"), bucket_start("ts", interval).alias("bucket"))
        for interval in INTERVALS[1:]])
    coarse = (
        minutes.select("*", F.explode(tags).alias("_tag"))
        .groupBy(F.col("_tag.interval").alias("interval"), *by,
                 F.col("_tag.bucket").alias("_bucket"))
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("candles").alias("candles"),
        )
        .withColumnRenamed("_bucket", "ts")
    )
    fine = minutes.select(F.lit("1m").alias("interval"), *by, *BAR_COLUMNS[1:])
    return fine.unionByName(coarse.select("interval", *by, *BAR_COLUMNS[1:]))
