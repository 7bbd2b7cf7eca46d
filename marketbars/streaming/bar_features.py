"""Hourly bars with their indicators, kept up to date from the candle topic.

A late candle changes its bar, and with it the indicators of up to 19 bars
after it. Bars are kept by month with a small table of bars per symbol and
month; from that table a micro-batch knows which months hold the rows it
needs, and reads no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators import bars as bar_ops
from marketbars.operators.series import LOOKBACK, indicator_columns
from marketbars.schemas import INDICATORS, NUMBER_FIELDS
from marketbars.sources import topic
from marketbars.streaming.jobs import BAR_KEY, BARS, FEATURES, TOPIC_ORDER
from marketbars.streaming.sinks import current_rows, read_batches, run_available, write_changes

MONTHS, MONTH_KEY = "months", ["symbol", "month"]
BAR_SCHEMA = "symbol string, ts timestamp, " + ", ".join(f"{f} double" for f in NUMBER_FIELDS)
MONTHLY_BARS = BAR_SCHEMA + ", month string"
MONTH_SCHEMA = "symbol string, month string, bars bigint"
FEATURE_SCHEMA = BAR_SCHEMA + ", " + ", ".join(f"{f} double" for f in INDICATORS)


def months_within_reach(counts: DataFrame, touched: DataFrame, reach: int = LOOKBACK) -> list[str]:
    """The months that hold a touched month of any symbol or one of the `reach`
    bars of that symbol before or after it. `counts` has the bars of each
    symbol and month, `touched` some of these keys."""
    by_symbol = Window.partitionBy("symbol")
    up_to = by_symbol.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = by_symbol.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        counts.join(touched.withColumn("touched", F.lit(True)), MONTH_KEY, "left")
        .withColumn("end", F.sum("bars").over(up_to))
        .withColumn("start", F.col("end") - F.col("bars"))
    )
    since = F.col("start") - F.max(F.when(F.col("touched"), F.col("end"))).over(up_to)
    until = F.min(F.when(F.col("touched"), F.col("start"))).over(onward) - F.col("end")
    near = placed.select("month", ((since < reach) | (until < reach)).alias("near")).where("near")
    return [row["month"] for row in near.select("month").distinct().collect()]


def bar_features_stream(records: DataFrame, output: str, checkpoint: str, interval: str = "1h",
                        once: bool = True, whole_every: int = 100):
    """Keep bars and their ten indicators per symbol up to date: each
    micro-batch appends the bars it changed to `bars`, and every bar whose
    indicators that touches to `features`.

    Indicators run in one window per symbol over the months read; a series
    of hourly bars has at most 744 rows a month, however many candles a
    symbol has. The result is as if all messages had come at once.
    """
    bars = bar_ops.resample_with_keys(topic.valid_candles(records), interval, TOPIC_ORDER).select(
        *BAR_KEY, *NUMBER_FIELDS, F.date_format("ts", "yyyy-MM").alias("month"))
    bar_table, month_table, feature_table = (os.path.join(output, t) for t in (BARS, MONTHS, FEATURES))

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        write_changes(changed, bar_table, batch_id, BAR_KEY, whole_every, parts=["month"])
        touched = read_batches(spark, bar_table, MONTHLY_BARS).where(
            F.col("batch_id") == batch_id).select(*MONTH_KEY).distinct()
        changed_months = [row["month"] for row in touched.select("month").distinct().collect()]

        def bars_of(months: list[str]) -> DataFrame:
            return current_rows(spark, bar_table, MONTHLY_BARS, BAR_KEY, before=batch_id,
                                only=F.col("month").isin(months), with_batch=True)

        counts = bars_of(changed_months).groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("bars"))
        write_changes(counts, month_table, batch_id, MONTH_KEY, whole_every)
        needed = months_within_reach(
            current_rows(spark, month_table, MONTH_SCHEMA, MONTH_KEY, before=batch_id), touched)
        series = Window.partitionBy("symbol").orderBy("ts")
        is_changed = F.max(F.col("batch_id") == batch_id).over(series.rowsBetween(-LOOKBACK, 0))
        featured = bars_of(needed).select(
            *BAR_KEY, *NUMBER_FIELDS, is_changed.alias("changed"),
            *[c.alias(name) for name, c in indicator_columns(series).items()])
        write_changes(featured.where("changed").drop("changed"), feature_table, batch_id, BAR_KEY,
                      whole_every)

    return run_available(bars, handle, checkpoint, output_mode="update", once=once)
