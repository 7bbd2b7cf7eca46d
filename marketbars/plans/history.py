"""Jobs over hourly history files (`price_history`): typed candles, the
technical indicators, training labels, splits, forecasts and signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import expected_change_pct, trading_signal
from marketbars.operators import series
from marketbars.schemas import INDICATORS, NUMBER_FIELDS
from marketbars.session import run_dir, use_utc
from marketbars.sources import history as hs
from marketbars.sources import tables

TRAIN_FRACTION = 0.8
KEY = ["file_name", "line_no", "symbol", "ts"]


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines typed as candles; lines whose values do not parse are dropped."""
    use_utc(spark)
    return hs.typed_history(tables.read_table(spark, data_dir, tables.PRICE_HISTORY))


def history_features(spark: SparkSession, data_dir: str,
                     chunk_seconds: int | None = series.DEFAULT_CHUNK_SECONDS,
                     with_position: bool = False, lookback: int = series.LOOKBACK,
                     label: bool = True) -> DataFrame:
    """Typed history with the ten indicators and the next close as `label`
    (NULL on each symbol's last row). Series run per symbol in
    `(ts, file_name, line_no)` order; gaps are not filled.

    Callers that use only some columns name the rows back that these need,
    and leave out the label: fewer rows are then copied between chunks.
    Indicators that look further back are wrong in that case.
    """
    return series.series_window(
        read_history_csv(spark, data_dir), ["symbol"], hs.SERIES_ORDER, "ts",
        series.indicators_and_label if label else series.indicator_columns, lookback=lookback,
        lookahead=int(label), chunk_seconds=chunk_seconds, with_position=with_position)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the change of close from the previous row, in price and percent."""
    return history_features(spark, data_dir, lookback=1, label=False).select(
        *KEY, "price_change", "price_change_pct")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the 5-, 10- and 20-row moving averages of close."""
    return history_features(spark, data_dir, label=False).select(*KEY, "ma_5", "ma_10", "ma_20")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the sample standard deviation of the last five closes."""
    return history_features(spark, data_dir, lookback=4, label=False).select(*KEY, "volatility")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the 5-row mean volume and the percent change of volume."""
    return history_features(spark, data_dir, lookback=4, label=False).select(
        *KEY, "volume_ma", "volume_change")


def technical_features(spark: SparkSession, data_dir: str,
                       chunk_seconds: int | None = series.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each history candle with the ten indicators: the model's feature table."""
    return history_features(spark, data_dir, chunk_seconds, label=False).select(
        *KEY, "open", "high", "low", "close", "volume", *INDICATORS)


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with the next row's close as label; each symbol's last row is dropped."""
    return history_features(spark, data_dir, lookback=0).where(
        F.col("label").isNotNull()).select(*KEY, "close", "label")


def labelled_rows(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION,
                  chunk_seconds: int | None = series.DEFAULT_CHUNK_SECONDS,
                  lookback: int = series.LOOKBACK) -> DataFrame:
    """Feature rows with a label and `split`: of a symbol's m labelled rows,
    the first floor(m * fraction) are `train`, the rest `test`."""
    feats = history_features(spark, data_dir, chunk_seconds, with_position=True, lookback=lookback)
    labelled = F.col("series_rows") - 1
    split = F.when(F.col("series_pos") <= F.floor(labelled * F.lit(fraction)), F.lit("train")) \
        .otherwise(F.lit("test"))
    return feats.where(F.col("label").isNotNull()).withColumn("split", split)


def chronological_split(spark: SparkSession, data_dir: str,
                        fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Each symbol's labelled rows split into an earlier train and a later test part."""
    return labelled_rows(spark, data_dir, fraction, lookback=0).select(
        "file_name", "line_no", "symbol", "split")


def fit_metrics(df: DataFrame, by: list[str], prediction: str = "prediction",
                label: str = "label", extra: Sequence[Column] = ()) -> DataFrame:
    """Rows, R^2 = 1 - SSE/SST (NULL when labels are constant), MAE and any
    `extra` aggregates per group."""
    err = F.col(prediction) - F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err),
                                   F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
        *extra,
    ).withColumn("r2", F.when(F.col("r2").isNotNull() & ~F.isnan("r2"), F.col("r2")))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the 5-row moving average forecasts the next close, per symbol and split."""
    return fit_metrics(labelled_rows(spark, data_dir, lookback=4), ["symbol", "split"],
                       prediction="ma_5")


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected change and signal of each history row, with the 5-row mean as forecast."""
    change = expected_change_pct("close", "ma_5")
    return history_features(spark, data_dir, lookback=4, label=False).select(
        "file_name", "line_no", "symbol",
        F.col("close").alias("current_price"), F.col("ma_5").alias("predicted_price"),
        change.alias("expected_change_pct"), trading_signal(change).alias("trading_signal"))


def signal_counts_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per symbol and trading signal (NULL signals are a group)."""
    return trading_signals(spark, data_dir).groupBy("symbol", "trading_signal").agg(
        F.count(F.lit(1)).alias("rows"))


def export_history_by_symbol(spark: SparkSession, data_dir: str, output: str | None = None,
                             sep: str = ",", quote: str = '"', encoding: str = "UTF-8",
                             header: bool = True) -> DataFrame:
    """Write accepted history as CSV, one folder per symbol, and read it back.

    Delimiter, quote, encoding and header are settings. Doubles are written
    in their shortest round-trip form and times with their UTC offset. Text
    comes back as it was, blanks, quotes and line breaks included; no field
    of accepted history is missing, so an empty field is an empty text.
    Rows are gathered by symbol first: a symbol has one file, or several of
    Spark's usual partition size if it is large.
    """
    typed = read_history_csv(spark, data_dir)
    target = output or run_dir(spark, "history_csv")
    options = {"sep": sep, "quote": quote, "escape": quote, "encoding": encoding, "header": header,
               "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    # A folder cannot be named after an empty symbol, so the files hold the symbol too.
    stored = typed.withColumn("pair", F.col("symbol"))
    (stored.hint("rebalance", "pair").write.mode("overwrite").partitionBy("pair")
     .options(**options).csv(target))
    return (
        spark.read.options(**options).schema(stored.schema).csv(target)
        .select(*hs.HISTORY_COLUMNS).fillna("", ["file_name", "symbol"])
    )


def import_history_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load a folder of CSV history files, and report per file how many lines
    were loaded and rejected, and the first and last time loaded.

    Candles go to `candles` under `output` (default: a fresh run folder) and
    lines that do not load to `quarantine`, as written and with their file's
    name. A file without data lines has no report.
    """
    use_utc(spark)
    target = output or run_dir(spark, "imported_history")
    candles, quarantine = f"{target}/candles", f"{target}/quarantine"
    written = ["timestamp", "symbol", *NUMBER_FIELDS]
    lines = hs.read_history_files(spark, folder).withColumn("as_written", F.struct(*written))
    typed = hs.typed_lines(lines, keep=["as_written"]).persist()
    try:
        typed.where("loaded").select(*hs.HISTORY_COLUMNS).write.parquet(candles)
        typed.where(~F.col("loaded")).select("file_name", "line_no", "as_written.*").write.parquet(quarantine)
    finally:
        typed.unpersist()
    loaded = spark.read.parquet(candles).select("file_name", "ts", F.lit(1).alias("loaded"))
    rejected = spark.read.parquet(quarantine).select(
        "file_name", F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("loaded"))
    return loaded.unionByName(rejected).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("loaded").alias("loaded"),
        F.sum(1 - F.col("loaded")).alias("rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
