"""Row-based windows over per-symbol series, safe for hot symbols.

Indicators look back up to 19 rows and labels one row ahead. A plain
`Window.partitionBy("symbol")` sends each symbol to one task, and one pair
may hold a third of all candles. Here each series is cut into time chunks;
a chunk is a window partition of its own, and the rows it needs from
earlier or later chunks are copied in as read-only context:

* the last `lookback` rows of each chunk are found with a per-chunk top-k
  (planned as a map-side `WindowGroupLimit`, so only those rows shuffle);
* a small table of per-chunk row counts says which earlier chunks hold the
  `lookback` rows before each chunk (at most `lookback` chunks back, since
  no chunk is empty) and which chunk follows;
* the copies and the rows themselves meet in one shuffle on
  `(symbol, chunk)`, where the window functions run; copies are then
  dropped.

The result equals the plain per-symbol window exactly, for any chunk
length (see the tests), and every task holds one chunk plus at most
`lookback + 1` copied rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.columns import pct_change

DEFAULT_CHUNK_SECONDS = 7 * 24 * 3600
LOOKBACK = 19

ColumnsFn = Callable[[WindowSpec], dict[str, Column]]


def _chunk_of(time_col: str, chunk_seconds: int) -> Column:
    micros = F.unix_micros(F.col(time_col))
    width = F.lit(chunk_seconds * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def chunk_counts(df: DataFrame, by: Sequence[str], time_col: str, chunk_seconds: int) -> DataFrame:
    """Rows per `(by, _chunk)`, with `_start`, the rows of the series before
    the chunk, and `_rows`, all rows of the series."""
    w = Window.partitionBy(*by).orderBy("_chunk")
    return (
        df.select(*by, _chunk_of(time_col, chunk_seconds).alias("_chunk"))
        .groupBy(*by, "_chunk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .fillna(0, subset=["_start"])
        .withColumn("_rows", F.sum("_n").over(Window.partitionBy(*by)))
    )


def _rows_behind(base: DataFrame, counts: DataFrame, by: list[str], order: list[str],
                 lookback: int) -> DataFrame:
    """Copies of the `lookback` rows before each chunk, under that chunk's number."""
    key = by + ["_chunk"]
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(-lookback, -1)
    earlier = F.collect_list(
        F.struct(F.col("_chunk").alias("k"), (F.col("_start") + F.col("_n")).alias("end"))
    ).over(before)
    sources = (
        counts.withColumn("_earlier", earlier)
        .select(*by, F.col("_chunk").alias("_target"), F.col("_start").alias("_tstart"),
                F.explode("_earlier").alias("e"))
        .select(*by, "_target", F.col("e.k").alias("_chunk"),
                (F.col("_tstart") - F.col("e.end")).alias("_between"))
        .where(F.col("_between") < lookback)
    )
    newest_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    tails = base.withColumn("_d", F.row_number().over(newest_first)).where(F.col("_d") <= lookback)
    return (
        tails.join(sources, on=key)
        .where(F.col("_d") - 1 + F.col("_between") < lookback)
        .drop("_chunk", "_d", "_between")
        .withColumnRenamed("_target", "_chunk")
        .withColumn("_core", F.lit(False))
    )


def series_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    time_col: str,
    columns: ColumnsFn,
    lookback: int = LOOKBACK,
    lookahead: int = 1,
    chunk_seconds: int | None = DEFAULT_CHUNK_SECONDS,
    with_position: bool = False,
) -> DataFrame:
    """Add the columns built by `columns(w)`, where `w` orders each series.

    `order` must be a unique key within a series and start with `time_col`.
    Frames may reach `lookback` rows back and `lookahead` (0 or 1) rows
    ahead. `chunk_seconds=None` uses the plain per-series window.
    `with_position` adds `series_pos` (1-based) and `series_rows`.
    """
    by, order = list(by), list(order)
    if lookahead not in (0, 1):
        raise ValueError("lookahead must be 0 or 1")
    if chunk_seconds is None:
        w = Window.partitionBy(*by).orderBy(*order)
        out = df.select("*", *[c.alias(n) for n, c in columns(w).items()])
        if with_position:
            out = out.withColumn("series_pos", F.row_number().over(w)).withColumn(
                "series_rows", F.count(F.lit(1)).over(Window.partitionBy(*by))
            )
        return out

    base = df.withColumn("_chunk", _chunk_of(time_col, chunk_seconds))
    key = by + ["_chunk"]
    counts = chunk_counts(df, by, time_col, chunk_seconds)
    wc = Window.partitionBy(*by).orderBy("_chunk")

    parts = [base.withColumn("_core", F.lit(True))]

    if lookback:
        parts.append(_rows_behind(base, counts, by, order, lookback))
    if lookahead:
        following = (
            counts.withColumn("_next", F.lead("_chunk").over(wc))
            .select(*by, F.col("_chunk").alias("_target"), F.col("_next").alias("_chunk"))
            .where(F.col("_chunk").isNotNull())
        )
        oldest_first = Window.partitionBy(*key).orderBy(*order)
        heads = base.withColumn("_a", F.row_number().over(oldest_first)).where(F.col("_a") == 1)
        ahead = (
            heads.join(following, on=key)
            .drop("_chunk", "_a")
            .withColumnRenamed("_target", "_chunk")
        )
        parts.append(ahead.withColumn("_core", F.lit(False)))

    cols = base.columns + ["_core"]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p.select(*cols))

    w = Window.partitionBy(*key).orderBy(*order)
    extra = {n: c for n, c in columns(w).items()}
    if with_position:
        extra["_rank"] = F.sum(F.col("_core").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = unioned.select("*", *[c.alias(n) for n, c in extra.items()]).where(F.col("_core"))
    if with_position:
        out = (
            out.join(counts.select(*key, "_start", "_rows"), on=key)
            .withColumn("series_pos", F.col("_start") + F.col("_rank"))
            .withColumn("series_rows", F.col("_rows"))
            .drop("_start", "_rank", "_rows")
        )
    return out.drop("_chunk", "_core")


def indicator_columns(w: WindowSpec) -> dict[str, Column]:
    """The ten technical indicators over a series window `w`.

    Rolling frames count rows and accept a partial frame at the start.
    Changes are 0 on a series' first row and where the previous value is
    0; the deviation of a single close is 0. No indicator is NULL.
    """
    close, volume = F.col("close"), F.col("volume")
    prev_close = F.lag("close").over(w)
    prev_volume = F.lag("volume").over(w)

    def last(n: int) -> WindowSpec:
        return w.rowsBetween(-(n - 1), Window.currentRow)

    return {
        "price_change": F.coalesce(close - prev_close, F.lit(0.0)),
        "price_change_pct": pct_change(close, prev_close),
        "ma_5": F.avg(close).over(last(5)),
        "ma_10": F.avg(close).over(last(10)),
        "ma_20": F.avg(close).over(last(20)),
        "volatility": F.coalesce(F.stddev_samp(close).over(last(5)), F.lit(0.0)),
        "hl_spread": F.col("high") - F.col("low"),
        "oc_spread": F.abs(close - F.col("open")),
        "volume_ma": F.avg(volume).over(last(5)),
        "volume_change": pct_change(volume, prev_volume),
    }


def label_columns(w: WindowSpec) -> dict[str, Column]:
    """The next row's close, the training label."""
    return {"label": F.lead("close").over(w)}


def indicators_and_label(w: WindowSpec) -> dict[str, Column]:
    cols = indicator_columns(w)
    cols.update(label_columns(w))
    return cols


def indicators_and_dated_label(w: WindowSpec) -> dict[str, Column]:
    """As `indicators_and_label`, with the time from which the label is known."""
    return indicators_and_label(w) | {"label_ts": F.lead("ts").over(w)}
