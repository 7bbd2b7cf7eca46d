"""Typing and validation of posted and published candles.

A candle is *accepted* when its seven wire fields are present, the five
numbers (JSON numbers or numeric text) are finite and the timestamp is an
ISO date-time. It is *valid* when also `low <= close <= high`, bounds
inclusive; open and volume are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions.columns import finite_double, parse_iso_utc

TYPED_COLUMNS = ["ts", "symbol", "open", "high", "low", "close", "volume"]


def type_candles(df: DataFrame, object_flag: str | None = "json_object") -> DataFrame:
    """Wire fields as text -> typed candle columns plus `schema_ok` and `schema_error`.

    Typed values are set only on accepted rows; `symbol` keeps the text as
    given on every row. Other columns pass through. Each field is parsed
    once; the checks read the parsed values.
    """
    passthrough = [c for c in df.columns if c not in schemas.WIRE_FIELDS]
    parsed = df.select(
        *passthrough,
        *[F.col(f).isNull().alias(f"_missing_{f}") for f in schemas.WIRE_FIELDS],
        parse_iso_utc("timestamp").alias("_ts"),
        F.col("symbol"),
        *[finite_double(f).alias(f"_{f}") for f in schemas.NUMBER_FIELDS],
    )
    checks = []
    if object_flag:
        checks.append(F.when(~F.col(object_flag), F.lit("Body is not a JSON candle object")))
    checks += [F.when(F.col(f"_missing_{f}"), F.lit(f"Missing field: {f}"))
               for f in schemas.WIRE_FIELDS]
    checks.append(F.when(F.col("_ts").isNull(), F.lit("Invalid timestamp")))
    checks += [F.when(F.col(f"_{f}").isNull(), F.lit(f"Invalid number: {f}"))
               for f in schemas.NUMBER_FIELDS]
    err = F.coalesce(*checks)
    with_err = parsed.withColumn("schema_error", err)
    ok = F.col("schema_error").isNull()
    return with_err.select(
        *passthrough,
        ok.alias("schema_ok"),
        "schema_error",
        F.when(ok, F.col("_ts")).alias("ts"),
        F.col("symbol"),
        *[F.when(ok, F.col(f"_{f}")).alias(f) for f in schemas.NUMBER_FIELDS],
    )


def within_range() -> Column:
    """`low <= close <= high` on finite typed prices."""
    return F.col("close").between(F.col("low"), F.col("high"))


def candle_error() -> Column:
    """The failure of a typed candle: its schema error, else the range error."""
    return F.coalesce(
        F.col("schema_error"),
        F.when(~within_range(), F.lit(schemas.RANGE_ERROR)),
    )


def filter_valid(candles: DataFrame) -> DataFrame:
    """Typed candles with close in [low, high]. NULL or NaN prices never pass."""
    return candles.where(within_range() & ~F.isnan("close") & ~F.isnan("low") & ~F.isnan("high"))


def check_bounds(
    candles: DataFrame,
    min_price: float = schemas.MIN_PRICE,
    max_price: float = schemas.MAX_PRICE,
    min_volume: float = schemas.MIN_VOLUME,
) -> DataFrame:
    """Add `in_bounds`: volume at least `min_volume` and all four prices in
    [`min_price`, `max_price`], bounds inclusive."""
    prices = [F.col(p) for p in schemas.PRICE_FIELDS]
    ok = (
        (F.col("volume") >= min_volume)
        & (F.least(*prices) >= min_price)
        & (F.greatest(*prices) <= max_price)
    )
    return candles.withColumn("in_bounds", F.coalesce(ok, F.lit(False)))


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """`df.where(condition)`, parsing each row's fields once.

    Catalyst pushes a filter below the projection that computes its inputs
    and inlines their expressions, so a filter on parsed JSON or text would
    parse again for every use. The filter reads a cheap
    non-deterministic column of that projection, which keeps it above; the
    projection then parses once with shared subexpressions.
    """
    marked = df.withColumn("_task", F.spark_partition_id())
    return marked.where(condition & (F.col("_task") >= 0)).drop("_task")
