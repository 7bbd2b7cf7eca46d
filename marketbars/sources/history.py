"""Hourly history files (`{exchange_symbol}_ohlcv.csv`).

The landed table holds the CSV text one line per row: `file_name`,
`line_no` and the fields `timestamp, symbol, open, high, low, close,
volume` as text, bound by name. Reading CSV files directly goes through
`read_history_files`, which yields the same line table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import display_symbol, finite_double, parse_iso_utc
from marketbars.operators.validation import where_parsed
from marketbars.schemas import NUMBER_FIELDS

FILE_SUFFIX = "_ohlcv.csv"
HISTORY_COLUMNS = ["file_name", "line_no", "ts", "symbol", "open", "high", "low", "close",
                   "volume"]
# Series order within a symbol: candle time, then file, then line.
SERIES_ORDER = ["ts", "file_name", "line_no"]


def symbol_of_file(file_name) -> F.Column:
    """`QIRNUSDT_ohlcv.csv` -> `QIRN/USDT`."""
    base = F.regexp_extract(F.element_at(F.split(file_name, "/"), -1), r"^(.*)_ohlcv\.csv$", 1)
    return display_symbol(base)


def typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its typed candle and `loaded`: whether its time parses
    and its five numbers (blanks trimmed) are finite doubles. A missing
    symbol is that of the file's name; `keep` columns pass through."""
    typed = lines.select(
        "file_name", "line_no", *keep,
        parse_iso_utc(F.trim(F.col("timestamp"))).alias("ts"),
        F.coalesce(F.col("symbol"), symbol_of_file(F.col("file_name"))).alias("symbol"),
        *[finite_double(f).alias(f) for f in NUMBER_FIELDS],
    )
    ok = F.col("ts").isNotNull()
    for f in NUMBER_FIELDS:
        ok = ok & F.col(f).isNotNull()
    return typed.withColumn("loaded", ok)


def typed_history(lines: DataFrame) -> DataFrame:
    """The candles of the lines that load; other lines give no row. Repeated
    lines stay."""
    return where_parsed(typed_lines(lines), F.col("loaded")).drop("loaded")


def read_history_files(spark: SparkSession, path: str, sep: str = ",", quote: str = '"',
                       encoding: str = "UTF-8") -> DataFrame:
    """History CSV files under `path` as a line table, columns bound by name.

    Spark's CSV reader takes the header of one file and binds the others by
    position, so files are read without a header here: the first line of
    each file is joined back to its other lines, and every field is looked
    up by its name in that header. Columns may be in any order, missing or
    many. Quoted fields may hold line breaks; for that a file is read by one
    task, which suits files of one pair each. `line_no` rises along a file
    but is not the line's number in the text.
    """
    lines = spark.read.option("encoding", encoding).text(path)
    fields_in = F.size(F.split("value", re.escape(sep)))
    width, widest = lines.agg(
        F.max(F.when(F.col("value").contains("timestamp"), fields_in)), F.max(fields_in)).first()
    names = [f"_c{i}" for i in range(width or 1)]
    raw = (spark.read.schema(", ".join(f"{n} string" for n in names))
           .options(header=False, sep=sep, quote=quote, escape=quote, encoding=encoding,
                    multiLine=True, maxColumns=(widest or 1) + 1)
           .csv(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.monotonically_increasing_id().alias("line_no"), F.array(*names).alias("fields")))
    headers = raw.groupBy("file_name").agg(
        F.min("line_no").alias("_first"),
        F.transform(F.min_by("fields", "line_no"), F.trim).alias("header"))
    rows = raw.join(headers, "file_name").where(F.col("line_no") > F.col("_first"))

    def field(name: str):
        pos = F.array_position("header", name).cast("int")
        return F.when(pos > 0, F.try_element_at("fields", pos))

    return rows.select("file_name", "line_no",
                       *[field(c).alias(c) for c in ["timestamp", "symbol", *NUMBER_FIELDS]])
