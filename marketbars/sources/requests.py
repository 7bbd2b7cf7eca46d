"""The ingest service's request log (`api_requests`).

Routes: `/ohlcv/add` and `/predict/single` post one candle object,
`/ohlcv/batch` posts `{"data": [candles]}` and `/predict` posts
`{"ohlcv_data": [candles]}`. Retries repeat a `request_id` with the same
body, so every job handles each request id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.jsonfields import STRICT, candle_list, is_object
from marketbars.schemas import WIRE_FIELDS

# Every wire field is read as text; typing happens in `type_candles`.
WIRE_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in WIRE_FIELDS)

ADD = "/ohlcv/add"
BATCH = "/ohlcv/batch"
PREDICT = "/predict"
PREDICT_SINGLE = "/predict/single"

# The list key of each route that posts a list of candles.
LIST_KEYS = {BATCH: "data", PREDICT: "ohlcv_data"}

ELEMENT_COLUMNS = ["request_id", "route", "idx", *WIRE_FIELDS]


def requests_once(requests: DataFrame, *routes: str) -> DataFrame:
    """Requests on `routes`, one row per request id.

    Copies of a request (retries and double landings) carry the same body,
    so any one of them stands for it. The result stays hash-partitioned by
    `request_id` for the per-request aggregates that follow.
    """
    return (
        requests.where(F.col("route").isin(*routes))
        .select("request_id", "route", "body", "received_at")
        .dropDuplicates(["request_id"])
    )


CANDLE_STRUCT = "struct<" + ", ".join(f"`{f}`: string" for f in WIRE_FIELDS) + ">"


def _single(body) -> F.Column:
    """A one-element candle array when `body` is one JSON object, else NULL."""
    c = F.from_json(body, WIRE_TEXT_SCHEMA + ", `_corrupt` string",
                    {"columnNameOfCorruptRecord": "_corrupt", **STRICT})
    readable = c.isNotNull() & c["_corrupt"].isNull() & is_object(body)
    fields = F.struct(*[c[f].alias(f) for f in WIRE_FIELDS])
    return F.when(F.coalesce(readable, F.lit(False)), F.array(fields))


def candle_items(body, route) -> F.Column:
    """The posted candles of a request as `array<struct<seven string fields>>`,
    parsed in the JVM.

    `/ohlcv/batch` and `/predict` bodies give the elements of their list
    (NULL when the body holds no list under its key); single-candle routes
    give the body itself when it is a JSON object. A list is parsed straight
    into candle structs; only when that fails (an element that is not an
    object spoils the whole list for the reader) is it read element by
    element, so such elements give all-NULL fields and the rest still count.
    Numbers are re-rendered by the JSON reader but keep their double value.
    """
    lists = F.from_json(body, f"`data` array<{CANDLE_STRUCT}>, `ohlcv_data` array<{CANDLE_STRUCT}>", STRICT)
    texts = F.from_json(body, "`data` array<string>, `ohlcv_data` array<string>", STRICT)

    def list_under(key: str) -> F.Column:
        one_by_one = F.transform(texts[key], lambda item: F.from_json(item, CANDLE_STRUCT))
        return F.when(is_object(body), F.coalesce(lists[key], one_by_one))

    return (
        F.when(route == BATCH, list_under("data"))
        .when(route == PREDICT, list_under("ohlcv_data"))
        .otherwise(_single(body))
    )


def list_elements(requests: DataFrame, as_written: bool = False, last: int | None = None) -> DataFrame:
    """One row per posted list element with its 0-based `idx` and the seven
    wire fields as text (NULL when missing or null).

    A request whose list is missing, empty or unreadable keeps one row with
    `idx` and every field NULL. `n` is the list length (NULL when there is
    no list). By default the JSON is parsed in the JVM, which re-renders
    numbers (`2.80671E-4`); `as_written=True` keeps each number's posted
    text with an Arrow-batched helper, for outputs that show it. With `last`,
    that helper reads only so many elements at the end of each list; the
    fields of the others are NULL.
    """
    if as_written:
        key = F.when(F.col("route") == BATCH, F.lit(LIST_KEYS[BATCH])).otherwise(
            F.lit(LIST_KEYS[PREDICT]))
        items = candle_list(F.col("body"), key, last)
        fields = [F.col(f"c.{f}").alias(f) for f in WIRE_FIELDS]
    else:
        items = candle_items(F.col("body"), F.col("route"))
        fields = [F.col(f"c.{f}").alias(f) for f in WIRE_FIELDS]
    return (
        requests.select("request_id", "route", items.alias("items"))
        .select("request_id", "route", F.size("items").alias("_n"),
                F.col("items").isNotNull().alias("has_list"),
                F.posexplode_outer("items").alias("idx", "c"))
        .select("request_id", "route", F.when(F.col("has_list"), F.col("_n")).alias("n"),
                "has_list", "idx", *fields)
    )


def single_candles(requests: DataFrame) -> DataFrame:
    """One row per single-candle request: `idx` 0, the seven fields as text,
    and `json_object` telling whether the body is a JSON object."""
    items = _single(F.col("body"))
    return requests.select(
        "request_id", "route", F.lit(0).alias("idx"),
        items.isNotNull().alias("json_object"),
        *[items[0][f].alias(f) for f in WIRE_FIELDS])
