"""Validation of posted candles, uploads and prediction requests.

All request bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest
from marketbars.schemas import RANGE_ERROR
from marketbars.sources.requests import list_elements
from tables import write_tables

T0 = dt.datetime(2025, 6, 1, 12, 0)


def candle(close=10, low=9, high=11, **extra):
    c = {"timestamp": "2025-06-01T10:00:00", "symbol": "QIRN/USDT", "open": 10, "high": high,
         "low": low, "close": close, "volume": 5}
    c.update(extra)
    return c


# Cases of the validation table: index -> (element, accepted and valid?)
CASES = [
    (candle(close=9), True),
    (candle(close=11), True),
    (candle(close=11.01), False),
    (candle(close=8.99), False),
    (candle(open=50), True),
    (candle(volume=-1), True),
    (candle(low=11, high=9), False),
    ("NAN_HIGH", False),
    (candle(close="10.5"), True),
    ({k: v for k, v in candle().items() if k != "close"}, False),
]


def _element_text(e):
    if e == "NAN_HIGH":
        return json.dumps(candle()).replace('"high": 11', '"high": NaN')
    return json.dumps(e)


def _batch_body(elements, key="data"):
    return '{"%s": [%s]}' % (key, ", ".join(_element_text(e) for e in elements))


@pytest.fixture
def uploads(spark, scratch):
    elements = [e for e, _ in CASES]
    rows = [
        ("r-batch", "/ohlcv/batch", T0, _batch_body(elements)),
        ("r-batch", "/ohlcv/batch", T0 + dt.timedelta(seconds=5), _batch_body(elements)),
        ("r-empty", "/ohlcv/batch", T0, '{"data": []}'),
        ("r-wrong", "/ohlcv/batch", T0, '{"candles": []}'),
        ("r-cut", "/ohlcv/batch", T0, '{"data": [{"timestamp": "2025-06-01T10:00'),
        ("p-good", "/predict", T0, _batch_body(elements[:2] + [candle(close=10.5)], "ohlcv_data")),
        ("p-bad", "/predict", T0, _batch_body(elements[:9], "ohlcv_data")),
        ("p-empty", "/predict", T0, '{"ohlcv_data": []}'),
        ("p-junk", "/predict", T0, "not json"),
        ("s-ok", "/ohlcv/add", T0, json.dumps(candle())),
        ("s-range", "/ohlcv/add", T0, json.dumps(candle(close=12))),
        ("s-missing", "/ohlcv/add", T0, json.dumps({"symbol": "QIRN/USDT"})),
        ("s-list", "/ohlcv/add", T0, "[1, 2]"),
    ]
    return write_tables(spark, scratch, api_requests=rows)


def test_many_posted_candles_are_read_in_little_memory():
    from marketbars.functions import jsonfields

    # Made-up candles: 400 bodies of 300 each.
    candle = {"symbol": "QIRN/USDT", "close": 0.000280671, "volume": None}
    body = json.dumps({"data": [candle] * 300})
    bodies, keys = pa.array([body, "[]", None] + [body] * 399), pa.array(["data"] * 402)
    tracemalloc.start()
    try:
        found = jsonfields._list_fields.func(bodies, keys)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30e6
    assert len(found) == 402 and found.null_count == 2
    assert [len(found[i]) for i in (0, 3, 401)] == [300] * 3
    assert found[401][299].as_py()["close"] == "0.000280671" and found[401][299].as_py()["volume"] is None


def test_only_the_end_of_a_list_is_read_where_only_that_is_wanted(spark):
    # A posted body made up for the test.
    body = '{"data": [' + ", ".join(f'{{"symbol": "S{i}", "open": {i}.50}}' for i in range(5)) + "]}"
    posted = spark.createDataFrame([("r", "/ohlcv/batch", body), ("none", "/ohlcv/batch", "{}")],
                                   "request_id string, route string, body string")
    found = list_elements(posted, as_written=True, last=2).where("request_id = 'r'").orderBy("idx").collect()
    assert [(r["n"], r["idx"], r["symbol"], r["open"]) for r in found] == [
        (5, 0, None, None), (5, 1, None, None), (5, 2, None, None), (5, 3, "S3", "3.50"), (5, 4, "S4", "4.50")]
