"""Column functions: symbols, times, numbers, signals, rounding and text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketbars.functions import columns as C


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


def test_display_symbol(spark):
    cases = {"QIRNUSDT": "QIRN/USDT", "QIRN/USDT": "QIRN/USDT", "AA10USDT": "AA10/USDT",
             "USDT": "USDT", "AVAX": "AVAX", "USDTTRY": "USDTTRY", "qirnusdt": "qirnusdt",
             "X1USDTUSDT": "X1USDT/USDT"}
    for given, want in cases.items():
        once = _one(spark, C.display_symbol, given)
        assert once == want
        assert _one(spark, C.display_symbol, once) == once


def test_iso_times(spark):
    utc = dt.datetime
    cases = {
        "2025-06-02T04:15": utc(2025, 6, 2, 4, 15),
        "2025-06-02 06:00:00": utc(2025, 6, 2, 6, 0),
        "2025-06-07T14:00:00Z": utc(2025, 6, 7, 14, 0),
        "2025-06-02T04:15Z": utc(2025, 6, 2, 4, 15),
        "2025-06-07T11:45:00+02:00": utc(2025, 6, 7, 9, 45),
        "2025-06-07T11:45:00-01:30": utc(2025, 6, 7, 13, 15),
        "2025-06-14T05:00:00.250": utc(2025, 6, 14, 5, 0, 0, 250000),
        "n/a": None, "2025-06-02": None, "2025-02-30T00:00:00": None,
        "2025-6-2T04:15:00": None, " 2025-06-02T04:15:00": None,
    }
    for text, want in cases.items():
        assert _one(spark, C.parse_iso_utc, text) == want, text


def test_finite_numbers(spark):
    cases = {"1.5": 1.5, " 1.5 ": 1.5, "-4.05E-5": -4.05e-5, ".5": 0.5, "1e400": None,
             "NaN": None, "Infinity": None, "n/a": None, "": None, "1.5d": None, "0x10": None,
             "12345678901234567890": 1.2345678901234567e19}
    for text, want in cases.items():
        assert _one(spark, C.finite_double, text) == want, text


def test_signal_thresholds(spark):
    rows = [(1000.0, float(p)) for p in [1011, 1010, 1003.01, 1003, 1000, 997, 996, 990, 989]]
    rows.append((0.0, 5.0))
    df = spark.createDataFrame(rows, "cur double, pred double")
    change = C.expected_change_pct("cur", "pred")
    got = [r[0] for r in df.select(C.trading_signal(change)).collect()]
    assert got == ["STRONG BUY", "BUY", "BUY", "HOLD", "HOLD", "HOLD", "SELL", "SELL",
                   "STRONG SELL", None]


def test_rounding_and_report_text(spark):
    assert _one(spark, C.round_half_up, 2.675, "v double") == 2.68
    assert _one(spark, C.money_text, 42100.25, "v double") == "$42,100.25"
    assert _one(spark, C.money_text, 0.000004, "v double") == "$0.00"
    assert _one(spark, C.signed_percent_text, 0.4712, "v double") == "+0.47%"
    assert _one(spark, C.signed_percent_text, -1.005, "v double") == "-1.01%"
    assert _one(spark, C.money_text, None, "v double") is None


def test_epoch_ms_to_iso(spark):
    assert _one(spark, C.epoch_ms_to_iso, 1704067200999, "v bigint") == "2024-01-01T00:00:00"
