"""Indicators, labels and splits over per-symbol series."""

from __future__ import annotations

import math

import pytest

from compare import assert_same, rows_of_spark
from marketbars.plans import history
from tables import history_rows, write_tables


def test_chunked_windows_equal_plain_windows(spark, odd_dir, small_dir):
    # Short chunks force copies across many chunk boundaries.
    for data_dir in (odd_dir, small_dir):
        plain = history.history_features(spark, data_dir, chunk_seconds=None, with_position=True)
        for chunk in (3600, 5 * 3600, 86400):
            chunked = history.history_features(spark, data_dir, chunk_seconds=chunk,
                                               with_position=True)
            assert_same(rows_of_spark(chunked.select(*plain.columns)), rows_of_spark(plain))


def _features(spark, scratch, rows):
    folder = write_tables(spark, scratch, price_history=rows)
    return history.technical_features(spark, folder, chunk_seconds=2 * 3600).orderBy("ts")


def test_indicator_values_of_a_small_series(spark, scratch):
    closes = [10, 12, 11, 15, 15, 9, 12]
    opens = [10, 10, 12, 11, 15, 15, 9]
    highs = [11, 13, 12, 16, 15, 16, 12]
    lows = [9, 10, 10, 11, 14, 8, 9]
    volumes = [100, 150, 0, 0, 50, 100, 25]
    rows = history_rows("QIRNUSDT_ohlcv.csv", closes, opens=opens, highs=highs, lows=lows,
                        volumes=volumes, symbol="QIRN/USDT")
    got = _features(spark, scratch, rows).collect()
    expected = [
        # price_change, pct, ma_5, ma_10, volatility, hl, oc, volume_ma, volume_change
        (0, 0, 10, 10, 0, 2, 0, 100, 0),
        (2, 20, 11, 11, 1.414214, 3, 2, 125, 50),
        (-1, -8.333333, 11, 11, 1, 2, 1, 83.333333, -100),
        (4, 36.363636, 12, 12, 2.160247, 5, 4, 62.5, 0),
        (0, 0, 12.6, 12.6, 2.302173, 1, 0, 60, 0),
        (-6, -40, 12.4, 12, 2.607681, 8, 6, 60, 100),
        (3, 33.333333, 12.4, 12, 2.607681, 3, 3, 35, -75),
    ]
    names = ["price_change", "price_change_pct", "ma_5", "ma_10", "volatility", "hl_spread",
             "oc_spread", "volume_ma", "volume_change"]
    for row, want in zip(got, expected):
        for n, w in zip(names, want):
            assert math.isclose(row[n], w, abs_tol=1e-6), (n, row[n], w)
        assert row["ma_20"] == row["ma_10"]


def test_long_moving_averages(spark, scratch):
    rows = history_rows("QIRNUSDT_ohlcv.csv", list(range(1, 26)), symbol=None)
    last = _features(spark, scratch, rows).collect()[-1]
    assert last["symbol"] == "QIRN/USDT"
    assert (last["ma_5"], last["ma_10"], last["ma_20"]) == (23, 20.5, 15.5)


def test_labels_and_split(spark, scratch):
    closes = [10, 12, 11, 15, 15, 9, 12]
    # A second symbol interleaved in time must change nothing.
    rows = history_rows("QIRNUSDT_ohlcv.csv", closes, symbol="QIRN/USDT")
    rows += history_rows("VOXLUSDT_ohlcv.csv", [5, 6, 7], symbol="VOXL/USDT")
    folder = write_tables(spark, scratch, price_history=rows)
    labelled = history.labelled_rows(spark, folder, chunk_seconds=3600).where(
        "symbol = 'QIRN/USDT'").orderBy("ts").collect()
    assert [r["label"] for r in labelled] == [12, 11, 15, 15, 9, 12]
    assert [r["split"] for r in labelled] == ["train"] * 4 + ["test"] * 2


def test_later_rows_never_change_earlier_features(spark, scratch):
    closes = [float(x) for x in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4,
                                 6, 2, 6, 4, 3, 3]]
    full = _features(spark, scratch, history_rows("QIRNUSDT_ohlcv.csv", closes)).collect()
    folder2 = scratch + "/cut"
    cut = _features(spark, folder2, history_rows("QIRNUSDT_ohlcv.csv", closes[:15])).collect()
    for a, b in zip(full, cut):
        assert a == b


def test_unparseable_lines_are_dropped(spark, scratch):
    # Made-up dirty lines: a blank number, NaN, an out-of-range number, junk time.
    rows = [
        ("QIRNUSDT_ohlcv.csv", 2, "2025-06-01T00:00:00", None, "1", "2", "0.5", "1.5", " 10 "),
        ("QIRNUSDT_ohlcv.csv", 3, "2025-06-01T01:00:00Z", None, "1", "2", "0.5", "", "10"),
        ("QIRNUSDT_ohlcv.csv", 4, "2025-06-01T02:00:00", None, "1", "NaN", "0.5", "1.5", "10"),
        ("QIRNUSDT_ohlcv.csv", 5, "2025-06-01T03:00:00", None, "1", "2", "0.5", "1e400", "10"),
        ("QIRNUSDT_ohlcv.csv", 6, "n/a", None, "1", "2", "0.5", "1.5", "10"),
        ("QIRNUSDT_ohlcv.csv", 7, "2025-06-01T05:00:00Z", "QIRN/USDT", "1", "2", "0.5", "1.5", "n/a"),
        ("QIRNUSDT_ohlcv.csv", 8, "2025-06-01T06:00:00Z", "QIRN/USDT", "1", "2", "0.5", "1.5", "7"),
    ]
    folder = write_tables(spark, scratch, price_history=rows)
    got = history.read_history_csv(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [2, 8]
    assert got[0]["volume"] == 10.0 and got[0]["symbol"] == "QIRN/USDT"


@pytest.mark.parametrize("chunk", [None, 3600])
def test_every_row_keeps_one_feature_row(spark, odd_dir, chunk):
    feats = history.history_features(spark, odd_dir, chunk_seconds=chunk)
    assert feats.count() == history.read_history_csv(spark, odd_dir).count()


def test_history_files_bind_columns_by_name(spark, scratch):
    from marketbars.sources.history import read_history_files, typed_history
    folder = scratch + "/csv"
    import os
    os.makedirs(folder)
    # Made-up history files: one with reordered columns, one without symbol.
    with open(os.path.join(folder, "QIRNUSDT_ohlcv.csv"), "w") as fh:
        fh.write("close,timestamp,volume,symbol,open,high,low\n")
        fh.write("1.5,2025-06-01T00:00:00,10,QIRN/USDT,1,2,0.5\n")
        fh.write("1.6,2025-06-01T01:00:00Z,11,QIRN/USDT,1.5,1.7,1.4\n")
    with open(os.path.join(folder, "VOXLUSDT_ohlcv.csv"), "w") as fh:
        fh.write("timestamp,open,high,low,close,volume\n")
        fh.write("2025-06-01T00:00:00,3,4,2,3.5,7\n")
        fh.write("2025-06-01T01:00:00,3,4,2,n/a,7\n")
    rows = typed_history(read_history_files(spark, folder)).orderBy("symbol", "ts").collect()
    assert [(r["symbol"], r["close"], r["volume"]) for r in rows] == [
        ("QIRN/USDT", 1.5, 10.0), ("QIRN/USDT", 1.6, 11.0), ("VOXL/USDT", 3.5, 7.0)]
