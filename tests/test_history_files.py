"""History files are imported whole and exported unchanged."""

from __future__ import annotations

import datetime as dt
import os

from marketbars.plans import history
from tables import history_rows, write_tables


def test_import_counts_every_line_and_sets_bad_ones_aside(spark, scratch):
    # Made-up history files: reordered and extra columns, no symbol, quoted line breaks, bad lines.
    files = {
        "AUSDT_ohlcv.csv": 'note,close,timestamp,volume,symbol,open,high,low\n'
                           '"two\nlines, one field",1.5,2025-06-01T00:00:00,10,A/USDT,1,2,0.5\n'
                           ',1.6,2025-06-01T01:00:00Z, 11 ,A/USDT,1.5,1.7,1.4\n'
                           ',1.6,2025-06-01T01:00:00Z, 11 ,A/USDT,1.5,1.7,1.4\n'
                           ',n/a,2025-06-01T02:00:00,11,A/USDT,1.5,1.7,1.4\n'
                           'note,close,timestamp,volume,symbol,open,high,low\n',
        "BUSDT_ohlcv.csv": "timestamp,open,high,low,close,volume\n2025-06-01T00:00:00,3,4,2,3.5,7,extra,extra\n"
                           "2025-06-01T01:00:00,3\n",
        "CUSDT_ohlcv.csv": "timestamp,symbol,open,high,low,close,volume\nnever,C,1,1,1,1,1e999\n",
    }
    os.makedirs(f"{scratch}/in")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    report = history.import_history_files(spark, f"{scratch}/in", f"{scratch}/out").orderBy("file_name")
    one, two = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1, 1)
    assert [tuple(r) for r in report.collect()] == [
        ("AUSDT_ohlcv.csv", 5, 3, 2, one, two), ("BUSDT_ohlcv.csv", 2, 1, 1, one, one),
        ("CUSDT_ohlcv.csv", 1, 0, 1, None, None)]
    candles = spark.read.parquet(f"{scratch}/out/candles").where("file_name = 'BUSDT_ohlcv.csv'").first()
    assert (candles["symbol"], candles["close"], candles["volume"]) == ("B/USDT", 3.5, 7.0)
    bad = spark.read.parquet(f"{scratch}/out/quarantine").where("file_name = 'CUSDT_ohlcv.csv'").first()
    assert (bad["timestamp"], bad["volume"]) == ("never", "1e999")


def test_exported_symbols_come_back_as_they_were(spark, scratch):
    symbols = [" A/USDT ", "A\nB", "A\r\nB", 'say "A"', "\\N", "a,b", "", "\\", '\\"', "QIRN/USDT", "'", "\t"]
    rows = [row for i, s in enumerate(symbols)
            for row in history_rows(f"F{i}_ohlcv.csv", [1.0, 2.0, 3.0], symbol=s)]
    folder = write_tables(spark, scratch, price_history=rows)
    out = f"{scratch}/csv"
    got = history.export_history_by_symbol(spark, folder, out)
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, history.read_history_csv(spark, folder).collect()))
    for pair in os.listdir(out):
        if pair.startswith("pair="):
            assert len([f for f in os.listdir(f"{out}/{pair}") if f.endswith(".csv")]) == 1
