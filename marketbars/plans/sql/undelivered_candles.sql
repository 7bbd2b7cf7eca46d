-- undelivered_candles: DuckDB statement of the rows the query returns.
WITH posted AS {stream_ingest}, arrived AS {decode_candle_stream}
SELECT * FROM posted p WHERE NOT EXISTS (
    SELECT 1 FROM arrived a
    WHERE a.ts = p.ts AND a.symbol = p.symbol AND a.open = p.open AND a.high = p.high
      AND a.low = p.low AND a.close = p.close AND a.volume = p.volume)
