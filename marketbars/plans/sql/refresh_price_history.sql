-- refresh_price_history: DuckDB statement of the rows the query returns.
WITH merged AS {upsert_candle_history}, lines AS {read_history_csv}, candles AS (
    SELECT symbol, ts, open, high, low, close, volume, 'exchange' AS source, 1 AS rank, '' AS file_name, 0 AS line_no
    FROM merged WHERE interval = '1h' AND fetched_at >= ts + INTERVAL 1 HOUR
    UNION ALL
    SELECT symbol, ts, open, high, low, close, volume, 'file', 0, file_name, line_no FROM lines
)
SELECT DISTINCT ON (symbol, ts) symbol, ts, open, high, low, close, volume, source
FROM candles ORDER BY symbol, ts, rank DESC, file_name DESC, line_no DESC
