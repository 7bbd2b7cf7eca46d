-- display_symbol: DuckDB statement of the rows the query returns.
SELECT DISTINCT exchange_symbol,
       regexp_replace(exchange_symbol, '([A-Za-z0-9])USDT$', '\1/USDT') AS symbol
FROM kline_responses
