-- relay_clean_candles: DuckDB statement of the rows the query returns.
SELECT DISTINCT ts, symbol, open, high, low, close, volume FROM {filter_valid}
