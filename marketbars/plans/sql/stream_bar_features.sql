-- stream_bar_features: DuckDB statement of the rows the query returns.
WITH bars AS {hourly_bars_from_stream}
SELECT symbol, ts, open, high, low, close, volume,
       coalesce(close - lag(close) OVER w, 0) AS price_change,
       coalesce((close / nullif(lag(close) OVER w, 0) - 1) * 100, 0) AS price_change_pct,
       avg(close) OVER (w ROWS 4 PRECEDING) AS ma_5,
       avg(close) OVER (w ROWS 9 PRECEDING) AS ma_10,
       avg(close) OVER (w ROWS 19 PRECEDING) AS ma_20,
       coalesce(stddev_samp(close) OVER (w ROWS 4 PRECEDING), 0) AS volatility,
       high - low AS hl_spread, abs(close - open) AS oc_spread,
       avg(volume) OVER (w ROWS 4 PRECEDING) AS volume_ma,
       coalesce((volume / nullif(lag(volume) OVER w, 0) - 1) * 100, 0) AS volume_change
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
