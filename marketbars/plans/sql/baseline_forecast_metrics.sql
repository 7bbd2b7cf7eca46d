-- baseline_forecast_metrics: DuckDB statement of the rows the query returns.
WITH typed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_matches(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || ':' || regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ':' || coalesce(nullif(regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7) IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(trim("timestamp"), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 5, 2) AS INTEGER)) END AS BIGINT)) END AS ts,
           coalesce(symbol, regexp_replace(regexp_extract(file_name, '([^/]*)_ohlcv\.csv$', 1), '([A-Za-z0-9])USDT$', '\1/USDT')) AS symbol,
           CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(high) AS DOUBLE)) THEN TRY_CAST(trim(high) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(low) AS DOUBLE)) THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(volume) AS DOUBLE)) THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume
    FROM price_history
), hist AS (
    SELECT * FROM typed
    WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL
), feats AS (
    SELECT file_name, line_no, symbol, ts, open, high, low, close, volume,
           close - lag(close) OVER w AS _dc,
           CASE WHEN lag(close) OVER w IS NULL OR lag(close) OVER w = 0 THEN 0
                ELSE (close / lag(close) OVER w - 1) * 100 END AS price_change_pct,
           avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
           avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
           avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
           coalesce(stddev_samp(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS volatility,
           high - low AS hl_spread,
           abs(close - open) AS oc_spread,
           avg(volume) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volume_ma,
           CASE WHEN lag(volume) OVER w IS NULL OR lag(volume) OVER w = 0 THEN 0
                ELSE (volume / lag(volume) OVER w - 1) * 100 END AS volume_change,
           lead(close) OVER w AS label,
           row_number() OVER w AS series_pos,
           count(*) OVER (PARTITION BY symbol) AS series_rows
    FROM hist
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, file_name, line_no)
), f AS (
    SELECT * EXCLUDE (_dc), coalesce(_dc, 0) AS price_change FROM feats
), labelled AS (
    SELECT *, CASE WHEN series_pos <= floor((series_rows - 1) * 0.8) THEN 'train' ELSE 'test' END AS split
    FROM f WHERE label IS NOT NULL
)
SELECT symbol, split, count(*) AS rows,
       CASE WHEN var_pop(label) = 0 THEN NULL
            ELSE 1 - sum((label - ma_5) * (label - ma_5)) / (var_pop(label) * count(*)) END AS r2,
       avg(abs(label - ma_5)) AS mae
FROM labelled GROUP BY symbol, split
