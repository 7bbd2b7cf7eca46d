-- candle_counts: DuckDB statement of the rows the query returns.
WITH resp AS (
    SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id
), parsed AS (
    SELECT response_id, exchange_symbol, interval, fetched_at, status_code,
           CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CAST(json_extract(body, '$[*]') AS JSON[]) END AS ks
    FROM resp
), checked AS (
    SELECT *,
      CASE WHEN status_code <> 200 THEN 'http_' || CAST(status_code AS VARCHAR)
           WHEN ks IS NULL THEN 'malformed'
           WHEN len(ks) = 0 THEN 'empty'
           WHEN NOT list_bool_and(list_transform(ks, lambda k:
                coalesce(json_type(k) = 'ARRAY' AND json_array_length(k) >= 8
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[0]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE) END) IS NOT NULL
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[1]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[1]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[1]')) AS DOUBLE) END) IS NOT NULL
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[2]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[2]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[2]')) AS DOUBLE) END) IS NOT NULL
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[3]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[3]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[3]')) AS DOUBLE) END) IS NOT NULL
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[4]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[4]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[4]')) AS DOUBLE) END) IS NOT NULL
                AND (CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[7]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[7]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[7]')) AS DOUBLE) END) IS NOT NULL, false)))
             THEN 'malformed'
           ELSE 'ok' END AS outcome
    FROM parsed
), exploded AS (
    SELECT response_id, exchange_symbol, interval, fetched_at,
           CAST(i - 1 AS INTEGER) AS idx, ks[i] AS k
    FROM checked, range(1, len(ks) + 1) AS r(i)
    WHERE outcome = 'ok'
), klines AS (
    SELECT response_id, idx,
           make_timestamp(CAST(CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[0]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE) END AS BIGINT) * 1000) AS ts,
           regexp_replace(exchange_symbol, '([A-Za-z0-9])USDT$', '\1/USDT') AS symbol,
           CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[1]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[1]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[1]')) AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[2]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[2]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[2]')) AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[3]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[3]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[3]')) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[4]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[4]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[4]')) AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[7]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[7]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[7]')) AS DOUBLE) END AS volume,
           CAST(CASE WHEN regexp_full_match(trim(json_extract_string(k, '$[0]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE)) THEN TRY_CAST(trim(json_extract_string(k, '$[0]')) AS DOUBLE) END AS BIGINT) AS open_ms,
           interval, CAST(fetched_at AS TIMESTAMP) AS fetched_at
    FROM exploded
)
SELECT symbol, count(*) AS candles FROM klines GROUP BY ROLLUP (symbol)
