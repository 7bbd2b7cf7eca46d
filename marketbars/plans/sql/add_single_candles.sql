-- add_single_candles: DuckDB statement of the rows the query returns.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, route, body FROM api_requests
    WHERE route = '/ohlcv/add' ORDER BY request_id, received_at
), doc AS (
    SELECT request_id,
           CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS e
    FROM req
), texts AS (
    SELECT request_id, e,
           json_extract_string(e, '$.timestamp') AS "timestamp",
           json_extract_string(e, '$.symbol') AS symbol,
           json_extract_string(e, '$.open') AS open_t,
           json_extract_string(e, '$.high') AS high_t,
           json_extract_string(e, '$.low') AS low_t,
           json_extract_string(e, '$.close') AS close_t,
           json_extract_string(e, '$.volume') AS volume_t
    FROM doc
), parsed AS (
    SELECT *,
           CASE WHEN regexp_matches("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || ':' || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ':' || coalesce(nullif(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7) IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 5, 2) AS INTEGER)) END AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(trim(open_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open_t) AS DOUBLE)) THEN TRY_CAST(trim(open_t) AS DOUBLE) END AS open_d, CASE WHEN regexp_full_match(trim(high_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(high_t) AS DOUBLE)) THEN TRY_CAST(trim(high_t) AS DOUBLE) END AS high_d, CASE WHEN regexp_full_match(trim(low_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(low_t) AS DOUBLE)) THEN TRY_CAST(trim(low_t) AS DOUBLE) END AS low_d,
           CASE WHEN regexp_full_match(trim(close_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close_t) AS DOUBLE)) THEN TRY_CAST(trim(close_t) AS DOUBLE) END AS close_d, CASE WHEN regexp_full_match(trim(volume_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(volume_t) AS DOUBLE)) THEN TRY_CAST(trim(volume_t) AS DOUBLE) END AS volume_d
    FROM texts
), checked AS (
    SELECT *, CASE WHEN e IS NULL THEN 'Body is not a JSON candle object'
                   ELSE coalesce(coalesce(
               CASE WHEN "timestamp" IS NULL THEN 'Missing field: timestamp' END,
               CASE WHEN symbol IS NULL THEN 'Missing field: symbol' END,
               CASE WHEN open_t IS NULL THEN 'Missing field: open' END,
               CASE WHEN high_t IS NULL THEN 'Missing field: high' END,
               CASE WHEN low_t IS NULL THEN 'Missing field: low' END,
               CASE WHEN close_t IS NULL THEN 'Missing field: close' END,
               CASE WHEN volume_t IS NULL THEN 'Missing field: volume' END,
               CASE WHEN ts IS NULL THEN 'Invalid timestamp' END,
               CASE WHEN open_d IS NULL THEN 'Invalid number: open' END,
               CASE WHEN high_d IS NULL THEN 'Invalid number: high' END,
               CASE WHEN low_d IS NULL THEN 'Invalid number: low' END,
               CASE WHEN close_d IS NULL THEN 'Invalid number: close' END,
               CASE WHEN volume_d IS NULL THEN 'Invalid number: volume' END), CASE WHEN NOT (close_d BETWEEN low_d AND high_d)
                        THEN 'Close price must be between low and high prices' END) END AS error
    FROM parsed
)
SELECT request_id, symbol, error IS NULL AS accepted, error FROM checked
