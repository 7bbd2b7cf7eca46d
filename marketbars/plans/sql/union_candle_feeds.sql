-- union_candle_feeds: DuckDB statement of the rows the query returns.
SELECT 'exchange' AS feed, CAST(response_id AS VARCHAR) || ':' || CAST(idx AS VARCHAR) AS source_id,
       ts, symbol, open, high, low, close, volume
FROM (WITH resp AS (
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
SELECT response_id, idx, ts, symbol, open, high, low, close, volume FROM klines) AS exchange_feed
UNION ALL
SELECT 'upload', request_id || ':' || CAST(idx AS VARCHAR), ts, symbol, open, high, low, close, volume
FROM (WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, route, body FROM api_requests
    WHERE route IN ('/ohlcv/add', '/ohlcv/batch') ORDER BY request_id, received_at
), doc AS (
    SELECT request_id, route,
           CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS j
    FROM req
), lists AS (
    SELECT request_id,
           CASE WHEN route = '/ohlcv/add' THEN (CASE WHEN j IS NOT NULL THEN [CAST(j AS JSON)] END)
                WHEN json_type(j, '$.data') = 'ARRAY' THEN CAST(json_extract(j, '$.data[*]') AS JSON[]) END AS items
    FROM doc
), texts AS (
    SELECT request_id, CAST(i - 1 AS INTEGER) AS idx,
           json_extract_string(items[i], '$.timestamp') AS "timestamp",
           json_extract_string(items[i], '$.symbol') AS symbol,
           json_extract_string(items[i], '$.open') AS open_t,
           json_extract_string(items[i], '$.high') AS high_t,
           json_extract_string(items[i], '$.low') AS low_t,
           json_extract_string(items[i], '$.close') AS close_t,
           json_extract_string(items[i], '$.volume') AS volume_t
    FROM lists, range(1, len(items) + 1) AS r(i) WHERE items IS NOT NULL
), parsed AS (
    SELECT *,
           CASE WHEN regexp_matches("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || ':' || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ':' || coalesce(nullif(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7) IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract("timestamp", '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 5, 2) AS INTEGER)) END AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(trim(open_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(open_t) AS DOUBLE)) THEN TRY_CAST(trim(open_t) AS DOUBLE) END AS open_d, CASE WHEN regexp_full_match(trim(high_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(high_t) AS DOUBLE)) THEN TRY_CAST(trim(high_t) AS DOUBLE) END AS high_d, CASE WHEN regexp_full_match(trim(low_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(low_t) AS DOUBLE)) THEN TRY_CAST(trim(low_t) AS DOUBLE) END AS low_d,
           CASE WHEN regexp_full_match(trim(close_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close_t) AS DOUBLE)) THEN TRY_CAST(trim(close_t) AS DOUBLE) END AS close_d, CASE WHEN regexp_full_match(trim(volume_t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(volume_t) AS DOUBLE)) THEN TRY_CAST(trim(volume_t) AS DOUBLE) END AS volume_d
    FROM texts
), valid AS (
    SELECT request_id, idx, ts, symbol, open_d AS open, high_d AS high, low_d AS low, close_d AS close, volume_d AS volume
    FROM parsed
    WHERE coalesce(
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
               CASE WHEN volume_d IS NULL THEN 'Invalid number: volume' END) IS NULL AND close_d BETWEEN low_d AND high_d
)
SELECT * FROM valid) AS upload_feed
UNION ALL
SELECT 'topic', CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR), ts, symbol, open, high, low, close, volume
FROM (WITH msg_text AS (
    SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS broker_ts,
           try(decode(value)) AS txt
    FROM candle_messages
), msg AS (
    SELECT "partition", "offset", broker_ts,
           CASE WHEN (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT' THEN txt END AS j
    FROM msg_text
), fields AS (
    SELECT "partition", "offset", broker_ts, j,
           json_extract_string(j, '$.timestamp') AS t_txt,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.open') AS o_txt,
           json_extract_string(j, '$.high') AS h_txt,
           json_extract_string(j, '$.low') AS l_txt,
           json_extract_string(j, '$.close') AS c_txt,
           json_extract_string(j, '$.volume') AS v_txt
    FROM msg
), parsed AS (
    SELECT "partition", "offset", broker_ts, j, symbol,
           CASE WHEN regexp_matches(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || ':' || regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ':' || coalesce(nullif(regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6) AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7) IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(t_txt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), 5, 2) AS INTEGER)) END AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(trim(o_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(o_txt) AS DOUBLE)) THEN TRY_CAST(trim(o_txt) AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(trim(h_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(h_txt) AS DOUBLE)) THEN TRY_CAST(trim(h_txt) AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(trim(l_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(l_txt) AS DOUBLE)) THEN TRY_CAST(trim(l_txt) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(c_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(c_txt) AS DOUBLE)) THEN TRY_CAST(trim(c_txt) AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(trim(v_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(v_txt) AS DOUBLE)) THEN TRY_CAST(trim(v_txt) AS DOUBLE) END AS volume
    FROM fields
), decoded AS (
    SELECT "partition", "offset", ts, symbol, open, high, low, close, volume, broker_ts
    FROM parsed
    WHERE j IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL AND open IS NOT NULL
      AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), valid AS (
    SELECT * FROM decoded WHERE close BETWEEN low AND high
)
SELECT * FROM decoded) AS topic_feed
