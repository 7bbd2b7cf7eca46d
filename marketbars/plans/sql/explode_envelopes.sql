-- explode_envelopes: DuckDB statement of the rows the query returns.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, route, body FROM api_requests
    WHERE route IN ('/ohlcv/batch', '/predict') ORDER BY request_id, received_at
), doc AS (
    SELECT request_id, route,
           CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS j
    FROM req
), lists AS (
    SELECT request_id, route,
           CASE WHEN route = '/ohlcv/batch' THEN
                     (CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN CAST(json_extract(j, '$.data[*]') AS JSON[]) END)
                ELSE (CASE WHEN json_type(j, '$.ohlcv_data') = 'ARRAY' THEN CAST(json_extract(j, '$.ohlcv_data[*]') AS JSON[]) END)
           END AS items
    FROM doc
), elements AS (
    SELECT request_id, route, len(items) AS n, true AS has_list, CAST(i - 1 AS INTEGER) AS idx, items[i] AS e
    FROM lists, range(1, len(items) + 1) AS r(i)
    WHERE items IS NOT NULL
    UNION ALL
    SELECT request_id, route, len(items), items IS NOT NULL, NULL, NULL
    FROM lists WHERE items IS NULL OR len(items) = 0
), texts AS (
    SELECT request_id, route, n, has_list, idx,
           json_extract_string(e, '$.timestamp') AS "timestamp",
           json_extract_string(e, '$.symbol') AS symbol,
           json_extract_string(e, '$.open') AS open_t,
           json_extract_string(e, '$.high') AS high_t,
           json_extract_string(e, '$.low') AS low_t,
           json_extract_string(e, '$.close') AS close_t,
           json_extract_string(e, '$.volume') AS volume_t
    FROM elements
)
SELECT request_id, route, idx, "timestamp", symbol, open_t AS open, high_t AS high, low_t AS low,
       close_t AS close, volume_t AS volume FROM texts
