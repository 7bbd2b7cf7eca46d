-- attach_asset_names: DuckDB statement of the rows the query returns.
WITH msg_text AS (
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
SELECT v."partition", v."offset", v.symbol, c.asset_name
FROM valid v LEFT JOIN pair_catalogue c ON v.symbol = c.symbol
