-- backfill_collector_runs: DuckDB statement of the rows the query returns.
WITH fetches AS {plan_collector_fetches}, merged AS {upsert_candle_history}, ranked AS (
    SELECT f.run_id, f.pos, f.row_limit, m.*,
           row_number() OVER (PARTITION BY f.run_id, f.pos ORDER BY m.ts DESC) AS nth
    FROM fetches f JOIN collector_runs r ON r.run_id = f.run_id
    JOIN merged m ON m.symbol = f.symbol AND m.interval = f.interval AND m.ts <= r.started_at
    WHERE f.error IS NULL
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY pos, ts) - 1 AS INTEGER) AS idx,
       symbol, ts, open, high, low, close, volume
FROM ranked WHERE nth <= row_limit
