-- plan_collector_fetches: DuckDB statement of the rows the query returns.
WITH entries AS (
    SELECT r.run_id, CAST(e.pos - 1 AS INTEGER) AS pos, e.entry
    FROM collector_runs r, unnest(r.tickers) WITH ORDINALITY AS e(entry, pos)
    WHERE len(r.tickers) > 0
), resolved AS (
    SELECT e.run_id, e.pos, coalesce(c.exchange_symbol, upper(e.entry)) AS exchange_symbol,
           coalesce(c.symbol, regexp_replace(upper(e.entry), '([A-Za-z0-9])USDT$', '\1/USDT')) AS symbol,
           c.ticker IS NOT NULL AS found
    FROM entries e LEFT JOIN pair_catalogue c ON upper(e.entry) = c.ticker
), pairs AS (
    SELECT * FROM resolved
    UNION ALL
    SELECT run_id, 0, 'BTCUSDT', 'BTC/USDT', false FROM collector_runs
    WHERE tickers IS NULL OR len(tickers) = 0
)
, checked AS (
    SELECT run_id, publish, coalesce(interval, '1h') AS iv, coalesce(row_limit, 10) AS lim,
           CASE WHEN coalesce(interval, '1h') NOT IN ('1m','5m','15m','30m','1h','4h','1d','1w','1M') THEN 'invalid interval'
                WHEN coalesce(row_limit, 10) < 1 OR coalesce(row_limit, 10) > 1000 THEN 'invalid limit' END AS error
    FROM collector_runs
)
SELECT c.run_id, p.pos, p.exchange_symbol, p.symbol, c.iv AS interval, CAST(c.lim AS INTEGER) AS row_limit, c.publish, NULL AS error
FROM checked c JOIN pairs p ON c.run_id = p.run_id WHERE c.error IS NULL
UNION ALL
SELECT run_id, NULL, NULL, NULL, NULL, NULL, publish, error FROM checked WHERE error IS NOT NULL
