-- resolve_pairs: DuckDB statement of the rows the query returns.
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
SELECT run_id, pos, exchange_symbol, symbol, found FROM pairs
