-- uses: stores, listed_bars
WITH informed AS (
    SELECT symbol FROM (
        SELECT symbol, store,
               unnest(['summaryProfile', 'summaryDetail', 'quoteType', 'defaultKeyStatistics', 'assetProfile']) AS name
        FROM stores WHERE kind = 'summary'
    )
    WHERE len(json_keys(store -> name)) > 0
), histories AS (
    SELECT symbol, count(DISTINCT ts) AS bars FROM listed_bars
    WHERE param = '1d' AND open + high + low + close IS NOT NULL GROUP BY symbol
)
SELECT symbol, symbol IN (FROM informed) AS has_info, coalesce(bars, 0) AS history_bars,
       symbol IN (FROM informed) AND history_bars > 0 AS healthy
FROM (SELECT symbol FROM api_responses UNION SELECT symbol FROM quote_pages) LEFT JOIN histories USING (symbol)
