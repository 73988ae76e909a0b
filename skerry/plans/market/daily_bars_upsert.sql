-- uses: current_days
SELECT symbol, trade_date, bar_id, open, high, low, close, adj_close, volume, price_hint, fetched_at
FROM current_days
