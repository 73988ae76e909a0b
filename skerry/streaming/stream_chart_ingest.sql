-- uses: listed_bars
SELECT symbol, param AS bar_size, ts, open, high, low, close, adj_close, volume, response_id
FROM listed_bars
WHERE param IN ('1d', '15m')
QUALIFY row_number() OVER (
    PARTITION BY symbol, param, ts ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
