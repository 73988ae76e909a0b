SELECT * FROM minute_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, bar_id DESC) = 1
