SELECT * FROM minute_bars WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, bar_id DESC) = 1
