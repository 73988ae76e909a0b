SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
