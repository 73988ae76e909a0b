-- uses: complete_days
SELECT symbol, trade_date, open / lag(open) OVER w - 1 AS open_pct, close / lag(close) OVER w - 1 AS close_pct,
       high / lag(high) OVER w - 1 AS high_pct, low / lag(low) OVER w - 1 AS low_pct,
       volume / lag(volume) OVER w - 1 AS volume_pct, coalesce(lead(close > open) OVER w, false)::DOUBLE AS target
FROM complete_days
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY isfinite(open_pct + close_pct + high_pct + low_pct + volume_pct)
