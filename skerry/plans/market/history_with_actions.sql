-- uses: adjusted_days
SELECT symbol, trade_date, open, high, low, close, volume, dividend, split FROM adjusted_days
