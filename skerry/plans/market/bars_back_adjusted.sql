-- uses: complete_days
SELECT symbol, trade_date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, volume
FROM (
    SELECT symbol, trade_date, volume,
           [coalesce(round_even(p * 10 ** price_hint, 0) / 10 ** price_hint, p)
            FOR p IN [open * (adj_close / close), high * (adj_close / close), low * (adj_close / close), close]] AS prices
    FROM complete_days WHERE close <> 0
)
