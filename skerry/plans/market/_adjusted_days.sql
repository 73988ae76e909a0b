-- uses: complete_days, action_days
WITH bars AS (
    SELECT symbol, trade_date, volume,
           [coalesce(round_even(p * 10 ** price_hint, 0) / 10 ** price_hint, p)
            FOR p IN [open / (close / adj_close), high / (close / adj_close), low / (close / adj_close), adj_close]] AS prices
    FROM complete_days WHERE close <> 0 AND adj_close <> 0
)
SELECT symbol, trade_date, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, volume,
       coalesce(dividend, 0) AS dividend, coalesce(split, 0) AS split
FROM bars FULL JOIN action_days USING (symbol, trade_date)
