-- uses: examples
SELECT symbol, trade_date, unnest(range(32))::INT AS copy_no,
       open_pct, close_pct, high_pct, low_pct, volume_pct, target
FROM examples
