-- uses: complete_days
SELECT trade_date,
       a.adj_close AS adj_close_zqc_usd, b.adj_close AS adj_close_zqet, c.adj_close AS adj_close_zqst,
       a.close AS close_zqc_usd, b.close AS close_zqet, c.close AS close_zqst,
       a.high AS high_zqc_usd, b.high AS high_zqet, c.high AS high_zqst,
       a.low AS low_zqc_usd, b.low AS low_zqet, c.low AS low_zqst,
       a.open AS open_zqc_usd, b.open AS open_zqet, c.open AS open_zqst,
       a.volume AS volume_zqc_usd, b.volume AS volume_zqet, c.volume AS volume_zqst
FROM (FROM complete_days WHERE symbol = 'ZQC-USD') a
FULL JOIN (FROM complete_days WHERE symbol = 'ZQET') b USING (trade_date)
FULL JOIN (FROM complete_days WHERE symbol = 'ZQST') c USING (trade_date)
