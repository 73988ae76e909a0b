SELECT symbol, ex_date AS trade_date, max(amount) FILTER (kind = 'dividend') AS dividend,
       max(numerator / nullif(denominator, 0)) FILTER (kind = 'split') AS split
FROM (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date, kind ORDER BY fetched_at DESC, action_id DESC) = 1
)
GROUP BY ALL
