-- uses: option_results
WITH chains AS (
    SELECT symbol, result -> '$.options[0]' AS chain,
           make_timestamp((chain ->> 'expirationDate')::BIGINT * 1000000)::DATE AS expiry
    FROM option_results WHERE expiry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, expiry ORDER BY fetched_at DESC, response_id DESC) = 1
), sides AS (
    SELECT symbol, expiry, 'call' AS side, json_extract(chain, '$.calls[*]') AS entries FROM chains
    UNION ALL
    SELECT symbol, expiry, 'put', json_extract(chain, '$.puts[*]') FROM chains
)
SELECT symbol, expiry, side, position, c ->> 'contractSymbol' AS contract_symbol,
       to_timestamp((c ->> 'lastTradeDate')::BIGINT) AS last_trade_date, (c ->> 'strike')::DOUBLE AS strike,
       (c ->> 'lastPrice')::DOUBLE AS last_price, (c ->> 'bid')::DOUBLE AS bid, (c ->> 'ask')::DOUBLE AS ask,
       (c ->> 'change')::DOUBLE AS change, (c ->> 'percentChange')::DOUBLE AS percent_change,
       (c ->> 'volume')::BIGINT AS volume, (c ->> 'openInterest')::BIGINT AS open_interest,
       (c ->> 'impliedVolatility')::DOUBLE AS implied_volatility, (c ->> 'inTheMoney')::BOOLEAN AS in_the_money,
       c ->> 'contractSize' AS contract_size, c ->> 'currency' AS currency
FROM (SELECT symbol, expiry, side, unnest(range(len(entries)))::INT AS position, unnest(entries) AS c FROM sides)
