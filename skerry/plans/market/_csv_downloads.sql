SELECT DISTINCT response_id, symbol, fetched_at, regexp_split_to_array(body, '\r?\n') AS lines
FROM api_responses
WHERE endpoint = 'csv' AND status = 200
  AND regexp_split_to_array(body, '\r?\n')[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'
