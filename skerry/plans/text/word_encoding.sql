-- uses: word_ids
SELECT script_id, count(*) AS tokens, list(idx ORDER BY pos) AS token_ids,
       string_agg(token, ' ' ORDER BY pos) AS decoded
FROM script_words JOIN word_ids USING (token)
GROUP BY script_id
