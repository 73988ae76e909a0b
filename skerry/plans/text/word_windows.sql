-- uses: word_ids
SELECT script_id, pos,
       list(idx) OVER (PARTITION BY script_id ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x,
       idx AS y
FROM script_words JOIN word_ids USING (token)
QUALIFY pos >= 10
