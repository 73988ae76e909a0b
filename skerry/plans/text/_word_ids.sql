-- uses: script_words
SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS idx, count(*) AS occurrences
FROM script_words
GROUP BY token
