-- uses: script_words
WITH examples AS (
    SELECT token, list(token) OVER (PARTITION BY script_id ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
    FROM script_words QUALIFY pos >= 10
), chances AS (
    SELECT m, x[11 - m:] AS context,
           count(*) OVER (PARTITION BY m, x[11 - m:], token) / count(*) OVER (PARTITION BY m, x[11 - m:]) AS chance
    FROM (SELECT *, unnest(range(11)) AS m FROM examples)
)
SELECT m::INT AS context_length, count(chance) AS windows, count(DISTINCT context) AS contexts,
       avg(-ln(chance)) AS loss, exp(loss) AS perplexity
FROM range(11) lengths(m) LEFT JOIN chances USING (m)
GROUP BY m
