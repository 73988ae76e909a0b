-- uses: script_words
SELECT context_length, context, token, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY context_length, context) AS probability
FROM (
    SELECT token, pos, unnest([0, 1, 2]) AS context_length, unnest(['', one, two || ' ' || one]) AS context
    FROM (SELECT *, lag(token, 1) OVER w AS one, lag(token, 2) OVER w AS two
          FROM script_words WINDOW w AS (PARTITION BY script_id ORDER BY pos))
)
WHERE pos >= context_length
GROUP BY context_length, context, token
