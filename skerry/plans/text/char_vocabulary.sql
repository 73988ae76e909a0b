SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS idx, count(*) AS occurrences,
       regexp_matches(token, '\pL') AS is_letter
FROM (SELECT unnest(string_split(text, '')) AS token FROM play_scripts WHERE text <> '')
GROUP BY token
