WITH letters AS (
    SELECT script_id, unnest(range(-1, length(text)))::INT AS pos, unnest(string_split(chr(10) || text, '')) AS token
    FROM play_scripts WHERE text IS NOT NULL
), ids AS (
    SELECT script_id, pos, (dense_rank() OVER (ORDER BY token) - 1)::INT AS y FROM letters
)
SELECT script_id, pos,
       list(y) OVER (PARTITION BY script_id ORDER BY pos ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS x, y
FROM ids
QUALIFY pos >= 99
