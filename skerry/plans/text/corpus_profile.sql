SELECT script_id, length(text) AS chars,
       CASE WHEN text = '' THEN 0 ELSE len(list_distinct(string_split(text, ''))) END AS distinct_chars,
       replace(replace(text, chr(10) || chr(10), chr(10)), chr(10), ' ') AS flat_text,
       len(string_split(flat_text, ' ')) AS words,
       len(list_distinct(string_split(flat_text, ' '))) AS distinct_words
FROM play_scripts
