-- uses: script_tokens
SELECT script_id,
       replace(list_reduce([';', '-', '$', ':', ',', '.', '?', '!', '&', chr(10)],
                           lambda joined, mark: replace(joined, ' ' || mark, mark), array_to_string(tokens, ' ')),
               chr(10) || ' ', chr(10)) AS restored,
       restored = text AS unchanged
FROM script_tokens
