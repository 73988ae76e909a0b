-- A private-use character stands for the blank line while the marks are set apart.
SELECT prompt_id, len(words)::INT AS tokens,
       CASE WHEN text IS NOT NULL THEN (list_resize([chr(10)], 10, chr(10)) || words)[-10:] END AS last_words,
       (repeat(chr(10), 100) || text)[-100:] AS last_chars
FROM (
    SELECT *, string_split(replace(list_reduce(
                  [';', '-', '$', ':', ',', '.', '?', '!', '&', chr(10), chr(57344)],
                  lambda spaced, mark: replace(replace(spaced, mark, ' ' || mark), '  ', ' '),
                  replace(text, chr(10) || chr(10), chr(57344))), chr(57344), chr(10) || chr(10)), ' ') AS words
    FROM prompts
)
