SELECT script_id, text,
       string_split(replace(list_reduce(
           [';', '-', '$', ':', ',', '.', '?', '!', '&', chr(10)],
           lambda spaced, mark: replace(replace(spaced, mark, ' ' || mark || ' '), '  ', ' '), text),
           chr(10) || ' ' || chr(10), chr(10) || chr(10)), ' ') AS tokens
FROM play_scripts
WHERE text IS NOT NULL
