-- uses: script_tokens
SELECT script_id, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token FROM script_tokens
