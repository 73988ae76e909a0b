-- uses: word_ids
SELECT token, idx, occurrences FROM word_ids
