-- Grid line of every word: top / 8.6 rounded half to even.
SELECT statement_id, page, word_idx, CAST(round_even(top / 8.6, 0) AS BIGINT) AS line
FROM statement_words
