SELECT row_number() OVER (ORDER BY word) AS position, word, n FROM counts
