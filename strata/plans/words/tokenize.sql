SELECT doc_path, line_no, CAST(i AS INTEGER) AS pos, t[i] AS word
FROM (SELECT doc_path, line_no, t, unnest(range(1, len(t) + 1)) AS i FROM line_tokens)
