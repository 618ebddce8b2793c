-- Shared CTEs: tokens of every corpus line and their counts.
WITH line_tokens AS (
  SELECT doc_path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_corpus
), counts AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM line_tokens) GROUP BY word
)
