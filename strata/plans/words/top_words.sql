SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rnk, word, n FROM counts
) WHERE rnk <= 100
