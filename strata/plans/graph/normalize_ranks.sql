-- DuckDB statement of the normalize ranks result.
SELECT node_id AS id,
  CASE WHEN (SELECT sum(rank) FROM start_ranks) <> 0 THEN round_even(rank / (SELECT sum(rank) FROM start_ranks), 6) END AS rank
FROM start_ranks
