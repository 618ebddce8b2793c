SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM counts
