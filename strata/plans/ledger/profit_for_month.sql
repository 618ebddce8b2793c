SELECT '2021-03' AS month,
  coalesce(max(sell), 0) AS sell, coalesce(max(purchase), 0) AS purchase, coalesce(max(other), 0) AS other,
  coalesce(max(sell), 0) - coalesce(max(purchase), 0) - coalesce(max(other), 0) AS profit
FROM profit WHERE month = '2021-03'
