-- Basket count and ceil(0.002 * N) per source.
SELECT source, n AS num_baskets,
       CASE WHEN n = 0 THEN 0 ELSE CAST(ceil(0.002::DOUBLE * n) AS BIGINT) END AS min_count
FROM (
  SELECT 'orders' AS source, count(DISTINCT tid) AS n FROM order_lines
  UNION ALL
  SELECT 'lines', count(*) FROM (SELECT DISTINCT source_file, line_no FROM basket_lines)
  UNION ALL
  SELECT 'weighted', CAST(coalesce(sum(weight), 0) AS BIGINT) FROM weighted_baskets WHERE weight >= 1
)
