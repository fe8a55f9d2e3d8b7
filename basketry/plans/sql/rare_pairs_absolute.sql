-- Pairs bought together in at least two orders.
WITH pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
FROM pairs a JOIN pairs b ON a.tid = b.tid AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) >= 2
