-- Highest support still giving a thousand itemsets of up to three items.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
s(tid, tail, items) AS (
  SELECT tid, item, [item] FROM pairs
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item)
  FROM s JOIN pairs f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 3
),
c AS (SELECT items, count(*) AS support FROM s GROUP BY items),
k AS (SELECT support FROM c ORDER BY support DESC LIMIT 1 OFFSET 999),
mm AS (SELECT coalesce((SELECT support FROM k), 1) AS m)
SELECT (SELECT m FROM mm) AS min_count, count(*) AS itemsets FROM c WHERE support >= (SELECT m FROM mm)
