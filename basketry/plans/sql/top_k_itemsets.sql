-- The hundred best-supported itemsets of two or three items.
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
c AS (SELECT items, count(*) AS support FROM s WHERE len(items) >= 2 GROUP BY items)
SELECT CAST(row_number() OVER (ORDER BY support DESC, items) AS INTEGER) AS rank, items, support
FROM c ORDER BY support DESC, items LIMIT 100
