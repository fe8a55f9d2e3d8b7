-- Support of every item and item pair present in any order.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
s(tid, tail, items) AS (
  SELECT tid, item, [item] FROM pairs
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item)
  FROM s JOIN pairs f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 2
)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support FROM s GROUP BY items
