-- Itemsets of up to three items in at least 0.2% of order baskets, by a
-- recursive self-join of each basket's sorted items.
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (
  SELECT CAST(ceil(0.002::DOUBLE * count(DISTINCT tid)) AS BIGINT) AS m FROM order_lines
),
freq AS (
  SELECT * FROM pairs WHERE item IN (
    SELECT item FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
),
s(tid, tail, items, size) AS (
  SELECT tid, item, [item], 1 FROM freq
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item), s.size + 1
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail
  WHERE s.size < 3
)
SELECT items, CAST(size AS INTEGER) AS size, count(*) AS support
FROM s GROUP BY items, size
HAVING count(*) >= (SELECT m FROM thr)
