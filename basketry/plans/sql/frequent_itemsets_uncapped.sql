-- Itemsets of any size in at least 1% of order baskets.  Each level extends
-- the frequent itemsets of the level before by one larger item and counts
-- the baskets holding the extension.
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (SELECT CAST(ceil(0.01::DOUBLE * count(DISTINCT tid)) AS BIGINT) AS m FROM order_lines),
freq AS (
  SELECT * FROM pairs WHERE item IN (
    SELECT item FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
),
bf AS (SELECT tid, list_sort(list(item)) AS items FROM freq GROUP BY tid),
lvl(items, support) AS (
  SELECT [item], count(*) FROM freq GROUP BY item
  UNION ALL
  SELECT items, support FROM (
    SELECT list_append(l.items, x.item) AS items, count(*) AS support
    FROM lvl l
    JOIN bf ON list_has_all(bf.items, l.items)
    JOIN (SELECT tid, unnest(items) AS item FROM bf) x ON x.tid = bf.tid AND x.item > l.items[-1]
    GROUP BY 1
  ) WHERE support >= (SELECT m FROM thr)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM lvl
