-- Itemsets of up to two items in at least 1% of each store's orders.
WITH RECURSIVE
b AS (
  SELECT tid, arg_min(store, line_no) AS store, min(ts) AS basket_ts FROM order_lines GROUP BY tid
),
g AS (SELECT tid, store AS store FROM b),
gn AS (SELECT store, CAST(ceil(0.01::DOUBLE * count(*)) AS BIGINT) AS m FROM g GROUP BY 1),
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
gp AS (SELECT g.store, p.tid, p.item FROM pairs p JOIN g USING (tid)),
freq AS (
  SELECT gp.* FROM gp JOIN (
    SELECT store, item FROM gp GROUP BY 1, 2
    HAVING count(*) >= (SELECT m FROM gn WHERE gn.store = gp.store)
  ) f USING (store, item)
),
s(tid, store, tail, items) AS (
  SELECT tid, store, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, s.store, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 2
)
SELECT s.store, items, CAST(len(items) AS INTEGER) AS size, count(*) AS support
FROM s JOIN gn USING (store)
GROUP BY s.store, items, gn.m HAVING count(*) >= gn.m
