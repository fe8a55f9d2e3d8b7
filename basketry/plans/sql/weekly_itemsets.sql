-- Itemsets of up to two items in at least 0.5% of each ISO week's orders.
WITH RECURSIVE
b AS (
  SELECT tid, arg_min(store, line_no) AS store, min(ts) AS basket_ts FROM order_lines GROUP BY tid
),
g AS (SELECT tid, CAST(date_trunc('week', basket_ts AT TIME ZONE 'UTC') AS DATE) AS week_start FROM b),
gn AS (SELECT week_start, CAST(ceil(0.005::DOUBLE * count(*)) AS BIGINT) AS m FROM g GROUP BY 1),
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
gp AS (SELECT g.week_start, p.tid, p.item FROM pairs p JOIN g USING (tid)),
freq AS (
  SELECT gp.* FROM gp JOIN (
    SELECT week_start, item FROM gp GROUP BY 1, 2
    HAVING count(*) >= (SELECT m FROM gn WHERE gn.week_start = gp.week_start)
  ) f USING (week_start, item)
),
s(tid, week_start, tail, items) AS (
  SELECT tid, week_start, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, s.week_start, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 2
)
SELECT s.week_start, items, CAST(len(items) AS INTEGER) AS size, count(*) AS support
FROM s JOIN gn USING (week_start)
GROUP BY s.week_start, items, gn.m HAVING count(*) >= gn.m
