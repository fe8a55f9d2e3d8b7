-- Rules of up to three items in at least 1% of each store's orders.
WITH RECURSIVE
b AS (
  SELECT tid, store FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY tid ORDER BY line_no, ts, ingested_at, store) = 1
),
g AS (SELECT tid, store AS store FROM b),
gn AS (SELECT store, count(*) AS n, CAST(ceil(0.01::DOUBLE * count(*)) AS BIGINT) AS m FROM g GROUP BY 1),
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
  WHERE len(s.items) < 3
),
found AS (
  SELECT s.store, items, gn.n, count(*) AS support FROM s JOIN gn USING (store)
  GROUP BY s.store, items, gn.n, gn.m HAVING count(*) >= gn.m
),
rules AS (
  SELECT store, n, items, support, unnest(items) AS consequent FROM found WHERE len(items) > 1
)
SELECT z.store, x.items AS antecedent, z.consequent, z.support,
       z.support / x.support AS confidence, z.support / x.support * z.n / y.support AS lift
FROM rules z
JOIN found x ON x.store = z.store AND x.items = list_filter(z.items, lambda i: i <> z.consequent)
JOIN found y ON y.store = z.store AND y.items = [z.consequent]
