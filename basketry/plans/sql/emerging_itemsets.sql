-- Itemsets frequent among late orders with their early and late shares.
WITH RECURSIVE
b AS (SELECT tid, min(ts) AS basket_ts FROM order_lines GROUP BY tid),
per AS (SELECT tid, CASE WHEN basket_ts < TIMESTAMPTZ '2026-02-16 00:00:00+00' THEN 'early' ELSE 'late' END AS period FROM b),
n AS (SELECT count(*) FILTER (WHERE period = 'late') AS nl, count(*) FILTER (WHERE period = 'early') AS ne FROM per),
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
pp AS (SELECT p.*, per.period FROM pairs p JOIN per USING (tid)),
s(tid, tail, items) AS (
  SELECT tid, item, [item] FROM pp
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item)
  FROM s JOIN pp f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 2
),
c AS (
  SELECT items,
         count(*) FILTER (WHERE period = 'late') AS late_support,
         count(*) FILTER (WHERE period = 'early') AS early_support
  FROM s JOIN per USING (tid) GROUP BY items
)
SELECT items, late_support, early_support,
       late_support / (SELECT nl FROM n)::DOUBLE AS late_share,
       early_support / (SELECT ne FROM n)::DOUBLE AS early_share,
       late_support / (SELECT nl FROM n)::DOUBLE - early_support / (SELECT ne FROM n)::DOUBLE AS growth
FROM c WHERE late_support >= CAST(ceil(0.002::DOUBLE * (SELECT nl FROM n)) AS BIGINT)
