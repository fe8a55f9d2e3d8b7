-- Order item codes missing from the catalog.
SELECT trim(item) AS item, count(*) AS rows, count(DISTINCT tid) AS baskets, min(ts) AS first_ts
FROM order_lines
WHERE item IS NOT NULL AND trim(item) <> ''
  AND trim(item) NOT IN (SELECT item FROM item_catalog)
GROUP BY 1
