-- Items in at least 50 order baskets.
SELECT trim(item) AS item, count(DISTINCT tid) AS support
FROM order_lines
WHERE item IS NOT NULL AND trim(item) <> ''
GROUP BY 1
HAVING count(DISTINCT tid) >= 50
