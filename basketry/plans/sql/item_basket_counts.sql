-- Baskets per item: distinct tids holding the trimmed, non-empty item.
SELECT trim(item) AS item, count(DISTINCT tid) AS support
FROM order_lines
WHERE item IS NOT NULL AND trim(item) <> ''
GROUP BY 1
