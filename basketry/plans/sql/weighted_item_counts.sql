-- Summed usable weight and rows per item.
WITH u AS (SELECT tid, weight, list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL)) AS items FROM weighted_baskets WHERE weight >= 1)
SELECT item, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS rows
FROM (SELECT tid, weight, unnest(items) AS item FROM u) GROUP BY item
