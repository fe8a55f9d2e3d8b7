-- The ten closest companions of every item.
WITH b AS (
  SELECT DISTINCT tid, trim(item, ' ') AS item FROM order_lines
  WHERE trim(item, ' ') <> ''
),
n AS (SELECT item, count(*) AS orders FROM b GROUP BY item),
p AS (
  SELECT x.item, y.item AS companion, count(*) AS together
  FROM b x JOIN b y ON x.tid = y.tid AND x.item <> y.item
  GROUP BY ALL
),
c AS (
  SELECT p.*, together::DOUBLE / (i.orders + o.orders - together) AS closeness
  FROM p JOIN n i ON i.item = p.item JOIN n o ON o.item = p.companion
)
SELECT item,
       CAST(row_number() OVER (PARTITION BY item ORDER BY closeness DESC, together DESC, companion) AS INTEGER) AS position,
       companion, together, closeness
FROM c
QUALIFY position <= 10
