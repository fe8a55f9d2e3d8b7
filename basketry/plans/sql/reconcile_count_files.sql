-- Disagreements between each run's two item-count files.
WITH p AS (
  SELECT line_id, regexp_extract(file, '(^|/)runs/([^/]+)', 2) AS run,
         CASE WHEN suffix(file, 'fList') THEN 'rank' ELSE 'item' END AS layout, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), ' +$', '') AS text
  FROM count_lines
),
q AS (
  SELECT *, CASE WHEN layout = 'rank' THEN '(?s)^([^ \t\n\r\f]+) ([0-9]+)$'
                 ELSE '(?s)^([^ \t\n\r\f]+)\t([0-9]+)$' END AS pat
  FROM p
),
r AS (
  SELECT line_id, run, layout, line_no,
         regexp_extract(text, pat, 1) AS it, TRY_CAST(nullif(regexp_extract(text, pat, 2), '') AS BIGINT) AS cn
  FROM q
),
typed AS (
  SELECT line_id, run, layout, line_no,
         CASE WHEN it <> '' AND cn IS NOT NULL THEN it END AS item,
         CASE WHEN it <> '' AND cn IS NOT NULL THEN cn END AS count,
         (it <> '' AND cn IS NOT NULL) AS valid
  FROM r
),
g AS (
  SELECT run, item,
         max(count) FILTER (WHERE layout = 'rank') AS rank_count,
         max(count) FILTER (WHERE layout = 'item') AS item_count,
         count(*) FILTER (WHERE layout = 'rank') AS nr,
         count(*) FILTER (WHERE layout = 'item') AS ni
  FROM typed WHERE valid GROUP BY 1, 2
)
SELECT run, item, rank_count, item_count,
       CASE WHEN nr > 1 OR ni > 1 THEN 'repeated'
            WHEN nr = 0 THEN 'missing_in_rank'
            WHEN ni = 0 THEN 'missing_in_item'
            WHEN rank_count <> item_count THEN 'count_differs' END AS issue
FROM g WHERE nr > 1 OR ni > 1 OR nr = 0 OR ni = 0 OR rank_count <> item_count
