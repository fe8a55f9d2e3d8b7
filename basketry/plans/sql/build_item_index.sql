-- Per run and item, every merged itemset holding it, best first.
WITH parsed AS (
  SELECT line_id, regexp_extract(file, '(^|/)runs/([^/]+)', 2) AS run, file, line_no,
         regexp_replace(line, '\r$', '') AS text
  FROM itemset_lines
),
typed AS (
  SELECT line_id, run, file, line_no,
         CASE WHEN regexp_matches(text, '(?s)^\[(.*)\] : \t([0-9]+)$')
               AND TRY_CAST(regexp_extract(text, '(?s)^\[(.*)\] : \t([0-9]+)$', 2) AS BIGINT) IS NOT NULL
              THEN TRUE ELSE FALSE END AS valid,
         regexp_extract(text, '(?s)^\[(.*)\] : \t([0-9]+)$', 1) AS body,
         TRY_CAST(regexp_extract(text, '(?s)^\[(.*)\] : \t([0-9]+)$', 2) AS BIGINT) AS cnt
  FROM parsed
),
merged AS (
  SELECT run, list_sort(string_split(body, ', ')) AS items, max(cnt) AS support
  FROM typed WHERE valid GROUP BY 1, 2
),
e AS (SELECT DISTINCT run, unnest(items) AS item, items, support FROM merged)
SELECT run, item,
       CAST(row_number() OVER (PARTITION BY run, item ORDER BY support DESC, items) AS INTEGER) AS position,
       items, support
FROM e
