-- Subsets of merged itemsets that are missing or have smaller support.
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
sub AS (
  SELECT DISTINCT run, items, support,
         list_concat(items[1:i-1], items[i+1:]) AS subset
  FROM (SELECT *, unnest(generate_series(1, len(items))) AS i FROM merged WHERE len(items) >= 2)
)
SELECT s.run, s.items, s.subset,
       CASE WHEN m.support IS NULL THEN 'missing' ELSE 'lower' END AS kind,
       s.support, m.support AS subset_support
FROM sub s LEFT JOIN merged m ON m.run = s.run AND m.items = s.subset
WHERE m.support IS NULL OR m.support < s.support
