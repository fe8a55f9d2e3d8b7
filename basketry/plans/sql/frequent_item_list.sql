-- Token occurrences over first-load baskets, kept at 0.5% of baskets, ranked.
WITH first AS (
  SELECT line_id, source_file, line_no, line, loaded_at FROM basket_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
),
fb AS (
  SELECT line_id AS tid, source_file,
         CAST(strptime(nullif(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), ''), '%Y-%m-%d') AS DATE) AS day,
         regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS tokens
  FROM first
),
occ AS (SELECT unnest(tokens) AS item FROM fb),
c AS (SELECT item, count(*) AS occurrences FROM occ GROUP BY item
      HAVING count(*) >= CAST(ceil(0.005::DOUBLE * (SELECT count(*) FROM fb)) AS BIGINT))
SELECT item, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, item) AS INTEGER) AS rank FROM c
