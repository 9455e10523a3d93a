-- Rows concerned by each pre-training check.
WITH s AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE label IS NULL) AS null_label,
         count(*) FILTER (WHERE label) AS positive,
         count(*) FILTER (WHERE bidfloor < 0) AS negative_bidfloor,
         count(*) FILTER (WHERE isnan(bidfloor)) AS nan_bidfloor,
         count(*) FILTER (WHERE size IS NULL OR len(size) < 2) AS short_size,
         count(*) FILTER (WHERE len(size) > 2) AS long_size,
         count(*) FILTER (WHERE size IS NOT NULL AND list_contains(list_transform(size[1:2], lambda x: x IS NULL), true)) AS null_size_element,
         count(*) FILTER (WHERE interests IS NULL OR trim(interests) = '') AS empty_interests
  FROM impressions
)
SELECT "check", "rows"::BIGINT AS "rows" FROM (
  SELECT 'rows' AS "check", n_rows AS "rows" FROM s UNION ALL
  SELECT 'null_label', null_label FROM s UNION ALL
  SELECT 'positive', positive FROM s UNION ALL
  SELECT 'negative_bidfloor', negative_bidfloor FROM s UNION ALL
  SELECT 'nan_bidfloor', nan_bidfloor FROM s UNION ALL
  SELECT 'short_size', short_size FROM s UNION ALL
  SELECT 'long_size', long_size FROM s UNION ALL
  SELECT 'null_size_element', null_size_element FROM s UNION ALL
  SELECT 'empty_interests', empty_interests FROM s UNION ALL
  SELECT 'single_class', CASE WHEN positive = 0 OR positive = n_rows THEN 1 ELSE 0 END FROM s
)
