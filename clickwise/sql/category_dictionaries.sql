-- Each distinct cleaned category value ranked from 0 in code-point order, plus the
-- unknown index K (the number of values) under a null value.
WITH c AS (
  SELECT appOrSite, exchange, publisher, network, city, media, upper(os) AS os,
         CAST(coalesce(size[1], 0) AS VARCHAR) AS size0, CAST(coalesce(size[2], 0) AS VARCHAR) AS size1,
         CASE WHEN type IS NULL OR type = 'CLICK' THEN '4' ELSE type END AS type
  FROM impressions
), v AS (
  SELECT DISTINCT * FROM (
    SELECT 'appOrSite' AS "column", appOrSite AS value FROM c UNION ALL
    SELECT 'exchange', exchange FROM c UNION ALL
    SELECT 'publisher', publisher FROM c UNION ALL
    SELECT 'network', network FROM c UNION ALL
    SELECT 'city', city FROM c UNION ALL
    SELECT 'media', media FROM c UNION ALL
    SELECT 'os', os FROM c UNION ALL
    SELECT 'size0', size0 FROM c UNION ALL
    SELECT 'size1', size1 FROM c UNION ALL
    SELECT 'type', type FROM c
  ) WHERE value IS NOT NULL
)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::DOUBLE AS "index"
FROM v
UNION ALL
SELECT "column", NULL, count(*)::DOUBLE FROM v GROUP BY "column"
