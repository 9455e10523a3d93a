-- Rows, clicks and click-through rate per value of each cleaned category.
WITH c AS (
  SELECT appOrSite, exchange, publisher, network, city, media, upper(os) AS os,
         CAST(coalesce(size[1], 0) AS VARCHAR) AS size0, CAST(coalesce(size[2], 0) AS VARCHAR) AS size1,
         CASE WHEN type IS NULL OR type = 'CLICK' THEN '4' ELSE type END AS type,
         coalesce(label, false) AS click
  FROM impressions
), v AS (
  SELECT 'appOrSite' AS "column", appOrSite AS value, click FROM c UNION ALL
  SELECT 'exchange', exchange, click FROM c UNION ALL
  SELECT 'publisher', publisher, click FROM c UNION ALL
  SELECT 'network', network, click FROM c UNION ALL
  SELECT 'city', city, click FROM c UNION ALL
  SELECT 'media', media, click FROM c UNION ALL
  SELECT 'os', os, click FROM c UNION ALL
  SELECT 'size0', size0, click FROM c UNION ALL
  SELECT 'size1', size1, click FROM c UNION ALL
  SELECT 'type', type, click FROM c
)
SELECT "column", value, count(*)::BIGINT AS rows, count(*) FILTER (WHERE click)::BIGINT AS clicks,
       (count(*) FILTER (WHERE click))::DOUBLE / count(*) AS ctr
FROM v GROUP BY "column", value
