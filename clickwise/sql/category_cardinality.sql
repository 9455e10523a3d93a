-- Distinct non-null values and null rows per cleaned category.
WITH c AS (
  SELECT appOrSite, exchange, publisher, network, city, media, upper(os) AS os,
         coalesce(size[1], 0) AS size0, coalesce(size[2], 0) AS size1,
         CASE WHEN type IS NULL OR type = 'CLICK' THEN '4' ELSE type END AS type
  FROM impressions
)
SELECT 'appOrSite' AS "column", count(DISTINCT appOrSite)::BIGINT AS distinct_values, count(*) FILTER (WHERE appOrSite IS NULL)::BIGINT AS null_rows FROM c UNION ALL
SELECT 'exchange', count(DISTINCT exchange), count(*) FILTER (WHERE exchange IS NULL) FROM c UNION ALL
SELECT 'publisher', count(DISTINCT publisher), count(*) FILTER (WHERE publisher IS NULL) FROM c UNION ALL
SELECT 'network', count(DISTINCT network), count(*) FILTER (WHERE network IS NULL) FROM c UNION ALL
SELECT 'city', count(DISTINCT city), count(*) FILTER (WHERE city IS NULL) FROM c UNION ALL
SELECT 'media', count(DISTINCT media), count(*) FILTER (WHERE media IS NULL) FROM c UNION ALL
SELECT 'os', count(DISTINCT os), count(*) FILTER (WHERE os IS NULL) FROM c UNION ALL
SELECT 'size0', count(DISTINCT size0), 0 FROM c UNION ALL
SELECT 'size1', count(DISTINCT size1), 0 FROM c UNION ALL
SELECT 'type', count(DISTINCT type), 0 FROM c
