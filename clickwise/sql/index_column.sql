-- Publisher ranked among its distinct values in code-point order; null gives K.
WITH d AS (
  SELECT value, (row_number() OVER (ORDER BY value) - 1)::DOUBLE AS idx
  FROM (SELECT DISTINCT publisher AS value FROM impressions WHERE publisher IS NOT NULL)
), k AS (SELECT count(*)::DOUBLE AS k FROM d)
SELECT i.impid, i.publisher, coalesce(d.idx, k.k) AS publisherIndex
FROM impressions i LEFT JOIN d ON i.publisher = d.value, k
