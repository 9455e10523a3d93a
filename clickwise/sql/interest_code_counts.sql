-- Interest tokens sent, counted once per impression, with clicks and vocabulary
-- membership. The complete vocabulary is IABn and IABn-1 .. IABn-k for the sub-code
-- counts k of n = 1..26 below.
WITH counts(n, k) AS (VALUES (1,7),(2,23),(3,12),(4,11),(5,15),(6,9),(7,45),(8,18),(9,31),(10,9),
  (11,5),(12,3),(13,12),(14,8),(15,10),(16,7),(17,44),(18,6),(19,36),(20,27),(21,3),(22,4),(23,10),
  (24,0),(25,7),(26,4)),
codes AS (
  SELECT CASE WHEN j = 0 THEN 'IAB' || n ELSE 'IAB' || n || '-' || j END AS code
  FROM (SELECT n, unnest(range(0, k + 1)) AS j FROM counts)
),
tok AS (
  SELECT impid, label,
         unnest(list_distinct(list_filter(list_transform(string_split(coalesce(interests, ''), ','), lambda t: trim(t)), lambda t: t <> ''))) AS code
  FROM impressions
)
SELECT tok.code, count(*)::BIGINT AS "rows", count(*) FILTER (WHERE label)::BIGINT AS clicks,
       tok.code IN (SELECT code FROM codes) AS in_vocabulary
FROM tok GROUP BY tok.code
