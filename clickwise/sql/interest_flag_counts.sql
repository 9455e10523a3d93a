-- Impressions (and clicks) whose interests contain each legacy vocabulary code as a
-- substring. The legacy list is the complete vocabulary with slot 53 holding IAB2-8,
-- slot 83 holding IAB9, and IAB24 left out.
WITH counts(n, k) AS (VALUES (1,7),(2,23),(3,12),(4,11),(5,15),(6,9),(7,45),(8,18),(9,31),(10,9),
  (11,5),(12,3),(13,12),(14,8),(15,10),(16,7),(17,44),(18,6),(19,36),(20,27),(21,3),(22,4),(23,10),
  (24,0),(25,7),(26,4)),
codes AS (
  SELECT n, j, CASE WHEN j = 0 THEN 'IAB' || n ELSE 'IAB' || n || '-' || j END AS code
  FROM (SELECT n, unnest(range(0, k + 1)) AS j FROM counts)
),
complete AS (SELECT row_number() OVER (ORDER BY n, j) - 1 AS slot, code FROM codes),
legacy AS (
  SELECT (row_number() OVER (ORDER BY slot) - 1)::INTEGER AS slot,
         CASE slot WHEN 53 THEN 'IAB2-8' WHEN 83 THEN 'IAB9' ELSE code END AS code
  FROM complete WHERE code <> 'IAB24'
)
SELECT l.slot, l.code, count(i.impid)::BIGINT AS "rows", count(i.impid) FILTER (WHERE i.label)::BIGINT AS clicks
FROM legacy l LEFT JOIN impressions i ON contains(i.interests, l.code)
GROUP BY l.slot, l.code
