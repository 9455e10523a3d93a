-- Impression type with null and exactly 'CLICK' mapped to '4'.
SELECT impid, CASE WHEN type IS NULL OR type = 'CLICK' THEN '4' ELSE type END AS type
FROM impressions
