-- Weight p for unclicked rows and 1 - p for clicked rows.
WITH b AS (SELECT (count(*) FILTER (WHERE label))::DOUBLE / count(*) AS p FROM impressions)
SELECT impid, CASE WHEN label THEN 1 ELSE 0 END::INTEGER AS label,
       CASE WHEN label THEN 1.0 - b.p ELSE b.p END AS classWeightCol
FROM impressions, b
