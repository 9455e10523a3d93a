-- Case-sensitive app/site indicators.
SELECT impid,
       CASE WHEN appOrSite = 'app' THEN 1 ELSE 0 END::INTEGER AS is_App,
       CASE WHEN appOrSite = 'site' THEN 1 ELSE 0 END::INTEGER AS is_Site
FROM impressions
