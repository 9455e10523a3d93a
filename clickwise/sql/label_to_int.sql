-- Click label as 1/0; unlabelled rows count as not clicked.
SELECT impid, CASE WHEN label THEN 1 ELSE 0 END::INTEGER AS label FROM impressions
