-- Integer click label as a double.
SELECT impid, CASE WHEN label THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM impressions
