-- Cleaned impressions, the input of the feature encoder.
SELECT impid, appOrSite, coalesce(bidfloor, 0.0)::DOUBLE AS bidfloor, city, exchange, interests,
       CASE WHEN label THEN 1 ELSE 0 END::INTEGER AS label, media, network, upper(os) AS os, publisher,
       coalesce(size[1], 0)::BIGINT AS size0, coalesce(size[2], 0)::BIGINT AS size1,
       CASE WHEN type IS NULL OR type = 'CLICK' THEN '4' ELSE type END AS type, "user"
FROM impressions
