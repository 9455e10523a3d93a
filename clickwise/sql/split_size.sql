-- Creative width and height; missing or null elements give 0.
SELECT impid, coalesce(size[1], 0)::BIGINT AS size0, coalesce(size[2], 0)::BIGINT AS size1
FROM impressions
