-- Cleaned size0, size1 and bidfloor, never null.
SELECT impid, coalesce(size[1], 0)::BIGINT AS size0, coalesce(size[2], 0)::BIGINT AS size1,
       coalesce(bidfloor, 0.0)::DOUBLE AS bidfloor
FROM impressions
