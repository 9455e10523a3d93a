-- Bid floor with null filled by 0.0.
SELECT impid, coalesce(bidfloor, 0.0)::DOUBLE AS bidfloor FROM impressions
