-- Impressions without timestamp and impid.
SELECT appOrSite, bidfloor, city, exchange, interests, label, media, network, os, publisher, size, type, "user"
FROM impressions
