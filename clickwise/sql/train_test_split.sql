-- Side from the first eight hex digits of md5('123:' || impid) against 0.8 * 2^32.
SELECT CASE WHEN CAST('0x' || substr(md5('123:' || impid), 1, 8) AS BIGINT) < 0.8 * 4294967296
            THEN 'train' ELSE 'test' END AS side,
       impid, appOrSite, bidfloor, city, exchange, interests, label, media, network, os, publisher,
       size, "timestamp", type, "user"
FROM impressions
